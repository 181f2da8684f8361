"""Artist co-occurrence, community detection and PageRank based on listening history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by, sqrt, struct

from tunelake.functions.events import SESSION_COLUMNS, known, has_valid_time_and_fields
from tunelake.jobs import job
from tunelake.operators.cooccurrence import top_cooccurring_items
from tunelake.operators.graphs import assign_node_ids, page_rank, propagate_labels
from tunelake.operators.joins import lookup_join
from tunelake.operators.timeline import Timeline
from tunelake.schemas import EVENT_ORDER
from tunelake.sources.export import read_listens
from tunelake.storage.scratch import materialize

MIN_SHARED_LISTENERS = 2


def _listener_artist_pairs(listens: DataFrame) -> DataFrame:
    user_artists = listens.filter(known("user_id", "artist")).select(
        "user_id", "artist"
    )
    return materialize(user_artists.toDF("basket", "item").distinct())


def related_artists(listens: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each artist's top related artists by shared listeners. Highly active listeners are not excluded."""
    return top_cooccurring_items(
        _listener_artist_pairs(listens), top_n, MIN_SHARED_LISTENERS
    ).select(
        col("item").alias("artist"),
        "position",
        col("other").alias("other_artist"),
        col("shared").alias("shared_listeners"),
        (
            col("shared") / sqrt(col("baskets").cast("double") * col("other_baskets"))
        ).alias("cosine"),
    )


@job
def artist_colistening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top five related artists by shared listeners."""
    return related_artists(read_listens(spark, data_dir))


def detect_artist_communities(listens: DataFrame) -> DataFrame:
    """Return each artist's ``community``, named after its member with the most listeners, and the community size.

    Popular artists share listeners with almost every other artist, so edges are weighted by how far the listener
    overlap exceeds the overlap expected by chance for audiences of those sizes. Weighted label propagation runs
    over all such edges until it converges.
    """
    user_artists = _listener_artist_pairs(listens)
    artists_per_user = col("count").cast("double")
    overlap_rate = (
        user_artists.groupBy("basket")
        .count()
        .select(
            F.sum(artists_per_user * (artists_per_user - 1))
            / F.sum(artists_per_user) ** 2
        )
    )
    node_ids = assign_node_ids(user_artists.select("item"))
    indexed_pairs = materialize(
        user_artists.toDF("basket", "node")
        .join(node_ids.toDF("node", "item"), "node")
        .drop("node")
    )
    edges = top_cooccurring_items(
        indexed_pairs,
        None,
        MIN_SHARED_LISTENERS,
        chance_rate=overlap_rate.first()[0] or 1.0,
    )
    undirected_edges = edges.filter(col("item") < col("other")).select(
        "item", "other", "strength"
    )
    labels = propagate_labels(undirected_edges.toDF("a", "b", "weight"), node_ids)

    artists = (
        user_artists.groupBy(col("item").alias("artist"))
        .agg(count("*").alias("listeners"))
        .join(labels.toDF("artist", "label"), "artist", "left")
        .withColumn("label", coalesce("label", "artist"))
    )
    communities = artists.groupBy("label").agg(
        min_by("artist", struct(-col("listeners"), "artist")).alias("community"),
        count("*").alias("community_size"),
    )
    return lookup_join(artists, communities, ["label"]).select(
        "artist", "community", "community_size", "listeners"
    )


@job
def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into communities based on shared listeners."""
    return detect_artist_communities(read_listens(spark, data_dir))


def compute_artist_pagerank(listens: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank with edges weighted by the number of artist-to-artist transitions within sessions."""
    sessions = Timeline.of(
        listens.filter(has_valid_time_and_fields(*SESSION_COLUMNS, "artist")),
        SESSION_COLUMNS,
        EVENT_ORDER,
    )
    edges = (
        sessions.previous("before", "artist")
        .rows.select(
            coalesce("before.artist", "artist").alias("source"),
            col("artist").alias("target"),
        )
        .groupBy("source", "target")
        .agg(count_if(col("source") != col("target")).alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "artist")


@job
def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions within sessions."""
    return compute_artist_pagerank(read_listens(spark, data_dir))
