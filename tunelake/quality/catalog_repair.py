"""Catalog entity resolution: fuzzy-match misspelled plays to known songs and cluster duplicate artist ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, struct

from tunelake.functions.events import SONG_COLUMNS, known
from tunelake.functions.text import clean_artist, normalize_text, null_if_empty
from tunelake.jobs import job
from tunelake.layers.catalog import read_exported_catalog
from tunelake.operators.fuzzy import edit_distance_join
from tunelake.operators.graphs import connected_components
from tunelake.operators.joins import lookup_join
from tunelake.sources.export import read_listens
from tunelake.storage.scratch import materialize


def suggest_song_matches(
    listens: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each played song missing from the catalog, with the closest title by the same artist, if any.

    Artist names and titles are normalized first, and titles must be within an edit distance of ``max_edits``.
    """
    valid_entries = catalog.filter(known("song_id", "title", "artist_name"))
    unmatched = materialize(
        listens.filter(known(*SONG_COLUMNS))
        .groupBy(*SONG_COLUMNS)
        .agg(count("*").alias("listens"))
        .join(
            valid_entries.select("artist_name", "title").toDF(*SONG_COLUMNS).distinct(),
            list(SONG_COLUMNS),
            "left_anti",
        )
        .withColumns({"key": normalize_text("artist"), "query": normalize_text("song")})
    )
    catalog_titles = materialize(
        valid_entries.groupBy(
            normalize_text("artist_name").alias("key"),
            normalize_text("title").alias("target"),
        ).agg(
            F.min(struct("song_id", col("title").alias("catalog_title"))).alias("entry")
        )
    )
    best_matches = (
        edit_distance_join(
            unmatched.select("key", "query"),
            catalog_titles.select("key", "target"),
            max_edits,
        )
        .join(catalog_titles, ["key", "target"])
        .groupBy("key", "query")
        .agg(F.min(struct("edits", "entry")).alias("best"))
    )
    return lookup_join(unmatched, best_matches, ["key", "query"], "left").select(
        *SONG_COLUMNS, "listens", "best.entry.*", "best.edits"
    )


@job
def unmatched_song_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played songs with no catalog match and suggest the closest catalog song for each."""
    return suggest_song_matches(
        read_listens(spark, data_dir), read_exported_catalog(spark, data_dir)
    )


def cluster_artist_ids(catalog: DataFrame) -> DataFrame:
    """Assign each artist id to a cluster: the connected component of ids linked by shared names."""
    aliases = materialize(
        catalog.filter(known("artist_id"))
        .select("artist_id", null_if_empty(clean_artist("artist_name")).alias("name"))
        .distinct()
    )
    # Linking each id to the minimum id for its name gives the same components as linking every pair.
    min_ids = aliases.groupBy("name").agg(F.min("artist_id").alias("b"))
    edges = lookup_join(aliases, min_ids, ["name"]).select(
        col("artist_id").alias("a"), "b"
    )
    clustered = aliases.join(
        connected_components(edges).toDF("artist_id", "root"), "artist_id", "left"
    ).select("artist_id", coalesce("root", "artist_id").alias("cluster_id"), "name")
    sizes = clustered.groupBy("cluster_id").agg(
        count_distinct("artist_id").alias("cluster_ids"),
        count_distinct("name").alias("cluster_names"),
    )
    return lookup_join(clustered.drop("name").distinct(), sizes, ["cluster_id"]).select(
        "artist_id", *sizes.columns
    )


@job
def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve catalog artists that are transitively linked by shared ids or names into one identity each."""
    return cluster_artist_ids(read_exported_catalog(spark, data_dir))
