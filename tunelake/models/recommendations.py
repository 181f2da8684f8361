"""Song recommendations from non-negative matrix factorization of user-song play counts.

Scoring every song for every user would require a cross join, so songs are ranked within each latent factor and
retrieved from the top down using the threshold algorithm (Fagin et al., 2001). Weights are non-negative, so those at
the current depth give an upper bound on the score of every remaining song, and the search only continues for users
whose top k could still change. The result is the model's exact top k, with ties broken by song popularity.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    log2,
    posexplode,
    sequence,
    struct,
    zeroifnull,
)

from tunelake.functions.events import SONG_COLUMNS, has_valid_time_and_fields
from tunelake.functions.time import midnight_ms
from tunelake.jobs import job
from tunelake.operators.joins import union_all
from tunelake.operators.ranking import with_row_number, top_per_group
from tunelake.operators.timeline import Timeline
from tunelake.session import run_concurrently
from tunelake.sources.export import read_listens
from tunelake.storage.scratch import materialize
from tunelake.storage.table import empty_dataframe

NUM_FACTORS = 10

# Each iteration retrieves four times as many songs per factor as the previous one, up to what can be broadcast.
FIRST_STEP, MAX_STEP = 100, 50_000

MIN_BLOCK_RATINGS = 200_000
MAX_BLOCK_RATINGS = 5_000_000

RECOMMENDATION_COLUMNS = {
    "user_id": "string",
    "position": "int",
    "artist": "string",
    "song": "string",
    "score": "double",
}
_USER_ITEM_KEYS = ["user", "item"]


class Factors(NamedTuple):
    """Latent factor vectors by user and song index, with columns ``(user, likes)`` and ``(item, appeals)``."""

    users: DataFrame
    songs: DataFrame


def recommend_songs(listens: DataFrame, k: int = 10) -> DataFrame:
    """Return each listener's top ``k`` songs among those only others have played, or all of them if there are fewer."""
    spark = listens.sparkSession
    play_counts = materialize(
        listens.filter(has_valid_time_and_fields("user_id", *SONG_COLUMNS))
        .groupBy("user_id", *SONG_COLUMNS)
        .count()
    )
    num_ratings = play_counts.count()
    if not num_ratings:
        return empty_dataframe(spark, RECOMMENDATION_COLUMNS)
    users, songs = run_concurrently(
        spark,
        lambda: with_row_number(
            play_counts.select("user_id").distinct(), ["user_id"], "user"
        ),
        lambda: with_row_number(
            play_counts.groupBy(*SONG_COLUMNS).agg((-count("*")).alias("rarity")),
            ["rarity", *SONG_COLUMNS],
            "item",
        ),
    )
    index_cols = (col(name).cast("int") for name in _USER_ITEM_KEYS)
    rating = log2(1 + col("count")).alias("rating")
    ratings = materialize(
        play_counts.join(users, "user_id")
        .join(songs, list(SONG_COLUMNS))
        .select(*index_cols, rating)
    )
    recommendations = recommend_from_factors(
        _factorize(ratings, num_ratings), ratings, k
    )
    return (
        recommendations.join(users, "user")
        .join(songs, "item")
        .select(*RECOMMENDATION_COLUMNS)
    )


def recommend_from_factors(factors: Factors, ratings: DataFrame, k: int) -> DataFrame:
    """Return each ``user``'s top ``k`` unheard ``item`` indices (1-based) with their ``score`` and ``position``."""
    ranked = _rank_by_factor(factors.songs)
    best_ranks = ranked.groupBy("item").agg(
        F.min(struct("depth", "taste")).alias("entry")
    )
    songs = materialize(
        best_ranks.select("item", "entry.*").join(factors.songs, "item")
    )
    users = factors.users
    candidate_sets = []
    depth = 0
    step = FIRST_STEP
    top_items = empty_dataframe(
        ratings.sparkSession, {"user": "int", "item": "int", "score": "double"}
    )
    while not users.isEmpty():
        candidates = broadcast(
            songs.filter(col("depth").between(depth + 1, depth + step))
        )
        scored = _score_pairs(
            users.withColumn("taste", explode(lit(list(range(NUM_FACTORS))))).join(
                candidates, "taste"
            )
        )
        previous_top_items = top_items.select(*_USER_ITEM_KEYS, "score").join(
            users, "user", "left_semi"
        )
        top_items = materialize(
            _top_unheard_items(previous_top_items.union(scored), ratings, k)
        )
        candidate_sets.append(top_items.drop("position"))
        depth = depth + step
        step = min(4 * step, MAX_STEP)

        next_weights = dict(
            ranked.filter(col("depth") == depth + 1).select("taste", "weight").collect()
        )
        upper_bound = _dot_product_score(
            lit([next_weights.get(factor, 0.0) for factor in range(NUM_FACTORS)])
        )
        kth_scores = top_items.filter(col("position") == k).select("user", "score")
        pending_users = materialize(
            users.join(kth_scores, "user", "left")
            .filter(zeroifnull("score") <= upper_bound)
            .drop("score")
        )
        users = pending_users.filter(upper_bound > 0)
        fallback_users = pending_users.filter(upper_bound == 0)
        if next_weights and not fallback_users.isEmpty():
            candidate_sets.append(
                _popular_candidates(factors._replace(users=fallback_users), ratings, k)
            )
    return _top_unheard_items(union_all(candidate_sets).distinct(), ratings, k)


def _factorize(ratings: DataFrame, num_ratings: int) -> Factors:
    parallelism = ratings.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        2,
        min(num_ratings // MIN_BLOCK_RATINGS, parallelism),
        num_ratings // MAX_BLOCK_RATINGS,
    )
    als = ALS(
        rank=NUM_FACTORS,
        maxIter=8,
        regParam=0.1,
        implicitPrefs=True,
        nonnegative=True,
        seed=0,
    ).setNumBlocks(num_blocks)
    # Repartition and sort so that the model does not depend on the input's partitioning or row order.
    model = als.fit(
        ratings.repartition(num_blocks, *_USER_ITEM_KEYS).sortWithinPartitions(
            *_USER_ITEM_KEYS
        )
    )
    factors = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(model.userFactors.toDF("user", "likes")),
        lambda: materialize(model.itemFactors.toDF("item", "appeals")),
    )
    return Factors(*factors)


def _dot_product_score(item_vector: Column) -> Column:
    return sum(
        col("likes")[factor].cast("double") * item_vector[factor]
        for factor in range(NUM_FACTORS)
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *_USER_ITEM_KEYS, _dot_product_score(col("appeals")).alias("score")
    )


def _rank_by_factor(song_factors: DataFrame) -> DataFrame:
    """Rank songs per factor, with a 1-based ``depth`` and a ``weight`` that no song at or past that depth exceeds."""
    scale = 2.0**40
    weights = song_factors.select(
        "item", posexplode("appeals").alias("taste", "weight")
    )
    weights = weights.withColumn("lack", -ceil(col("weight") * scale)).withColumn(
        "weight", -col("lack") / scale
    )
    return materialize(
        Timeline.of(weights, ["taste"], ["lack", "item"])
        .running_sum("depth", lit(1))
        .rows
    )


def _popular_candidates(factors: Factors, ratings: DataFrame, k: int) -> DataFrame:
    """Generate popularity-based fallback candidates for users whose remaining songs all score 0.

    Songs are indexed by popularity, so each of a user's first ``k`` unheard songs is at most ``k`` positions after
    index 0 or after a song they have played.
    """
    anchors = (
        ratings.select(*_USER_ITEM_KEYS)
        .union(factors.users.select("user", lit(0)))
        .join(factors.users, "user")
    )
    next_items = explode(sequence(col("item") + 1, col("item") + k))
    return _score_pairs(
        anchors.withColumn("item", next_items).join(factors.songs, "item")
    )


def _top_unheard_items(candidates: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    unheard = candidates.join(ratings, _USER_ITEM_KEYS, "left_anti")
    return top_per_group(unheard, ["user"], [desc("score"), "item"], k)


@job
def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 10)
) -> DataFrame:
    """Train on plays before the cutoff date and recommend ten unheard songs to each listener."""
    return recommend_songs(
        read_listens(spark, data_dir).filter(col("ts") < midnight_ms(cutoff))
    )
