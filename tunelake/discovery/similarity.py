"""Similarity search for listeners by songs played and for tracks by pitch profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, forall, min_by, when, xxhash64

from tunelake.functions.events import SONG_COLUMNS, known
from tunelake.jobs import job
from tunelake.operators.neighbors import nearest_neighbors
from tunelake.operators.partitions import ensure_parallelism
from tunelake.operators.similar_sets import find_similar_sets
from tunelake.schemas import ANALYSIS_FIELDS, PITCH_FIELDS
from tunelake.sources.delimited import parse_tab_separated
from tunelake.sources.export import read_listens, read_table


def find_similar_listeners(
    listens: DataFrame, min_jaccard: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Return user pairs whose sets of played songs have a Jaccard similarity of at least ``min_jaccard``."""
    user_songs = (
        listens.filter(known("user_id", *SONG_COLUMNS))
        .select("user_id", xxhash64(*SONG_COLUMNS))
        .toDF("owner", "element")
    )
    return find_similar_sets(user_songs, min_jaccard, min_songs).toDF(
        "user_a", "user_b", "shared_songs", "jaccard"
    )


@job
def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who play nearly the same songs, such as playlist followers or stream farms."""
    return find_similar_listeners(read_listens(spark, data_dir))


def extract_pitch_profiles(analysis_lines: DataFrame) -> DataFrame:
    """Return each track's twelve pitch strengths as ``vector``, from its first line with all values in [0, 1]."""
    valid_line_id = when(
        forall("vector", lambda strength: strength.between(0, 1)), col("line_id")
    )
    return (
        parse_tab_separated(ensure_parallelism(analysis_lines), ANALYSIS_FIELDS)
        .select(
            "line_id", col("track_id").alias("id"), array(*PITCH_FIELDS).alias("vector")
        )
        .groupBy("id")
        .agg(min_by("vector", valid_line_id).alias("vector"))
        .filter(known("id", "vector"))
    )


@job
def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five approximate nearest neighbors by pitch profile in the audio analysis."""
    profiles = extract_pitch_profiles(read_table(spark, data_dir, "analysis_lines"))
    return nearest_neighbors(profiles, size=5).toDF(
        "track_id", "position", "neighbor_id", "distance"
    )
