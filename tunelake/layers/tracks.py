"""Track tables built from the audio analysis and listen count files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, greatest, lit

from tunelake.functions.numbers import truncate_to_integer
from tunelake.functions.time import SECOND_MS
from tunelake.jobs import job
from tunelake.operators.joins import union_all
from tunelake.schemas import ANALYSIS_FIELDS, LISTEN_COUNT_FIELDS, PITCH_FIELDS
from tunelake.session import run_concurrently
from tunelake.sources.delimited import field_count, parse_tab_separated, read_lines
from tunelake.sources.export import read_table
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import TableSpec

PLAYABLE_TRACKS = TableSpec("silver", "playable_tracks")
TRACK_ANALYSIS = TableSpec("silver", "track_analysis")
TRACK_ANALYSIS_QUARANTINE = TableSpec("silver", "track_analysis_quarantine")


def playable_tracks(
    analysis_lines: DataFrame, listen_count_lines: DataFrame
) -> DataFrame:
    """Inner join each track's audio features and duration (ms) to its artist and title from the listen counts."""
    track_metadata = parse_tab_separated(
        listen_count_lines, LISTEN_COUNT_FIELDS
    ).select("track_id", "artist_name", "title")
    duration_ms = truncate_to_integer(col("duration") * SECOND_MS, "bigint").alias(
        "duration_ms"
    )
    return (
        parse_tab_separated(analysis_lines, ANALYSIS_FIELDS)
        .join(track_metadata, "track_id")
        .select(
            "track_id",
            "song_id",
            "artist_name",
            "title",
            duration_ms,
            "loudness",
            "tempo",
        )
    )


def load_playable_tracks(
    lake: Lakehouse, analysis_path: str, listen_counts_path: str
) -> DataFrame:
    """Overwrite the playable tracks table with data from the two TSV files."""
    analysis = read_lines(lake.spark, analysis_path)
    listen_counts = read_lines(lake.spark, listen_counts_path)
    return lake.store(PLAYABLE_TRACKS, playable_tracks(analysis, listen_counts))


def load_track_analysis(lake: Lakehouse, lines: DataFrame) -> list[DataFrame]:
    """Write well-formed lines to a typed table, quarantine malformed lines unparsed, and return both DataFrames."""
    lines_with_field_count = lines.withColumn("field_count", field_count())
    malformed_lines = lines_with_field_count.filter(
        col("field_count") != len(ANALYSIS_FIELDS)
    )
    return run_concurrently(
        lake.spark,
        lambda: lake.store(TRACK_ANALYSIS, parse_tab_separated(lines, ANALYSIS_FIELDS)),
        lambda: lake.store(TRACK_ANALYSIS_QUARANTINE, malformed_lines),
    )


@job
def track_analysis_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the audio analysis and return each line's well-formed flag, main audio features and strongest pitch."""
    tracks, malformed_lines = load_track_analysis(
        Lakehouse.scratch(spark), read_table(spark, data_dir, "analysis_lines")
    )
    strongest_pitch_index = (
        array_position(array(*PITCH_FIELDS), greatest(*PITCH_FIELDS)) - 1
    )
    return union_all(
        [tracks.withColumn("field_count", lit(len(ANALYSIS_FIELDS))), malformed_lines]
    ).select(
        "line_id",
        "field_count",
        (col("field_count") == len(ANALYSIS_FIELDS)).alias("well_formed"),
        "song_id",
        "track_id",
        "duration",
        "loudness",
        "tempo",
        "sample_rate",
        "time_signature",
        strongest_pitch_index.cast("int").alias("strongest_key"),
    )
