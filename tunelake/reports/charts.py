"""Song and artist popularity charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    isnotnull,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from tunelake.functions.events import SONG_COLUMNS, known, has_valid_time_and_fields
from tunelake.functions.numbers import is_in_integers
from tunelake.functions.time import to_utc_date, to_week_start
from tunelake.jobs import job
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import top_per_group
from tunelake.sources.export import read_listens
from tunelake.storage.scratch import materialize

# Per-task frequent-items summaries are merged on a single node, so cap their number.
MAX_SUMMARIES = 10_000


def weekly_charts(listens: DataFrame, size: int = 20) -> DataFrame:
    """Return each week's most played songs with their previous week's rank, even if it was outside the chart.

    To avoid a full sort, the previous rank is computed by counting the songs that ranked at least as high. Distinct
    listener counts cannot be summed before a shuffle, so they are computed only for the charted songs.
    """
    week_song_keys = ["week_start", *SONG_COLUMNS]
    valid_listens = listens.filter(has_valid_time_and_fields(*SONG_COLUMNS)).withColumn(
        "week_start", to_week_start("ts")
    )
    play_counts = materialize(
        valid_listens.groupBy(week_song_keys).agg(count("*").alias("plays"))
    )
    charts = materialize(
        top_per_group(play_counts, ["week_start"], [desc("plays"), *SONG_COLUMNS], size)
    )
    listeners = count_distinct("user_id").alias("listeners")
    charts_with_listeners = (
        lookup_join(valid_listens, charts, week_song_keys)
        .groupBy(charts.columns)
        .agg(listeners)
    )

    sort_key = struct((-col("plays")).alias("negated"), *SONG_COLUMNS).alias("standing")
    previous_week = play_counts.select(
        date_add("week_start", 7).alias("week_start"), *SONG_COLUMNS, sort_key
    )
    previous_sort_keys = previous_week.select(
        "week_start", col("standing").alias("rival")
    )
    previous_ranks = (
        lookup_join(
            previous_sort_keys,
            previous_week.join(charts, week_song_keys, "left_semi"),
            ["week_start"],
        )
        .filter(col("rival") <= col("standing"))
        .groupBy(*week_song_keys)
        .agg(count("*").cast("int").alias("previous_position"))
    )
    columns = (
        "week_start",
        "position",
        *SONG_COLUMNS,
        "plays",
        "listeners",
        "previous_position",
    )
    return charts_with_listeners.join(previous_ranks, week_song_keys, "left").select(
        *columns
    )


@job
def top_songs_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 most played songs of each week."""
    return weekly_charts(read_listens(spark, data_dir))


def detect_audience_spikes(
    listens: DataFrame, min_lift: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Find dates on which an artist's lift, (listeners + 1) / (trailing daily mean + 1), is at least ``min_lift``."""
    lookback_window = (
        Window.partitionBy("artist")
        .orderBy(unix_date("listen_date"))
        .rangeBetween(-lookback_days, -1)
    )
    listeners = col("listeners")
    prior_listeners = col("prior_listeners")
    return (
        listens.filter(has_valid_time_and_fields("user_id", "artist"))
        .groupBy("artist", to_utc_date("ts").alias("listen_date"))
        .agg(count_distinct("user_id").alias("listeners"))
        .withColumn(
            "prior_listeners", zeroifnull(F.sum(listeners).over(lookback_window))
        )
        .filter(
            lookback_days * (listeners + 1)
            >= min_lift * (prior_listeners + lookback_days)
        )
        .withColumn("lift", (listeners + 1) / (prior_listeners / lookback_days + 1))
    )


@job
def trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates on which an artist's listener count spikes relative to the previous seven days."""
    return detect_audience_spikes(read_listens(spark, data_dir))


def find_heavy_hitter_songs(listens: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find songs with at least ``min_share`` of all plays, with memory usage independent of catalog size.

    A frequent-items summary with ``2 / min_share`` counters has no false negatives. A second pass counts each
    candidate and groups all other songs together, so the play counts and the total are exact.
    """
    song_plays = listens.filter(known(*SONG_COLUMNS)).select(
        struct(*SONG_COLUMNS).alias("name"), xxhash64(*SONG_COLUMNS).alias("id")
    )
    (candidate_ids,) = (
        song_plays.coalesce(MAX_SUMMARIES).freqItems(["id"], min_share / 2).first()
    )
    candidate = when(is_in_integers("id", candidate_ids), col("name")).alias(
        "candidate"
    )
    play_counts = song_plays.groupBy(candidate).agg(count("*").alias("plays"))
    # The data is reduced to one row per candidate, so an unpartitioned window is safe.
    with_total = play_counts.withColumn(
        "total_plays", F.sum("plays").over(Window.partitionBy())
    )
    is_heavy_hitter = isnotnull("candidate") & (
        col("plays") / col("total_plays") >= min_share
    )
    return with_total.filter(is_heavy_hitter).select(
        "candidate.*", "plays", "total_plays"
    )


@job
def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report songs that account for at least 0.2% of all plays."""
    return find_heavy_hitter_songs(read_listens(spark, data_dir))
