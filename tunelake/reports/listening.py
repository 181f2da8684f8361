"""Listening reports: daily volume, peak concurrency and catalog coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    timestamp_millis,
    when,
)

from tunelake.functions.events import (
    SESSION_COLUMNS,
    SONG_COLUMNS,
    is_paid,
    play_ms,
    has_valid_time_and_fields,
)
from tunelake.functions.numbers import floor_to, total
from tunelake.functions.time import HOUR_MS, to_utc_date
from tunelake.jobs import job
from tunelake.layers.catalog import read_exported_catalog, song_dimension
from tunelake.sources.export import read_listens
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import TableSpec

DAILY_SUMMARY = TableSpec("gold", "listening_daily")


def daily_summary(listens: DataFrame) -> DataFrame:
    """Aggregate plays, listeners, songs, listening time and paid share by date, with a rolling 7-day play count."""
    daily_stats = (
        listens.filter(has_valid_time_and_fields())
        .groupBy(to_utc_date("ts").alias("listen_date"))
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            count_distinct(*SONG_COLUMNS).alias("songs"),
            total(play_ms()).alias("play_ms"),
            (count_if(is_paid()) / count("*")).alias("paid_share"),
        )
    )
    return (
        daily_stats.withColumn("ahead", explode(sequence(lit(0), lit(6))))
        .withColumn(
            "plays_7d",
            F.sum("plays").over(Window.partitionBy(date_add("listen_date", "ahead"))),
        )
        .filter(col("ahead") == 0)
        .drop("ahead")
    )


@job
def listening_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily gold summary table and return it."""
    return Lakehouse.scratch(spark).store(
        DAILY_SUMMARY, daily_summary(read_listens(spark, data_dir))
    )


def daily_peak_concurrency(listens: DataFrame) -> DataFrame:
    """Return each date's peak concurrency, measured at listen start times, and when it is first reached.

    Listens are split at hour boundaries, so the sweep line runs independently per hour. Start and end events are
    pre-aggregated by millisecond, which caps each window partition at 3.6 million rows regardless of input size.
    """
    start = col("ts")
    end = col("ts") + col("duration")
    hour = col("hour")
    boundary_events = array(
        struct(
            greatest(start, hour).alias("instant"),
            lit(1).alias("step"),
            (start >= hour).alias("is_start"),
        ),
        struct(
            end.alias("instant"), lit(-1).alias("step"), lit(False).alias("is_start")
        ),
    )
    concurrency = (
        listens.filter(has_valid_time_and_fields() & play_ms().isNotNull())
        .select(*SESSION_COLUMNS, "ts", "duration")
        .distinct()
        .withColumn(
            "hour", explode(sequence(floor_to(start, HOUR_MS), end - 1, lit(HOUR_MS)))
        )
        .select("hour", inline(boundary_events))
        .filter(col("instant") < hour + HOUR_MS)
        .groupBy("hour", "instant")
        .agg(F.sum("step").alias("step"), count_if("is_start").alias("starts"))
        .withColumn(
            "load", F.sum("step").over(Window.partitionBy("hour").orderBy("instant"))
        )
    )
    peak = F.min(struct((-col("load")).alias("negated"), "instant"))
    return (
        concurrency.filter(col("starts") > 0)
        .groupBy(to_utc_date("instant").alias("listen_date"))
        .agg(
            F.sum("starts").alias("starts"),
            (-peak["negated"]).alias("peak"),
            timestamp_millis(peak["instant"]).alias("peak_time"),
        )
    )


@job
def peak_concurrent_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak number of concurrent listens for capacity planning."""
    return daily_peak_concurrency(read_listens(spark, data_dir))


def coverage_by_decade(songs: DataFrame, listens: DataFrame) -> DataFrame:
    """Count distinct catalog songs per release decade and how many were played at least once."""
    release_year = F.min(when(col("year") > 0, col("year")))
    grouped_songs = songs.groupBy(
        col("artist_name").alias("artist"), col("title").alias("song")
    )
    return (
        grouped_songs.agg(floor_to(release_year, 10).alias("decade"))
        .join(listens.groupBy(*SONG_COLUMNS).count(), list(SONG_COLUMNS), "left")
        .groupBy("decade")
        .agg(
            count("*").alias("songs"),
            count("count").alias("played_songs"),
            total("count").alias("plays"),
        )
        .withColumn("played_share", col("played_songs") / col("songs"))
    )


@job
def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of catalog songs played at least once, by release decade."""
    return coverage_by_decade(
        song_dimension(read_exported_catalog(spark, data_dir)),
        read_listens(spark, data_dir),
    )
