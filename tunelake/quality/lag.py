"""Latency metrics: delivery lag (event time to broker) and ingestion delay (broker to load)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, unix_millis

from tunelake.functions.events import has_valid_time_and_fields
from tunelake.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    to_utc_date,
    null_if_invalid_ms,
    to_week_start,
)
from tunelake.jobs import job
from tunelake.operators.ranking import lower_median
from tunelake.sources.export import read_events

PERCENTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def _with_lag(events: DataFrame) -> DataFrame:
    arrival_ms = unix_millis("kafka_timestamp")
    return events.withColumns(
        {"arrival": arrival_ms, "lag": arrival_ms - null_if_invalid_ms("ts")}
    )


def daily_lag(events: DataFrame) -> DataFrame:
    """Compute late-event counts, exact median and max lag, and max ingestion delay per topic and arrival date."""
    group_keys = ["topic", "arrival_date"]
    lag = col("lag")
    lags = _with_lag(events).withColumn("arrival_date", to_utc_date("arrival"))
    stats = lags.groupBy(*group_keys).agg(
        count("*").alias("events"),
        count_if(lag.isNull()).alias("untimed"),
        count_if(lag < 0).alias("early"),
        count_if(lag > MINUTE_MS).alias("over_minute"),
        count_if(lag > HOUR_MS).alias("over_hour"),
        count_if(lag > DAY_MS).alias("over_day"),
        F.max(lag).alias("max_lag_ms"),
        F.max(unix_millis("ingestion_timestamp") - col("arrival")).alias("max_wait_ms"),
    )
    medians = lower_median(lags, group_keys, "lag", "median_lag_ms")
    return stats.join(medians, group_keys, "left").select(
        *stats.columns[:-2], "median_lag_ms", *stats.columns[-2:]
    )


@job
def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag and ingestion delay per topic and arrival date."""
    return daily_lag(read_events(spark, data_dir))


def weekly_lag_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate weekly lag percentiles using mergeable sketches, with relative rank error at most ``1 / accuracy``."""
    weekly_stats = (
        _with_lag(events.filter(has_valid_time_and_fields()))
        .groupBy("topic", to_week_start("arrival").alias("week_start"))
        .agg(
            count("*").alias("events"),
            percentile_approx("lag", [*PERCENTILES.values()], accuracy).alias("lags"),
        )
    )
    return weekly_stats.withColumns(
        {name: col("lags")[index] for index, name in enumerate(PERCENTILES)}
    ).drop("lags")


@job
def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery lag per topic and week in a single pass."""
    return weekly_lag_percentiles(read_events(spark, data_dir))
