"""Alerts for accounts with many failed logins in a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.events import has_valid_time_and_fields
from tunelake.functions.numbers import floor_div
from tunelake.functions.time import MINUTE_MS, to_utc_date
from tunelake.jobs import job
from tunelake.schemas import AUTHS
from tunelake.sources.export import read_table
from tunelake.sources.replay import replay
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import BatchId, TableSpec, in_partitions
from tunelake.streaming.runner import await_streams_or_raise, shift_dates, start_stream

WINDOW_MS = 10 * MINUTE_MS
LOGIN_FAILURES = TableSpec("silver", "login_failures", partition_by="event_date")
LOGIN_ALERTS = TableSpec("gold", "login_alerts", partition_by="event_date")


def count_recent_failures(failures: DataFrame) -> DataFrame:
    """For each distinct failure, return the user's failure count and first failure time in the trailing ten minutes.

    Failures are grouped into ten-minute buckets, and each is also copied into the next bucket. A failure's count is
    the originals in its bucket up to its time offset, plus the copies after that offset. Both are running counts in
    a bounded window partition; a sliding frame would rescan the whole window for every attempt during an attack.
    """
    ts, is_copy = col("ts"), col("is_copy") == 1
    bucket_window = Window.partitionBy(
        "user_id", floor_div("ts", WINDOW_MS) + col("is_copy")
    )
    after_offset = bucket_window.orderBy((ts % WINDOW_MS).desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    count_in_bucket = count_if(~is_copy).over(bucket_window) - count_if(~is_copy).over(
        after_offset
    )
    first_ts = coalesce(
        F.min(when(is_copy, ts)).over(after_offset),
        F.min(when(~is_copy, ts)).over(bucket_window),
    )
    return (
        failures.select("user_id", "ts")
        .distinct()
        .withColumn("is_copy", explode(lit([0, 1])))
        .withColumns(
            {
                "failures": count_in_bucket + count_if(is_copy).over(after_offset),
                "first_ts": first_ts,
            }
        )
        .filter(~is_copy)
        .select(
            "user_id",
            timestamp_millis("ts").alias("alert_time"),
            timestamp_millis("first_ts").alias("first_failure"),
            "failures",
            to_utc_date("ts").alias("event_date"),
        )
    )


def start_login_alerts(
    lake: Lakehouse, auths: DataFrame, threshold: int = 5, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's failed logins, then recompute the alerts for the affected dates."""
    failures = lake.table(LOGIN_FAILURES)
    alerts = lake.table(LOGIN_ALERTS)

    def update_alerts(batch_df: DataFrame, batch_id: BatchId) -> None:
        failures.append(batch_df, batch_id)
        affected_date = explode(array("event_date", to_utc_date(col("ts") + WINDOW_MS)))
        dates = alerts.partitions_of(batch_df.select(affected_date.alias("event_date")))
        counts = count_recent_failures(failures.read(shift_dates(dates, -1, 0)))
        alerts.replace(
            dates,
            counts.filter(
                (col("failures") >= threshold) & in_partitions("event_date", dates)
            ),
            batch_id,
        )

    failed_logins = auths.filter(has_valid_time_and_fields("user_id") & ~col("success"))
    failures_with_date = failed_logins.select(
        "user_id", "ts", to_utc_date("ts").alias("event_date")
    )
    return start_stream(
        lake, LOGIN_ALERTS, failures_with_date, update_alerts, every=every
    )


@job
def stream_failed_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream auth events and return an alert for each failed login that is at least the user's fifth in ten minutes."""
    lake = Lakehouse.scratch(spark)
    for auths in replay(
        read_table(spark, data_dir, AUTHS).select(
            "kafka_timestamp", "user_id", "ts", "success"
        )
    ):
        await_streams_or_raise(start_login_alerts(lake, auths))
    return lake.read(LOGIN_ALERTS).drop("event_date")
