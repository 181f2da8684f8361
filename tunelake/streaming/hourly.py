"""Aggregate plays by hour and subscription level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, timestamp_millis, trunc
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.events import play_ms, has_valid_time_and_fields
from tunelake.functions.numbers import floor_to, total
from tunelake.functions.time import HOUR_MS, to_utc_date
from tunelake.jobs import job
from tunelake.sources.export import read_listens
from tunelake.sources.replay import replay
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import BatchId, TableSpec
from tunelake.storage.upserts import upsert
from tunelake.streaming.runner import await_streams_or_raise, start_stream

HOURLY_LISTENS = TableSpec("gold", "hourly_listens", partition_by="month_start")


def start_hourly_listens(
    lake: Lakehouse, listens: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the hourly totals that change in each micro-batch.

    The state has only one row per hour and level, so it needs no watermark. Update mode emits totals rather than
    increments, which makes the write idempotent.
    """
    totals = (
        listens.filter(has_valid_time_and_fields())
        .groupBy(floor_to("ts", HOUR_MS).alias("hour"), "level")
        .agg(count("*").alias("plays"), total(play_ms()).alias("play_ms"))
        .select(
            timestamp_millis("hour").alias("hour_start"),
            "level",
            "plays",
            "play_ms",
            trunc(to_utc_date("hour"), "month").alias("month_start"),
        )
    )

    def upsert_totals(batch_df: DataFrame, batch_id: BatchId) -> None:
        upsert(lake.table(HOURLY_LISTENS), batch_df, ["hour_start", "level"])

    return start_stream(
        lake,
        HOURLY_LISTENS,
        totals,
        upsert_totals,
        every=every,
        output_mode="update",
        cache=True,
    )


@job
def stream_hourly_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listens as a stream and return hourly play counts and listening time by level."""
    lake = Lakehouse.scratch(spark)
    for listens in replay(
        read_listens(spark, data_dir).select(
            "kafka_timestamp", "ts", "level", "duration"
        )
    ):
        await_streams_or_raise(start_hourly_listens(lake, listens))
    return lake.read(HOURLY_LISTENS).drop("month_start")
