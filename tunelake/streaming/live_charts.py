"""Rank the most played songs in 24-hour windows that slide every six hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    timestamp_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.events import SONG_COLUMNS, has_valid_time_and_fields
from tunelake.functions.numbers import floor_to
from tunelake.functions.time import DAY_MS, HOUR_MS, to_utc_date
from tunelake.jobs import job
from tunelake.operators.ranking import top_per_group
from tunelake.sources.export import read_listens
from tunelake.sources.replay import replay
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import BatchId, TableSpec, in_partitions
from tunelake.streaming.runner import await_streams_or_raise, shift_dates, start_stream

SLIDE_MS = 6 * HOUR_MS
SLOT_PLAYS = TableSpec("silver", "song_slot_plays", partition_by="slot_date")
LIVE_CHARTS = TableSpec("gold", "live_charts", partition_by="window_date")


def build_window_charts(slot_plays: DataFrame, size: int) -> DataFrame:
    """Sum each six-hour slot's plays into the four windows containing it and return the top songs per window."""
    window_starts = sequence(
        col("slot") - (DAY_MS - SLIDE_MS), col("slot"), lit(SLIDE_MS)
    )
    per_window = slot_plays.withColumn("start", explode(window_starts)).groupBy(
        "start", *SONG_COLUMNS
    )
    ranked = top_per_group(
        per_window.agg(F.sum("plays").alias("plays")),
        ["start"],
        [desc("plays"), *SONG_COLUMNS],
        size,
    )
    return ranked.select(
        timestamp_millis("start").alias("window_start"),
        timestamp_millis(col("start") + DAY_MS).alias("window_end"),
        "position",
        *SONG_COLUMNS,
        "plays",
        to_utc_date("start").alias("window_date"),
    )


def start_live_charts(
    lake: Lakehouse, listens: DataFrame, size: int = 5, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's play counts per slot and song, then recompute the charts for the affected dates."""
    slot_plays = lake.table(SLOT_PLAYS)
    charts = lake.table(LIVE_CHARTS)

    def update_charts(batch_df: DataFrame, batch_id: BatchId) -> None:
        slot_plays.append(
            batch_df.groupBy("slot_date", "slot", *SONG_COLUMNS).agg(
                count("*").alias("plays")
            ),
            batch_id,
        )
        affected_dates = shift_dates(slot_plays.partitions_of(batch_df), -1, 0)
        ranked = build_window_charts(
            slot_plays.read(shift_dates(affected_dates, 0, 1)), size
        )
        charts.replace(
            affected_dates,
            ranked.filter(in_partitions("window_date", affected_dates)),
            batch_id,
        )

    listens_with_slot = listens.filter(has_valid_time_and_fields(*SONG_COLUMNS)).select(
        to_utc_date("ts").alias("slot_date"),
        floor_to("ts", SLIDE_MS).alias("slot"),
        *SONG_COLUMNS,
    )
    return start_stream(
        lake, LIVE_CHARTS, listens_with_slot, update_charts, every=every
    )


@job
def stream_sliding_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listens as a stream and return the five most played songs in each sliding 24-hour window."""
    lake = Lakehouse.scratch(spark)
    for listens in replay(
        read_listens(spark, data_dir).select("kafka_timestamp", "ts", *SONG_COLUMNS)
    ):
        await_streams_or_raise(start_live_charts(lake, listens))
    return lake.read(LIVE_CHARTS).drop("window_date")
