"""Completeness checks for gaps in session item numbers and Kafka partition offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count_if,
    explode,
    greatest,
    lit,
    shiftleft,
    shiftright,
    when,
)

from tunelake.functions.events import SESSION_COLUMNS, known
from tunelake.functions.numbers import total
from tunelake.jobs import job
from tunelake.operators.timeline import Timeline
from tunelake.sources.export import read_events


def check_sessions(events: DataFrame) -> DataFrame:
    """Check that each session's item numbers start at 0 and have no gaps or duplicates.

    Item numbers are aggregated into bitmasks of 64 numbers each. A consecutive run starts at every set bit whose
    next lower bit is unset. The highest bit is carried over to the next mask, so no sort or window is needed.
    """
    item = col("item_in_session")
    is_original_row = col("spill") == 0
    bit_index = item.bitwiseAND(63).cast("int")
    masks = (
        events.filter(known("session_id"))
        .withColumn(
            "spill", explode(when(bit_index == 63, lit([0, 1])).otherwise(lit([0])))
        )
        .groupBy(
            *SESSION_COLUMNS, (shiftright(item, 6) + col("spill")).alias("mask_no")
        )
        .agg(
            count_if(is_original_row).alias("events"),
            count_if(item.isNull()).alias("unnumbered"),
            F.min(item).alias("first_item"),
            F.max(item).alias("last_item"),
            bit_or(
                when(
                    is_original_row,
                    call_function("shiftleft", lit(1).cast("bigint"), bit_index),
                )
            ).alias("mask"),
            F.max("spill").cast("bigint").alias("continues"),
        )
    )
    run_starts = col("mask").bitwiseAND(
        bitwise_not(shiftleft("mask", 1).bitwiseOR(col("continues")))
    )
    sessions = masks.groupBy(*SESSION_COLUMNS).agg(
        F.sum("events").alias("events"),
        F.sum("unnumbered").alias("unnumbered"),
        F.min("first_item").alias("first_item"),
        F.max("last_item").alias("last_item"),
        greatest(total(bit_count(run_starts)) - 1, lit(0)).alias("gaps"),
        (F.sum("events") - F.sum("unnumbered") - total(bit_count("mask"))).alias(
            "repeats"
        ),
    )
    issue_count = col("unnumbered") + col("gaps") + col("repeats")
    return sessions.withColumn(
        "intact", col("first_item").eqNullSafe(0) & (issue_count == 0)
    )


@job
def session_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each session's item numbers across all four topics for a missing start, gaps and duplicates."""
    return check_sessions(read_events(spark, data_dir))


def find_offset_gaps(events: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive rows of each topic partition."""
    timeline = Timeline.of(events, ["topic", "kafka_partition"], ["kafka_offset"])
    with_previous = timeline.previous("before", "kafka_offset", "kafka_timestamp").rows
    prev_offset = col("before.kafka_offset")
    offset = col("kafka_offset")
    return with_previous.filter(prev_offset + 1 < offset).select(
        "topic",
        "kafka_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        col("before.kafka_timestamp").alias("before_time"),
        col("kafka_timestamp").alias("after_time"),
    )


@job
def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages missing from the raw tables. Ingestion continues after data loss, so nothing else reports them."""
    return find_offset_gaps(read_events(spark, data_dir))
