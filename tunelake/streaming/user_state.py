"""Maintain each user's latest known level and location from all four topics.

Each micro-batch appends one partial aggregate per user, and these are merged on read, so the cost of a batch scales
with its own size rather than the table's. A bucket is compacted once it reaches `MAX_WRITES` writes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_millis, when
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.events import known, has_valid_time_and_fields
from tunelake.jobs import job
from tunelake.schemas import POSITION_COLUMNS, TOPICS
from tunelake.sources.export import read_table, union_topics
from tunelake.sources.replay import replay_tables
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import BatchId, TableSpec
from tunelake.streaming.runner import await_streams_or_raise, start_stream

USER_STATE = TableSpec(
    "gold", "user_state", partition_by="user_bucket", sort_by=("user_id",)
)
MAX_WRITES = 32


def _event_ordered_struct(*columns: str) -> Column:
    """Build a struct with event-order fields first, so ``max`` picks the latest by event time, not arrival order."""
    return struct("ts", "topic", *POSITION_COLUMNS, *columns)


def _aggregate_user_states(states: DataFrame) -> DataFrame:
    return states.groupBy("user_id", "user_bucket").agg(
        F.sum("events").alias("events"),
        F.min("first_ts").alias("first_ts"),
        *(
            F.max(name).alias(name)
            for name in ("last_event", "last_level", "last_place")
        ),
    )


def start_user_state(
    lake: Lakehouse, streams: Mapping[str, DataFrame], every: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates events, given as one stream per topic, into the user state table."""
    events = union_topics(streams).filter(has_valid_time_and_fields("user_id"))
    states = events.select(
        "user_id",
        lake.user_bucket().alias("user_bucket"),
        lit(1).cast("bigint").alias("events"),
        col("ts").alias("first_ts"),
        _event_ordered_struct().alias("last_event"),
        when(known("level"), _event_ordered_struct("level")).alias("last_level"),
        when(known("city", "state"), _event_ordered_struct("city", "state")).alias(
            "last_place"
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table = lake.table(USER_STATE)
        to_compact = [
            bucket
            for bucket, writes in table.writes_per_partition().items()
            if writes >= MAX_WRITES
        ]
        table.replace(
            to_compact,
            _aggregate_user_states(
                table.read(to_compact).unionByName(batch_df) if to_compact else batch_df
            ),
            batch_id,
        )

    return start_stream(lake, USER_STATE, states, process_batch, every=every)


def read_user_state(lake: Lakehouse) -> DataFrame:
    """Return one merged state row per user, without the ordering fields used only to merge late events."""
    return _aggregate_user_states(lake.read(USER_STATE)).select(
        "user_id",
        "events",
        timestamp_millis("first_ts").alias("first_seen"),
        timestamp_millis("last_event.ts").alias("last_seen"),
        col("last_event.topic").alias("last_topic"),
        "last_level.level",
        "last_place.city",
        "last_place.state",
    )


@job
def stream_user_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all four topics and return each user's event count and latest level and location."""
    lake = Lakehouse.scratch(spark)
    columns = (
        "kafka_timestamp",
        *POSITION_COLUMNS,
        "ts",
        "user_id",
        "level",
        "city",
        "state",
    )
    for streams in replay_tables(
        {topic: read_table(spark, data_dir, topic).select(*columns) for topic in TOPICS}
    ):
        await_streams_or_raise(start_user_state(lake, streams))
    return read_user_state(lake)
