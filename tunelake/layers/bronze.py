"""Bronze layer: all raw rows, enriched with typed timestamps, coordinates, an ingestion date and a stable row ID."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, timestamp_millis, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.text import surrogate_key
from tunelake.functions.time import to_utc_date, null_if_invalid_ms, to_second
from tunelake.jobs import job
from tunelake.layers.tables import BRONZE
from tunelake.schemas import POSITION_COLUMNS, TOPICS
from tunelake.sources.export import stream_table, union_topics
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.upserts import append_unseen
from tunelake.streaming.runner import await_streams_or_raise, start_stream


def to_bronze(raw: DataFrame, keep_millis: bool = False) -> DataFrame:
    """Add the bronze columns to raw events. Timestamps outside 1970-9998 become null.

    ``bronze_id`` is derived from the message's topic, partition and offset, so it is stable across reloads.
    """
    to_timestamp = timestamp_millis if keep_millis else to_second
    return raw.withColumns(
        {
            "timestamp": to_timestamp(null_if_invalid_ms("ts")),
            "registration_time": to_timestamp(null_if_invalid_ms("registration")),
            "latitude": col("lat"),
            "longitude": col("lon"),
            "ingestion_date": to_utc_date(unix_millis(current_timestamp())),
            "bronze_id": surrogate_key("kafka_topic", *POSITION_COLUMNS),
        }
    )


def start_bronze(
    lake: Lakehouse, topic: str, raw: DataFrame, keep_millis: bool = False
) -> StreamingQuery:
    """Stream raw events into their bronze table. Existing IDs are skipped, so reloads are idempotent."""
    write_batch = partial(append_unseen, lake.table(BRONZE[topic]), keys=["bronze_id"])
    query_name = f"Streaming_Raw_to_Bronze_{topic}"
    return start_stream(
        lake, BRONZE[topic], to_bronze(raw, keep_millis), write_batch, name=query_name
    )


def load_bronze(lake: Lakehouse, raw_streams: Mapping[str, DataFrame]) -> None:
    """Load the raw rows added since the last run, using one stream per topic, and wait for completion."""
    await_streams_or_raise(
        *(start_bronze(lake, topic, raw) for topic, raw in raw_streams.items())
    )


@job
def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the four raw tables into bronze and return a union of the bronze tables' main columns."""
    lake = Lakehouse.scratch(spark)
    load_bronze(lake, {topic: stream_table(spark, data_dir, topic) for topic in TOPICS})
    events = union_topics({topic: lake.read(spec) for topic, spec in BRONZE.items()})
    base_columns = ("topic", *POSITION_COLUMNS, "ts", "user_id", "session_id", "level")
    return events.select(
        *base_columns, "timestamp", "registration_time", "latitude", "longitude"
    )
