"""Raw layer: all messages from the four event topics, parsed but not filtered."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.payloads import (
    field_value,
    has_field,
    extract_single_object,
    parse_fields,
)
from tunelake.jobs import job
from tunelake.layers.tables import INGEST_STATUS, PROGRESS, QUARANTINE, RAW
from tunelake.operators.joins import union_all
from tunelake.schemas import (
    ENVELOPE_FIELDS,
    EVENT_FIELDS,
    EXPORT_TABLES,
    Columns,
    json_name,
)
from tunelake.sources.broker import Broker, FileBroker
from tunelake.sources.export import read_table, table_glob
from tunelake.sources.replay import LandingDirectory, instalments
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import BatchId, TableSpec, empty_dataframe, small_dataframe
from tunelake.storage.upserts import append_unseen
from tunelake.streaming.runner import (
    STATUS_SCHEMA,
    await_streams_or_raise,
    raise_first_failure,
    start_stream,
    await_streams,
)

_FAILURE_COLUMNS = ("reason", "bad_fields", "payload")


@dataclass(frozen=True)
class IngestedBatch:
    """A batch of `parse_messages` rows that has just been written to its raw table."""

    lake: Lakehouse
    topic: str
    rows: DataFrame
    batch: BatchId
    duration_ms: int


PostIngestHook = Callable[[IngestedBatch], None]


def parse_messages(messages: DataFrame, fields: Columns) -> DataFrame:
    """Parse messages into envelope and typed event columns without dropping any rows.

    A type mismatch sets the field to null; a payload that is not a JSON object sets all fields to null. Failures are
    reported in ``reason``, ``bad_fields`` and the original ``payload``. All three are null for other messages.
    """
    field_exprs = [
        f"{field_value('event', json_name(name), dtype)} AS `{name}`"
        for name, dtype in fields.items()
    ]
    non_string_fields = sorted(
        (json_name(name), name) for name, dtype in fields.items() if dtype != "string"
    )
    mismatch_exprs = [
        f"if(`{name}` IS NULL AND {has_field('event', json_key)}, '{json_key}', NULL)"
        for json_key, name in non_string_fields
    ]
    is_malformed = isnotnull("payload") & isnull("event")
    has_type_mismatch = col("misfits") != ""
    return (
        messages.withColumn("document", parse_fields("payload", map(json_name, fields)))
        .withColumn("event", extract_single_object(col("document")))
        .selectExpr(
            *ENVELOPE_FIELDS,
            *field_exprs,
            "current_timestamp() AS ingestion_timestamp",
            "event",
            "payload",
        )
        .withColumn("misfits", concat_ws(",", *map(expr, mismatch_exprs)))
        .withColumns(
            {
                "reason": when(is_malformed, "malformed").when(
                    has_type_mismatch, "wrong_type"
                ),
                "bad_fields": when(has_type_mismatch, col("misfits")),
                "payload": when(is_malformed | has_type_mismatch, col("payload")),
            }
        )
        .drop("event", "misfits")
    )


def quarantine_failures(ingested: IngestedBatch) -> None:
    """Quarantine messages that failed parsing, preserving their raw payloads for inspection and replay."""
    failed_messages = ingested.rows.filter(col("reason").isNotNull()).select(
        *ENVELOPE_FIELDS, *_FAILURE_COLUMNS
    )
    ingested.lake.table(QUARANTINE[ingested.topic]).append(
        failed_messages, ingested.batch
    )


def log_progress(ingested: IngestedBatch) -> None:
    """Record the batch's row count and offset range per Kafka partition, along with its write duration."""
    partition_stats = ingested.rows.groupBy("kafka_topic", "kafka_partition").agg(
        count("*").alias("input_rows"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.max("kafka_timestamp").alias("last_arrival"),
        lit(ingested.batch.number).cast("bigint").alias("batch_id"),
        lit(ingested.duration_ms).cast("bigint").alias("duration_ms"),
    )
    ingested.lake.table(PROGRESS[ingested.topic]).append(
        partition_stats, ingested.batch
    )


def start_ingest(
    lake: Lakehouse,
    broker: Broker,
    topic: str,
    fields: Columns,
    follow_ups: Sequence[PostIngestHook] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Stream one topic into its raw table, skipping offsets that have already been ingested."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        start_time = time.monotonic()
        append_unseen(
            lake.table(RAW[topic]), batch_df.drop(*_FAILURE_COLUMNS), batch_id
        )
        ingested = IngestedBatch(
            lake, topic, batch_df, batch_id, int(1000 * (time.monotonic() - start_time))
        )
        for hook in follow_ups:
            hook(ingested)

    parsed_messages = parse_messages(broker.subscribe(lake.spark, topic), fields)
    query_name = f"Streaming_Kafka_to_Raw_{topic}"
    return start_stream(
        lake,
        RAW[topic],
        parsed_messages,
        write_batch,
        name=query_name,
        every=every,
        cache=True,
    )


def ingest(
    lake: Lakehouse,
    broker: Broker,
    topics: Mapping[str, Columns] = EVENT_FIELDS,
    follow_ups: Sequence[PostIngestHook] = (),
) -> None:
    """Ingest the messages received since the last run, using one stream per topic, and wait for completion."""
    await_streams_or_raise(
        *(
            start_ingest(lake, broker, topic, fields, follow_ups)
            for topic, fields in topics.items()
        )
    )


def ingest_with_status(
    lake: Lakehouse, broker: Broker, follow_ups: Sequence[PostIngestHook]
) -> None:
    """Ingest all topics and append each stream's final status to the status table before raising any failure."""
    statuses = await_streams(
        *(
            start_ingest(lake, broker, *topic_and_fields, follow_ups)
            for topic_and_fields in EVENT_FIELDS.items()
        )
    )
    status_df = small_dataframe(
        lake.spark, [status.as_row() for status in statuses], STATUS_SCHEMA
    )
    lake.table(INGEST_STATUS).append(
        status_df.withColumn("ended_at", current_timestamp())
    )
    raise_first_failure(statuses)


def ensure_raw_tables(lake: Lakehouse) -> None:
    """Create any missing raw tables, so that batch and streaming reads work for topics with no messages yet."""
    for topic, spec in RAW.items():
        if not lake.table(spec).exists():
            lake.table(spec).append(
                empty_dataframe(lake.spark, EXPORT_TABLES[topic]), marks={}
            )


def read_topics(lake: Lakehouse, tables: Mapping[str, TableSpec]) -> DataFrame:
    """Read and union the given per-topic tables."""
    return union_all(map(lake.read, tables.values()))


def create_export_broker(data_dir: str) -> FileBroker:
    """Create a file-based broker over the messages in an export directory."""
    return FileBroker(table_glob(data_dir, "topic_messages"))


@job
def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four event topics and return the union of the raw tables, one row per message."""
    lake = Lakehouse.scratch(spark)
    ingest(lake, create_export_broker(data_dir))
    return read_topics(lake, RAW).drop("ingestion_timestamp")


@job
def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the four event topics and return the messages that failed parsing, with the failure reason."""
    lake = Lakehouse.scratch(spark)
    ingest(lake, create_export_broker(data_dir), follow_ups=[quarantine_failures])
    return read_topics(lake, QUARANTINE).select(
        col("kafka_topic").alias("topic"),
        col("kafka_partition").alias("msg_partition"),
        col("kafka_offset").alias("msg_offset"),
        "reason",
        "bad_fields",
        md5("payload").alias("value_md5"),
    )


def read_ingest_progress(lake: Lakehouse) -> DataFrame:
    """Aggregate the progress tables into cumulative ingestion metrics per topic and partition."""
    return (
        read_topics(lake, PROGRESS)
        .groupBy(
            col("kafka_topic").alias("topic"),
            col("kafka_partition").alias("msg_partition"),
        )
        .agg(
            F.sum("input_rows").alias("input_rows"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.max("last_arrival").alias("last_arrival"),
            count("*").alias("batches"),
        )
    )


@job
def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages in several batches and report ingestion progress per topic and partition."""
    lake = Lakehouse.scratch(spark)
    messages = read_table(spark, data_dir, "topic_messages")
    landing_dir = LandingDirectory(messages)
    for batch in instalments(messages, "msg_timestamp"):
        landing_dir.deliver(batch)
        ingest_with_status(
            lake, FileBroker(landing_dir.pattern), follow_ups=[log_progress]
        )
    return read_ingest_progress(lake)


def start_live_ingest(
    lake: Lakehouse, broker: Broker, every: str
) -> list[StreamingQuery]:
    """Start long-running streams for the four topics at a trigger interval, with quarantine and progress logging."""
    hooks = [quarantine_failures, log_progress]
    return [
        start_ingest(lake, broker, topic, fields, hooks, every)
        for topic, fields in EVENT_FIELDS.items()
    ]


@contextmanager
def subscribed(lake: Lakehouse, broker: Broker, every: str) -> Iterator[None]:
    """Ingest in the background during a ``with`` block. On normal exit, process all available data before stopping."""
    queries = start_live_ingest(lake, broker, every)
    try:
        yield
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def lost_messages(lake: Lakehouse) -> DataFrame:
    """Return per-partition ingestion progress and the number of lost messages, inferred from offset gaps."""
    expected_count = col("last_offset") - col("first_offset") + 1
    return (
        read_ingest_progress(lake)
        .withColumn("lost_messages", expected_count - col("input_rows"))
        .drop("batches")
    )
