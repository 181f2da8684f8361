"""Deduplicate listens that producers delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.events import SESSION_COLUMNS, SONG_COLUMNS
from tunelake.functions.time import to_utc_date, null_if_invalid_ms
from tunelake.jobs import job
from tunelake.operators.joins import null_safe_anti_join
from tunelake.schemas import POSITION_COLUMNS
from tunelake.sources.export import read_listens
from tunelake.sources.replay import replay
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import BatchId, TableSpec
from tunelake.storage.upserts import read_user_days
from tunelake.streaming.runner import await_streams_or_raise, start_stream

UNIQUE_LISTENS = TableSpec("silver", "unique_listens", partition_by="listen_date")
EVENT_DEDUP_KEYS = (*SESSION_COLUMNS, "item_in_session", "ts")


def start_dedupe(
    lake: Lakehouse, listens: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each event once, no matter how late its duplicates arrive. Rows with a null ``ts`` are all kept.

    Duplicates share a user and ``ts``, so each batch is compared only with stored rows for the same users and dates.
    Stateful deduplication would need either unbounded state or a watermark that evicts old events.
    """
    table = lake.table(UNIQUE_LISTENS)

    def append_deduplicated(batch_df: DataFrame, batch_id: BatchId) -> None:
        events = batch_df.filter(col("ts").isNotNull()).dropDuplicates(
            list(EVENT_DEDUP_KEYS)
        )
        if table.exists():
            existing = read_user_days(table, batch_df).filter(col("ts").isNotNull())
            events = null_safe_anti_join(events, existing, EVENT_DEDUP_KEYS)
        table.append(events.unionByName(batch_df.filter(col("ts").isNull())), batch_id)

    listens_with_date = listens.withColumn(
        "listen_date", to_utc_date(null_if_invalid_ms("ts"))
    )
    return start_stream(
        lake, UNIQUE_LISTENS, listens_with_date, append_deduplicated, every=every
    )


@job
def stream_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listens as a stream and return them deduplicated."""
    lake = Lakehouse.scratch(spark)
    columns = (*EVENT_DEDUP_KEYS, *POSITION_COLUMNS, *SONG_COLUMNS)
    for listens in replay(
        read_listens(spark, data_dir).select(*columns, "kafka_timestamp")
    ):
        await_streams_or_raise(start_dedupe(lake, listens))
    return lake.read(UNIQUE_LISTENS).select(*columns)
