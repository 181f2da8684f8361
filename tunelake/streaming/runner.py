"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import cached, temporary_copies
from tunelake.storage.table import BatchId, TableSpec

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, BatchId], None]

STATUS_SCHEMA = (
    "stream_name string, state string, message string, duration_ms bigint, error string"
)


class StreamStatus(NamedTuple):
    """The final status reported by a streaming query and the time spent waiting for it."""

    name: str
    message: str
    duration_ms: int
    failure: StreamingQueryException | None

    def as_row(self) -> tuple[str, str, str, int, str | None]:
        """Return the status as a row matching `STATUS_SCHEMA`."""
        state, error = (
            ("failed", str(self.failure)) if self.failure else ("finished", None)
        )
        return self.name, state, self.message, self.duration_ms, error


def start_stream(
    lake: Lakehouse,
    target: TableSpec,
    stream: DataFrame,
    handler: BatchHandler,
    *,
    name: str | None = None,
    every: str | None = None,
    output_mode: str = "append",
    cache: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, resuming from the target table's checkpoint.

    The query uses the ``availableNow`` trigger unless ``every`` sets a processing-time interval such as '30 seconds'.
    Batch IDs include the query ID stored in the checkpoint, so a batch replayed after a crash is recognised, while
    a query that lost its checkpoint and restarts at batch 0 is not mistaken for the previous one.
    Set ``cache`` for batches that are expensive to compute and read more than once. DataFrames materialized during
    a batch are released when it ends. The query name is prefixed with the lakehouse name and defaults to the target
    table's layer and name.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_copies(), cached(batch_df) if cache else nullcontext():
            handler(batch_df, BatchId(query_id, batch_number))

    query_name = (
        f"{lake.name}.{name}" if name else f"{lake.name}.{target.layer}.{target.name}"
    )
    writer = (
        stream.writeStream.queryName(query_name)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", lake.checkpoint(target)).start()


def await_streams(*queries: StreamingQuery) -> list[StreamStatus]:
    """Wait for all queries to finish or fail, and log and return their statuses."""
    start_time = time.monotonic()

    def await_query(query: StreamingQuery) -> StreamStatus:
        failure = None
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            failure = error
        message = query.status["message"]
        elapsed_ms = int(1000 * (time.monotonic() - start_time))
        log.log(
            logging.ERROR if failure else logging.INFO,
            "stream %s after %s ms: %s",
            query.name,
            elapsed_ms,
            message,
        )
        return StreamStatus(query.name.partition(".")[2], message, elapsed_ms, failure)

    with ThreadPoolExecutor(max(len(queries), 1)) as pool:
        return list(pool.map(await_query, queries))


def raise_first_failure(statuses: Iterable[StreamStatus]) -> None:
    for status in statuses:
        if status.failure:
            raise status.failure


def await_streams_or_raise(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate before raising the first failure, so it does not interrupt the others."""
    raise_first_failure(await_streams(*queries))


def shift_dates(dates: Iterable[date], *offsets: int) -> set[date]:
    """Shift each date by each offset in days, to find partitions adjacent to those affected by a batch."""
    return {day + timedelta(offset) for day in dates for offset in offsets}
