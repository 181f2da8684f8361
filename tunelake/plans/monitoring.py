"""Run the raw and bronze streams and record their failures and backlog in a status table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tunelake.layers.bronze import start_bronze
from tunelake.layers.raw import ensure_raw_tables, start_ingest
from tunelake.layers.tables import BRONZE, RAW
from tunelake.schemas import EVENT_FIELDS, POSITION_COLUMNS
from tunelake.session import run_concurrently
from tunelake.sources.broker import Broker
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import TableSpec, small_dataframe
from tunelake.streaming.runner import STATUS_SCHEMA, await_streams

STREAM_STATUS = TableSpec("gold", "stream_status")
_STATUS_COLUMNS = "run_no layer topic stream_name state stored_rows waiting_rows message duration_ms error".split()


def run_monitored(
    lake: Lakehouse,
    broker: Broker,
    transform: Callable[[str, DataFrame], DataFrame] = lambda topic, df: df,
) -> DataFrame:
    """Load new messages into raw and bronze, append one row per stream to `STREAM_STATUS` and return that table.

    Stream failures are recorded rather than raised: the other streams continue, and the next run resumes the
    failed one. ``transform`` can validate or modify each topic's raw stream before it is loaded into bronze.
    """

    def run_raw_stream(topic: str) -> tuple:
        start_query = partial(start_ingest, lake, broker, topic, EVENT_FIELDS[topic])
        return _monitor_stream(
            lake, RAW[topic], start_query, partial(broker.retained, lake.spark, topic)
        )

    def run_bronze_stream(topic: str) -> tuple:
        raw_table = lake.table(RAW[topic])
        start_query = partial(
            start_bronze, lake, topic, transform(topic, raw_table.read_stream())
        )
        return _monitor_stream(lake, BRONZE[topic], start_query, raw_table.read)

    statuses = run_concurrently(
        lake.spark, *(partial(run_raw_stream, topic) for topic in RAW)
    )
    ensure_raw_tables(lake)
    statuses += run_concurrently(
        lake.spark, *(partial(run_bronze_stream, topic) for topic in BRONZE)
    )

    table = lake.table(STREAM_STATUS)
    run_no = table.snapshot().load + 1
    schema = f"run_no int, layer string, topic string, stored_rows bigint, waiting_rows bigint, {STATUS_SCHEMA}"
    table.append(
        small_dataframe(
            lake.spark, [(run_no, *row) for row in statuses], schema
        ).select(_STATUS_COLUMNS)
    )
    return table.read()


def _monitor_stream(
    lake: Lakehouse,
    target: TableSpec,
    start_query: Callable[[], StreamingQuery],
    read_source: Callable[[], DataFrame],
) -> tuple:
    """Run a stream until it terminates and return its status row.

    A successful stream has no backlog, so the source is only read to count pending rows after a failure.
    """
    table = lake.table(target)
    snapshot_before = table.snapshot()
    (status,) = await_streams(start_query())
    rows_written = table.read_since(snapshot_before).count() if table.exists() else 0
    backlog = 0
    if status.failure:
        backlog = (
            read_source().join(table.read(), list(POSITION_COLUMNS), "left_anti")
            if table.exists()
            else read_source()
        ).count()
    return target.layer, target.name, rows_written, backlog, *status.as_row()
