"""Route late-arriving listens to a side table, using an event-time watermark per Kafka partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.time import HOUR_MS, null_if_invalid_ms, is_valid_epoch_ms
from tunelake.jobs import job
from tunelake.operators.timeline import Timeline
from tunelake.schemas import POSITION_COLUMNS
from tunelake.sources.export import read_listens
from tunelake.sources.replay import replay
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import cached
from tunelake.storage.table import BatchId, TableSpec, empty_dataframe
from tunelake.streaming.runner import await_streams_or_raise, start_stream

LATE_LISTENS = TableSpec("silver", "late_listens")
ON_TIME_LISTENS = TableSpec("silver", "timely_listens")
PARTITION_WATERMARKS = TableSpec("silver", "listen_partition_marks")

_WATERMARK_COLUMNS = {"kafka_partition": "int", "mark_ms": "bigint"}


def measure_lateness(listens: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add each listen's lag behind its partition's watermark (``behind_ms``) and the updated watermark (``mark_ms``).

    The watermark is the maximum event time at any lower offset. Event times are capped at the broker timestamp, so
    one client's clock skew cannot make other events late. ``watermarks`` holds the ``mark_ms`` from earlier batches.
    """
    capped_ts = when(
        is_valid_epoch_ms("ts"), least("ts", unix_millis("kafka_timestamp"))
    )
    return (
        Timeline.of(listens, ["kafka_partition"], ["kafka_offset"])
        .max_before("mark_in_batch", capped_ts)
        .rows.join(watermarks, "kafka_partition", "left")
        .withColumn(
            "behind_ms", greatest("mark_ms", "mark_in_batch") - null_if_invalid_ms("ts")
        )
        .withColumn("mark_ms", greatest("mark_ms", "mark_in_batch", capped_ts))
        .drop("mark_in_batch")
    )


def start_late_routing(
    lake: Lakehouse,
    listens: DataFrame,
    tolerance_ms: int = HOUR_MS,
    every: str | None = None,
) -> StreamingQuery:
    """Append late listens to a side table and the rest to the main table. Each partition must arrive in offset order.

    Unlike Spark's watermark, this one is per partition and advances row by row, so batch boundaries do not matter.
    """
    late_table, on_time_table, watermark_table = map(
        lake.table, (LATE_LISTENS, ON_TIME_LISTENS, PARTITION_WATERMARKS)
    )
    is_late = coalesce(col("behind_ms") > tolerance_ms, lit(False))

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        previous = (
            watermark_table.read()
            if watermark_table.exists()
            else empty_dataframe(lake.spark, _WATERMARK_COLUMNS)
        )
        with cached(measure_lateness(batch_df, previous)) as with_lateness:
            late_table.append(with_lateness.filter(is_late).drop("mark_ms"), batch_id)
            on_time_table.append(
                with_lateness.filter(~is_late).drop("mark_ms", "behind_ms"), batch_id
            )
            # Commit the watermarks last, so a batch that is retried after a crash is routed the same way.
            watermarks = previous.unionByName(with_lateness.select(*_WATERMARK_COLUMNS))
            watermark_table.overwrite(
                watermarks.groupBy("kafka_partition").agg(
                    F.max("mark_ms").alias("mark_ms")
                ),
                batch_id,
            )

    return start_stream(lake, LATE_LISTENS, listens, route_batch, every=every)


@job
def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay listens as a stream and return those more than an hour behind their partition's watermark."""
    lake = Lakehouse.scratch(spark)
    columns = (*POSITION_COLUMNS, "user_id", "ts")
    for listens in replay(
        read_listens(spark, data_dir).select(*columns, "kafka_timestamp"),
        "kafka_offset",
    ):
        await_streams_or_raise(start_late_routing(lake, listens))
    return lake.read(LATE_LISTENS).select(*columns, "behind_ms")
