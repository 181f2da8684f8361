"""Compact the small files created by frequent appends to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, pmod, xxhash64

from tunelake.storage.scratch import materialize
from tunelake.storage.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_stats(table: Table) -> DataFrame:
    """Return the data file count and total bytes per partition. ``partition`` is null for unpartitioned tables."""
    files = table.files().withColumn(
        "partition", expr(table.partition_by or "CAST(NULL AS int)")
    )
    return files.groupBy("partition").agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite partitions that have too many files for their size and return the pre-compaction `file_stats`.

    Files are replaced atomically, so an interrupted run never loses or duplicates rows.
    """
    if table.append_only:
        raise ValueError(
            f"{table.path} is append-only: the streams that follow it would read merged files again"
        )
    stats_before = materialize(file_stats(table))
    target_count = ceil(col("bytes") / target_file_bytes)
    # Small enough to collect: one row per date or bucket.
    plan = stats_before.filter(col("files") > target_count).select(
        col("partition").alias("_partition"), target_count.alias("_files")
    )
    file_counts = dict(plan.collect())
    if file_counts and not table.partition_by:
        table.overwrite(table.read().repartition(file_counts[None]))
    elif file_counts:
        df = table.read(file_counts)
        repartitioned = (
            df.withColumn(
                "_row", xxhash64("_metadata.file_path", "_metadata.row_index")
            )
            .join(
                broadcast(plan), col(table.partition_by).eqNullSafe(col("_partition"))
            )
            .repartition(
                sum(file_counts.values()), table.partition_by, pmod("_row", "_files")
            )
        )
        table.replace(file_counts, repartitioned.select(df.columns), rebalance=False)
    return stats_before
