"""Helpers for controlling partition counts and parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer input files than cores. Use before expensive per-row work.

    A gzip file or a Parquet row group is read by a single task. With enough input files, no shuffle is added.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df
