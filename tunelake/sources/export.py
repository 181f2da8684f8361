"""Readers for an export directory: one ``<table>.parquet`` file or directory per table in `schemas.EXPORT_TABLES`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tunelake.functions.time import midnight_timestamp
from tunelake.operators.joins import union_all
from tunelake.schemas import EXPORT_TABLES, LISTENS, TOPICS, to_ddl
from tunelake.storage.table import BATCH_BYTES

# Default cutoff date for jobs that split an export into an initial load and an incremental batch.
FIRST_LOAD_END = date(2025, 2, 15)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """Return a glob matching only this table. File streams accept a directory or glob, but not a single file path."""
    return f"{data_dir}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(EXPORT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTENS)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files in place as a streaming DataFrame."""
    reader = spark.readStream.schema(to_ddl(EXPORT_TABLES[name])).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return reader.parquet(table_glob(data_dir, name))


def union_topics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-topic DataFrames, adding a ``topic`` column and filling missing columns with null."""
    return union_all(df.withColumn("topic", lit(topic)) for topic, df in tables.items())


def read_events(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Read and union the raw event tables, with the source table name in a ``topic`` column."""
    return union_topics({topic: read_table(spark, data_dir, topic) for topic in topics})


def split_by_load_date(
    df: DataFrame, cutoff_date: date, timestamp_column: str = "ingestion_timestamp"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those loaded before ``cutoff_date`` (UTC) and those loaded on or after it."""
    is_before_cutoff = col(timestamp_column) < midnight_timestamp(cutoff_date)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
