"""Reconciliation checks between tables that should be consistent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    when,
    xxhash64,
)

from tunelake.functions.events import SONG_COLUMNS, known, play_ms
from tunelake.functions.numbers import total
from tunelake.functions.time import SECOND_MS
from tunelake.jobs import job
from tunelake.layers.bronze import load_bronze
from tunelake.layers.catalog import read_exported_catalog, song_dimension
from tunelake.layers.tables import BRONZE
from tunelake.operators.joins import lookup_join, merge_counts
from tunelake.schemas import TOPICS
from tunelake.sources.export import read_listens, read_table, stream_table, union_topics
from tunelake.storage.lakehouse import Lakehouse


def compare_layers(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare row counts and contents per Kafka partition, and count bronze's distinct IDs and timestamped rows.

    Contents are compared using an order-independent checksum of the raw columns, which avoids a row-level join.
    """
    # xxhash64 skips nulls, so include null flags to detect a value that moved to a previously null column.
    checksum = F.sum(
        xxhash64(*raw.columns, *map(isnull, raw.columns)).cast("decimal(20, 0)")
    )
    raw_stats = raw.groupBy("kafka_partition").agg(
        count("*").alias("raw_rows"), checksum.alias("raw_sum")
    )
    bronze_stats = bronze.groupBy("kafka_partition").agg(
        count("*").alias("bronze_rows"), checksum.alias("bronze_sum")
    )
    metadata_stats = bronze.groupBy("kafka_partition").agg(
        count_distinct("bronze_id").alias("bronze_ids"),
        count_if(known("ingestion_timestamp", "ingestion_date")).alias("stamped_rows"),
    )
    comparison = merge_counts(
        [raw_stats, bronze_stats, metadata_stats], "kafka_partition"
    )
    return comparison.withColumn(
        "same_contents", col("raw_sum") == col("bronze_sum")
    ).drop("raw_sum", "bronze_sum")


@job
def bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and check that it contains every raw row unchanged, with ingestion metadata and a unique ID."""
    lake = Lakehouse.scratch(spark)
    load_bronze(lake, {topic: stream_table(spark, data_dir, topic) for topic in TOPICS})
    comparison = union_topics(
        {
            topic: compare_layers(
                read_table(spark, data_dir, topic), lake.read(BRONZE[topic])
            )
            for topic in TOPICS
        }
    )
    return comparison.select("topic", *comparison.drop("topic").columns)


def find_duration_mismatches(
    listens: DataFrame, songs: DataFrame, tolerance_ms: int = SECOND_MS
) -> DataFrame:
    """Return songs with listen durations (ms) that are implausible or outside the catalog's range (seconds)."""

    def count_listens_if(condition: Column) -> Column:
        return total(when(condition, col("count")))

    duration_bounds = songs.groupBy(
        col("artist_name").alias("artist"), col("title").alias("song")
    ).agg(
        (F.min("duration") * SECOND_MS - tolerance_ms).alias("shortest"),
        (F.max("duration") * SECOND_MS + tolerance_ms).alias("longest"),
    )
    return (
        lookup_join(
            listens.groupBy(*SONG_COLUMNS, play_ms().alias("ms")).count(),
            duration_bounds,
            SONG_COLUMNS,
        )
        .groupBy(*SONG_COLUMNS)
        .agg(
            F.sum("count").alias("listens"),
            count_listens_if(isnull("ms")).alias("implausible"),
            count_listens_if(col("ms") < col("shortest")).alias("too_short"),
            count_listens_if(col("ms") > col("longest")).alias("too_long"),
        )
        .filter(col("implausible") + col("too_short") + col("too_long") > 0)
    )


@job
def listen_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs whose listen durations differ from the catalog, which distorts listening time metrics."""
    return find_duration_mismatches(
        read_listens(spark, data_dir),
        song_dimension(read_exported_catalog(spark, data_dir)),
    )
