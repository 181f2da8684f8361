"""Approximate distinct listeners per artist over any date range, from stored daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
)

from tunelake.functions.events import has_valid_time_and_fields
from tunelake.functions.time import to_utc_date
from tunelake.jobs import job
from tunelake.sources.export import read_listens
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import TableSpec

DAILY_REACH = TableSpec("gold", "artist_daily_reach")

# 2**13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of 1.2%.
SKETCH_BITS = 13


def daily_sketches(listens: DataFrame) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of listeners per artist and day."""
    # Hash user IDs first because the sketch ignores empty strings.
    listener_sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS)
    return (
        listens.filter(has_valid_time_and_fields("user_id", "artist"))
        .groupBy("artist", to_utc_date("ts").alias("listen_date"))
        .agg(count("*").alias("plays"), listener_sketch.alias("audience"))
    )


def monthly_reach(sketches: DataFrame) -> DataFrame:
    """Roll up plays and estimated listeners by artist and month. Rows with a null month hold all-time totals."""
    sketches_with_month = sketches.withColumn(
        "month_start", trunc("listen_date", "month")
    )
    return sketches_with_month.groupingSets(
        [["artist", "month_start"], ["artist"]], "artist", "month_start"
    ).agg(
        F.sum("plays").alias("plays"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("listeners"),
    )


@job
def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily sketches and merge them to estimate each artist's monthly and all-time listeners."""
    return monthly_reach(
        Lakehouse.scratch(spark).store(
            DAILY_REACH, daily_sketches(read_listens(spark, data_dir))
        )
    )
