"""Geographic reports: local play share per artist and impossible travel detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_millis, when

from tunelake.functions.events import has_valid_time_and_fields
from tunelake.functions.geo import distance_km, is_valid_coordinate
from tunelake.functions.numbers import total
from tunelake.functions.text import clean_artist
from tunelake.functions.time import MINUTE_MS
from tunelake.jobs import job
from tunelake.layers.catalog import artist_dimension, read_exported_catalog
from tunelake.layers.users import user_timeline
from tunelake.operators.joins import lookup_join
from tunelake.sources.export import read_listens


def local_play_shares(
    listens: DataFrame, artists: DataFrame, radius_km: float = 100
) -> DataFrame:
    """Compute the mean play distance and share of plays within ``radius_km`` for each artist with a known location."""
    location_counts = (
        listens.filter(is_valid_coordinate("lat", "lon"))
        .groupBy(clean_artist("artist").alias("name"), "lat", "lon")
        .count()
    )
    plays, km = col("count"), col("km")
    local_plays = total(when(km <= radius_km, plays))
    return (
        lookup_join(
            location_counts,
            artists.filter(is_valid_coordinate("latitude", "longitude")),
            ["name"],
        )
        .withColumn("km", distance_km("lat", "lon", "latitude", "longitude"))
        .groupBy(col("name").alias("artist_name"))
        .agg(
            F.sum(plays).alias("plays"),
            local_plays.alias("local_plays"),
            (local_plays / F.sum(plays)).alias("local_share"),
            (F.sum(km * plays) / F.sum(plays)).alias("mean_km"),
        )
    )


@job
def artist_local_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listeners' distance from each artist's home location and the share of local plays."""
    return local_play_shares(
        read_listens(spark, data_dir),
        artist_dimension(read_exported_catalog(spark, data_dir)),
    )


def detect_impossible_travel(
    listens: DataFrame, min_km: float = 500, max_gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Find users with consecutive listens more than ``min_km`` apart within ``max_gap_ms``."""
    timeline = user_timeline(
        listens.filter(
            has_valid_time_and_fields("user_id") & is_valid_coordinate("lat", "lon")
        )
    )
    is_impossible_travel = (col("ts") - col("before.ts") <= max_gap_ms) & (
        col("km") > min_km
    )
    return (
        timeline.previous("before", "ts", "lat", "lon")
        .rows.withColumn("km", distance_km("before.lat", "before.lon", "lat", "lon"))
        .groupBy("user_id")
        .agg(
            count("*").alias("listens"),
            count_if(is_impossible_travel).alias("jumps"),
            F.max(when(is_impossible_travel, col("km"))).alias("max_km"),
            timestamp_millis(F.min(when(is_impossible_travel, col("ts")))).alias(
                "first_jump"
            ),
        )
        .filter(col("jumps") > 0)
    )


@job
def shared_account_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely shared accounts based on impossible travel between consecutive listens."""
    return detect_impossible_travel(read_listens(spark, data_dir))
