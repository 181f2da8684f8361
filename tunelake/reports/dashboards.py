"""Reports on the wide view. Every row counts as a play, including join fan-out from duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    unix_millis,
)

from tunelake.functions.events import is_paid
from tunelake.functions.numbers import floor_div
from tunelake.functions.time import HOUR_MS
from tunelake.jobs import job
from tunelake.operators.ranking import top_per_group
from tunelake.plans.star import load_wide_fact_from_export
from tunelake.storage.scratch import materialize


def latest_listens(wide_fact: DataFrame, size: int = 10) -> DataFrame:
    """Return the ``size`` most recent rows, numbered from 1."""
    display_cols = ("user_id", "level", "artist_name", "song_name", "city", "state")
    sort_order = [desc("timestamp"), *map(asc_nulls_last, display_cols)]
    latest = (
        wide_fact.select("timestamp", *display_cols).orderBy(*sort_order).limit(size)
    )
    return top_per_group(latest, [], sort_order, size).select(
        "position", "timestamp", *display_cols
    )


@job
def wide_fact_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten most recent listens in the wide view."""
    return latest_listens(load_wide_fact_from_export(spark, data_dir))


def state_charts(wide_fact: DataFrame, size: int = 5) -> DataFrame:
    """Return each state's most played artists with their share of the state's plays."""
    artist_counts = materialize(
        wide_fact.groupBy("state", "artist_name").agg(
            count("*").alias("plays"), count_distinct("user_id").alias("listeners")
        )
    )
    state_totals = artist_counts.groupBy("state").agg(
        F.sum("plays").alias("state_plays")
    )
    share = (col("plays") / col("state_plays")).alias("state_share")
    return (
        top_per_group(artist_counts, ["state"], [desc("plays"), "artist_name"], size)
        .join(state_totals, "state")
        .select("state", "position", "artist_name", "plays", "listeners", share)
    )


@job
def top_artists_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most played artists in each state."""
    return state_charts(load_wide_fact_from_export(spark, data_dir))


def activity_by_weekday_hour(wide_fact: DataFrame) -> DataFrame:
    """Count plays and listeners for all 168 weekday (1 is Sunday) and UTC hour combinations, including empty ones."""
    hour_of_day = (
        (floor_div(unix_millis("date_hour"), HOUR_MS) % 24)
        .cast("int")
        .alias("hour_of_day")
    )
    hourly_counts = wide_fact.groupBy("day_of_week", hour_of_day).agg(
        count("*").alias("plays"),
        count_if(is_paid()).alias("paid_plays"),
        count_distinct("user_id").alias("listeners"),
    )
    grid = wide_fact.sparkSession.range(7 * 24, numPartitions=1).select(
        (floor_div("id", 24) + 1).cast("int").alias("day_of_week"),
        (col("id") % 24).cast("int").alias("hour_of_day"),
    )
    return grid.join(hourly_counts, grid.columns, "left").fillna(0)


@job
def listening_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays and listeners for every weekday and hour."""
    return activity_by_weekday_hour(load_wide_fact_from_export(spark, data_dir))
