"""Audience reports: active users, retention, breakdowns and listener profiles.

Events are pre-aggregated to one row per user and day (or week) before any window function runs. This bounds each
user's window partition by the number of dates, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from tunelake.functions.events import known, play_ms, has_valid_time_and_fields
from tunelake.functions.numbers import total
from tunelake.functions.text import unknown_if_null
from tunelake.functions.time import to_utc_date, null_if_invalid_ms, to_week_start
from tunelake.jobs import job
from tunelake.sources.export import read_events, read_listens

WEEK_DAYS = 7
MONTH_DAYS = 30


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact distinct user counts over rolling 1, 7 and 30-day windows for each date with activity.

    Each user is counted via their latest active day on or before the report date. Users are aggregated by active day
    and by how long it remains their latest, so only the aggregated counts are exploded over the following dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    span_days = least(datediff(lead("day").over(user_window), "day"), lit(MONTH_DAYS))
    span_counts = (
        events.filter(has_valid_time_and_fields("user_id"))
        .select("user_id", to_utc_date("ts").alias("day"))
        .distinct()
        .withColumns(
            {"span": span_days, "is_first": lag("day").over(user_window).isNull()}
        )
        .groupBy("day", "span")
        .agg(count("*").alias("users"), count_if("is_first").alias("newcomers"))
    )

    def count_users_within(days: int, count_col: str = "users") -> Column:
        return total(when(col("age") < days, col(count_col)))

    return (
        span_counts.withColumn("age", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(date_add("day", "age").alias("active_date"))
        .agg(
            count_users_within(1).alias("users_1d"),
            count_users_within(WEEK_DAYS).alias("users_7d"),
            count_users_within(MONTH_DAYS).alias("users_30d"),
            count_users_within(1, "newcomers").alias("new_users"),
        )
        .filter(col("users_1d") > 0)
        .withColumn("stickiness", col("users_1d") / col("users_30d"))
    )


@job
def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, weekly and monthly active users across all four topics."""
    return rolling_active_users(read_events(spark, data_dir))


def weekly_retention(listens: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort that listens in its registration week and in each later week."""
    user_window = Window.partitionBy("user_id")
    return (
        listens.filter(has_valid_time_and_fields("user_id"))
        .groupBy("user_id", to_week_start("ts").alias("week"))
        .agg(F.min(null_if_invalid_ms("registration")).alias("registered"))
        .withColumn("registered", F.min("registered").over(user_window))
        .withColumn("is_first_week", col("week") == F.min("week").over(user_window))
        .filter(known("registered"))
        .withColumn("cohort_week", to_week_start("registered"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / WEEK_DAYS).cast("int").alias("week_no"),
        )
        .agg(
            count("*").alias("active_users"),
            count_if("is_first_week").alias("cohort_users"),
        )
        .withColumn(
            "cohort_users",
            F.sum("cohort_users").over(Window.partitionBy("cohort_week")),
        )
        .filter(col("week_no") >= 0)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly listener retention by registration cohort."""
    return weekly_retention(read_listens(spark, data_dir))


def audience_breakdown(listens: DataFrame) -> DataFrame:
    """Aggregate plays, exact distinct listeners and listening time over a cube of state, level and gender."""
    dimensions = ("state", "level", "gender")
    per_user = (
        listens.filter(known("user_id"))
        .groupBy(
            "user_id",
            *(unknown_if_null(dimension).alias(dimension) for dimension in dimensions),
        )
        .agg(count("*").alias("plays"), total(play_ms()).alias("play_ms"))
    )
    cube = per_user.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"),
        F.sum("plays").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        F.sum("play_ms").alias("play_ms"),
    )
    return cube.select("grouping_level", *dimensions, "plays", "listeners", "play_ms")


@job
def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audience metrics by state, level and gender, including all subtotals."""
    return audience_breakdown(read_listens(spark, data_dir))


def listener_profiles(listens: DataFrame) -> DataFrame:
    """Compute each user's play totals, active days, longest daily streak and top artist."""
    listens = listens.filter(has_valid_time_and_fields("user_id"))
    day_rank = row_number().over(Window.partitionBy("user_id").orderBy("day"))
    play_aggs = [F.sum(name).alias(name) for name in ("plays", "play_ms")]
    streaks = (
        listens.groupBy("user_id", to_utc_date("ts").alias("day"))
        .agg(count("*").alias("plays"), total(play_ms()).alias("play_ms"))
        .withColumn("streak", date_sub("day", day_rank))
        .groupBy("user_id", "streak")
        .agg(
            *play_aggs,
            count("*").alias("days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    activity_stats = streaks.groupBy("user_id").agg(
        *play_aggs,
        F.sum("days").alias("active_days"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.max("days").alias("longest_streak"),
        min_by("first", struct(-col("days"), "first")).alias("streak_start"),
    )
    per_artist = listens.filter(known("artist")).groupBy("user_id", "artist").count()
    artist_stats = per_artist.groupBy("user_id").agg(
        count("*").alias("artists"),
        min_by("artist", struct(-col("count"), "artist")).alias("top_artist"),
        F.max("count").alias("top_plays"),
    )
    profiles = activity_stats.join(artist_stats, "user_id", "left").fillna(
        {"artists": 0}
    )
    return profiles.withColumn(
        "top_artist_share", col("top_plays") / col("plays")
    ).drop("top_plays")


@job
def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per listener with play totals, distinct artist count, top artist and longest daily streak."""
    return listener_profiles(read_listens(spark, data_dir))
