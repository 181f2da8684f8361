"""Subscription reports: subscriber counts, upgrades and downgrades, and the paid conversion funnel."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tunelake.functions.events import (
    SESSION_COLUMNS,
    is_login,
    is_level_transition,
    has_valid_time_and_fields,
)
from tunelake.functions.numbers import total
from tunelake.functions.time import to_utc_date
from tunelake.jobs import job
from tunelake.layers.fact import join_user_version
from tunelake.layers.users import build_user_dimension
from tunelake.operators.funnel import compute_funnel
from tunelake.schemas import AUTHS, LISTENS, PAGE_VIEWS, STATUS_CHANGES
from tunelake.sources.export import read_listens, read_table


def listens_by_version_level(listens: DataFrame, users: DataFrame) -> DataFrame:
    """Count daily listens by the user dimension's level for that date, which may differ from the event's level."""
    user_daily_counts = (
        listens.filter(has_valid_time_and_fields("user_id"))
        .groupBy(
            "user_id",
            to_utc_date("ts").alias("listen_date"),
            col("level").alias("own_level"),
        )
        .count()
    )
    return (
        join_user_version(user_daily_counts, users, "listen_date", "level")
        .groupBy("listen_date", "level")
        .agg(
            F.sum("count").alias("listens"),
            count_distinct("user_id").alias("listeners"),
            total(when(~col("own_level").eqNullSafe(col("level")), col("count"))).alias(
                "other_level_listens"
            ),
        )
    )


@job
def listens_by_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily listens by subscription level, using a point-in-time join to the user dimension."""
    listens = read_listens(spark, data_dir)
    return listens_by_version_level(listens, build_user_dimension(listens))


def subscriber_base(users: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count known, paid and free users for each day in a date range, along with paid users gained and lost.

    Each user version contributes +1 on its activation date and -1 on its expiration date. These deltas are summed
    by day before being exploded across later dates, so the cost does not scale with users times days.
    """
    deltas = array(
        struct(col("row_activation_date").alias("day"), lit(1).alias("step")),
        struct(col("row_expiration_date").alias("day"), lit(-1).alias("step")),
    )
    user_deltas = (
        users.select("user_id", "level", inline(deltas))
        .filter(col("day") <= last_day)
        .groupBy("user_id", greatest("day", lit(first_day - timedelta(1))).alias("day"))
        .agg(
            F.sum("step").alias("known"),
            *(
                total(when(col("level") == level, col("step"))).alias(level)
                for level in ("paid", "free")
            ),
        )
    )
    daily_deltas = user_deltas.groupBy("day").agg(
        *(F.sum(segment).alias(segment) for segment in ("known", "paid", "free")),
        count_if(col("paid") > 0).alias("paid_gained"),
        count_if(col("paid") < 0).alias("paid_lost"),
    )
    first_day_placeholder = users.sparkSession.range(1).select(
        lit(first_day).alias("day")
    )
    is_snapshot_date = col("day") == col("snapshot_date")
    return (
        daily_deltas.unionByName(first_day_placeholder, allowMissingColumns=True)
        .withColumn(
            "snapshot_date",
            explode(sequence(greatest("day", lit(first_day)), lit(last_day))),
        )
        .groupBy("snapshot_date")
        .agg(
            *(
                total(segment).alias(f"{segment}_users")
                for segment in ("known", "paid", "free")
            ),
            *(
                total(when(is_snapshot_date, col(metric))).alias(metric)
                for metric in ("paid_gained", "paid_lost")
            ),
        )
    )


@job
def subscriber_base_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Build daily snapshots of user counts for a reporting period from the user dimension."""
    return subscriber_base(
        build_user_dimension(read_listens(spark, data_dir)), first_day, last_day
    )


def subscription_flows(status_changes: DataFrame) -> DataFrame:
    """Count daily upgrades, downgrades and other account changes after deduplicating resent events."""
    change_type = col("status_change_type")
    conditions = {
        "upgrades": is_level_transition("free", "paid"),
        "downgrades": is_level_transition("paid", "free"),
        "profile_updates": change_type == "profile_update",
        "settings_changes": change_type == "settings_change",
    }
    daily_counts = (
        status_changes.filter(has_valid_time_and_fields())
        .select(
            *SESSION_COLUMNS,
            "item_in_session",
            "ts",
            "status_change_type",
            "prev_level",
            "level",
        )
        .distinct()
        .groupBy(to_utc_date("ts").alias("change_date"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            (count("*") - sum(map(count_if, conditions.values()))).alias(
                "other_changes"
            ),
        )
        .withColumn("net_upgrades", col("upgrades") - col("downgrades"))
    )
    # An unpartitioned window is safe here: there is only one row per calendar date.
    return daily_counts.withColumn(
        "running_net", F.sum("net_upgrades").over(Window.orderBy("change_date"))
    )


@job
def subscription_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and other account changes per day, with a running total of net upgrades."""
    return subscription_flows(read_table(spark, data_dir, STATUS_CHANGES))


@job
def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel: login, free listen, settings page view, paid upgrade."""
    steps = {
        "login": (AUTHS, is_login()),
        "free_listen": (LISTENS, col("level") == "free"),
        "settings": (PAGE_VIEWS, col("page") == "Settings"),
        "upgrade": (STATUS_CHANGES, is_level_transition("free", "paid")),
    }
    events_by_step = {
        name: read_table(spark, data_dir, topic).filter(
            has_valid_time_and_fields("user_id") & condition
        )
        for name, (topic, condition) in steps.items()
    }
    return compute_funnel(events_by_step, "user_id", "ts")
