"""Subscription level history at millisecond precision, and level reconciliation across topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tunelake.functions.events import is_subscription_change, has_valid_time_and_fields
from tunelake.jobs import job
from tunelake.layers.users import (
    PROFILE_COLUMNS,
    extract_user_observations,
    user_timeline,
)
from tunelake.operators.joins import asof_join
from tunelake.schemas import EVENT_ORDER, PAGE_VIEWS, POSITION_COLUMNS, STATUS_CHANGES
from tunelake.sources.export import read_listens, read_table
from tunelake.storage.scratch import materialize


def level_periods(listens: DataFrame) -> DataFrame:
    """Group each user's consecutive listens with the same level (including null) into contiguous validity periods."""
    timeline = user_timeline(extract_user_observations(listens))
    is_period_start = ~col("before").eqNullSafe(struct("level"))
    period_stats = (
        timeline.previous("before", "level")
        .running_sum("period_no", is_period_start.cast("int"))
        .rows.groupBy("user_id", "period_no", "level")
        .agg(
            F.min(struct(*EVENT_ORDER)).alias("first"),
            F.max(struct(*EVENT_ORDER, *PROFILE_COLUMNS)).alias("last"),
            count("*").alias("listens"),
        )
        .select("user_id", "first.*", "period_no", "level", "last", "listens")
    )
    periods = timeline.reduced_to(period_stats).following("next", "ts").rows
    return periods.select(
        "user_id",
        "period_no",
        "level",
        timestamp_millis("ts").alias("valid_from"),
        timestamp_millis("next.ts").alias("valid_to"),
        *(f"last.{name}" for name in PROFILE_COLUMNS),
        timestamp_millis("last.ts").alias("last_listen"),
        "listens",
    )


@job
def user_level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 user history that tracks only the level, at millisecond rather than daily granularity."""
    return level_periods(read_listens(spark, data_dir))


def _filter_subscription_changes(status_changes: DataFrame) -> DataFrame:
    return status_changes.filter(
        has_valid_time_and_fields("user_id", "level") & is_subscription_change()
    )


def with_effective_level(events: DataFrame, status_changes: DataFrame) -> DataFrame:
    """As-of join each event to its user's latest subscription change and flag level mismatches."""
    valid_events = events.filter(has_valid_time_and_fields("user_id")).select(
        "user_id", *EVENT_ORDER, "level"
    )
    return asof_join(
        valid_events,
        _filter_subscription_changes(status_changes),
        ["user_id"],
        EVENT_ORDER,
        ["level"],
    ).select(
        *POSITION_COLUMNS,
        "user_id",
        col("level").alias("reported_level"),
        col("match.level").alias("level_in_force"),
        timestamp_millis("match.ts").alias("changed_at"),
        coalesce(col("level") != col("match.level"), lit(False)).alias("mismatch"),
    )


@job
def page_view_level_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the effective subscription level at the time of each page view from the status changes."""
    return with_effective_level(
        read_table(spark, data_dir, PAGE_VIEWS),
        read_table(spark, data_dir, STATUS_CHANGES),
    )


def reconcile_levels(listens: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Match each level change between two listens to the first status change to the new level in that interval."""
    lagged = (
        user_timeline(listens.filter(has_valid_time_and_fields("user_id", "level")))
        .previous("before", "ts", "level")
        .rows
    )
    level_changes = lagged.filter(col("level") != col("before.level")).select(
        *POSITION_COLUMNS,
        "user_id",
        "level",
        "before.ts",
        col("before.level").alias("old_level"),
        col("ts").alias("seen"),
    )
    matched = asof_join(
        materialize(level_changes),
        _filter_subscription_changes(status_changes),
        ["user_id", "level"],
        EVENT_ORDER,
        forward=True,
    )
    status_change_ts = when(col("match.ts") <= col("seen"), col("match.ts"))
    return matched.select(
        *POSITION_COLUMNS,
        "user_id",
        "old_level",
        col("level").alias("new_level"),
        timestamp_millis("ts").alias("previous_time"),
        timestamp_millis("seen").alias("seen_time"),
        timestamp_millis(status_change_ts).alias("announced_time"),
        status_change_ts.isNotNull().alias("explained"),
    )


@job
def level_change_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile level changes observed in listens against subscription change events."""
    return reconcile_levels(
        read_listens(spark, data_dir), read_table(spark, data_dir, STATUS_CHANGES)
    )
