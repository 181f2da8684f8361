"""The user dimension: an SCD Type 2 history of each listener's level and profile, derived from the listens.

A user's listens are grouped into consecutive runs with the same level, and each distinct profile within a run is one
version. Versions are valid at day granularity, from activation date (inclusive) to expiration date (exclusive).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tunelake.functions.events import has_valid_time_and_fields
from tunelake.functions.text import unknown_if_null, surrogate_key
from tunelake.functions.time import (
    format_timestamp,
    to_utc_date,
    null_if_invalid_ms,
    to_second,
)
from tunelake.jobs import job
from tunelake.layers.tables import DIM_USERS
from tunelake.operators.timeline import Timeline
from tunelake.schemas import EVENT_ORDER, POSITION_COLUMNS
from tunelake.session import run_concurrently
from tunelake.sources.export import read_listens
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import materialize, temporary_copies
from tunelake.storage.table import BatchId, TableSpec
from tunelake.storage.upserts import read_user_days

PROFILE_COLUMNS = ("first_name", "last_name", "gender")
OPEN_END_DATE = "9999-12-31"

# State needed to correct the history when listens arrive late: all observations, and change points per user and day.
USER_OBSERVATIONS = TableSpec("silver", "user_sightings", partition_by="listen_date")
USER_CHANGE_POINTS = TableSpec(
    "silver", "user_turning_points", partition_by="user_bucket", sort_by=("user_id",)
)


def extract_user_observations(listens: DataFrame) -> DataFrame:
    """Extract the user attributes from each listen that has a user id and a valid timestamp."""
    profile = (unknown_if_null(name).alias(name) for name in PROFILE_COLUMNS)
    registration = null_if_invalid_ms("registration").alias("registration")
    return listens.filter(has_valid_time_and_fields("user_id")).select(
        "user_id", *EVENT_ORDER, *profile, "level", registration
    )


def user_timeline(events: DataFrame) -> Timeline:
    """Order each user's events by time, breaking ties by position in the topic."""
    return Timeline.of(events, ["user_id"], EVENT_ORDER)


def find_change_points(timeline: Timeline, *extra_columns: str) -> DataFrame:
    """Drop consecutive duplicate observations, always keeping those with a null level.

    Any subset of a user's observations that includes these change points yields the same versions as the full set.
    """
    tracked_columns = (*PROFILE_COLUMNS, "level", "registration", *extra_columns)
    is_duplicate = (
        col("before").eqNullSafe(struct(*tracked_columns)) & col("level").isNotNull()
    )
    return (
        timeline.previous("before", *tracked_columns)
        .rows.filter(~is_duplicate)
        .drop("before")
    )


def number_level_runs(timeline: Timeline) -> DataFrame:
    """Add ``prev_level``, ``level_changed`` and the run number ``change_group``.

    A run starts at a user's first event, after a null level, and between two different non-null levels.
    """
    is_run_start = col("prev_level").isNull() | (col("prev_level") != col("level"))
    return (
        timeline.previous("before", "level")
        .with_column("prev_level", col("before.level"))
        .with_column("level_changed", when(is_run_start, 1).otherwise(0))
        .running_sum("change_group", "level_changed")
        .rows.drop("before")
    )


def version_columns(next_start: Column) -> list[Column | str]:
    """Return the columns of a dimension row. ``next_start`` is the next version's start time, or null if none."""
    return [
        "user_id",
        *PROFILE_COLUMNS,
        "level",
        to_second("registration").alias("registration_time"),
        to_utc_date("ts").alias("row_activation_date"),
        coalesce(to_utc_date(next_start), lit(OPEN_END_DATE).cast("date")).alias(
            "row_expiration_date"
        ),
        next_start.isNull().cast("int").alias("current_row"),
        surrogate_key("user_id", "level", format_timestamp("ts")).alias("user_key"),
    ]


def _aggregate_by_version(timeline: Timeline, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per version, keeping the ordering columns of its first observation."""
    versions = number_level_runs(timeline).groupBy(
        "user_id", "change_group", *PROFILE_COLUMNS, "level"
    )
    return (
        versions.agg(F.min(struct(*EVENT_ORDER)).alias("first"), *aggregates)
        .select("*", "first.*")
        .drop("first")
    )


def user_versions(seen: DataFrame) -> DataFrame:
    """Build the dimension rows from user observations. This takes a single shuffle unless a user is a hot key."""
    timeline = user_timeline(seen)
    timeline = timeline.reduced_to(find_change_points(timeline))
    version_starts = _aggregate_by_version(
        timeline, F.min("registration").alias("registration")
    )
    return (
        timeline.reduced_to(version_starts)
        .following("next", "ts")
        .rows.select(version_columns(col("next.ts")))
    )


def build_user_dimension(listens: DataFrame) -> DataFrame:
    """Build the full history of all users in the listens."""
    return user_versions(extract_user_observations(listens))


def read_users(lake: Lakehouse) -> DataFrame:
    return lake.read(DIM_USERS).drop("user_bucket")


def union_same_day_observations(lake: Lakehouse, seen: DataFrame) -> DataFrame:
    """Union new observations with those already logged for the same users and days."""
    log_table = lake.table(USER_OBSERVATIONS)
    return (
        seen.unionByName(
            read_user_days(log_table, _with_listen_date(seen)).select(seen.columns)
        )
        if log_table.exists()
        else seen
    )


def find_daily_change_points(
    lake: Lakehouse, full_day_observations: DataFrame
) -> DataFrame:
    """Compute rows for `USER_CHANGE_POINTS`, keeping each day's first observation so that days are independent."""
    points = find_change_points(
        user_timeline(_with_listen_date(full_day_observations)), "listen_date"
    ).drop("listen_date")
    return materialize(points.withColumn("user_bucket", lake.user_bucket()))


def log_sightings(lake: Lakehouse, seen: DataFrame, batch: BatchId) -> None:
    lake.table(USER_OBSERVATIONS).append(_with_listen_date(seen), batch)


def _with_listen_date(seen: DataFrame) -> DataFrame:
    return seen.withColumn("listen_date", to_utc_date("ts"))


def load_users(
    lake: Lakehouse, listens: DataFrame, for_stream: bool = True
) -> DataFrame:
    """Overwrite the stored dimension with the history derived from these listens.

    Also overwrites the log that `user_stream` resumes from. If ``for_stream`` is false, a missing log is not created.
    """
    observations = extract_user_observations(listens)

    def write_versions(history: DataFrame) -> None:
        lake.table(DIM_USERS).overwrite(
            user_versions(history).withColumn("user_bucket", lake.user_bucket())
        )

    def write_points_and_versions() -> None:
        points = find_daily_change_points(lake, observations)
        run_concurrently(
            lake.spark,
            partial(lake.table(USER_CHANGE_POINTS).overwrite, points),
            partial(write_versions, points),
        )

    with temporary_copies():
        if for_stream or lake.table(USER_OBSERVATIONS).exists():
            run_concurrently(
                lake.spark,
                partial(
                    lake.table(USER_OBSERVATIONS).overwrite,
                    _with_listen_date(observations),
                ),
                write_points_and_versions,
            )
        else:
            write_versions(observations)
    return read_users(lake)


def get_current_versions(users: DataFrame) -> DataFrame:
    """Return each user's current version and total number of versions."""
    version = struct(
        *PROFILE_COLUMNS,
        "level",
        "registration_time",
        "row_activation_date",
        "user_key",
    )
    current = any_value(when(col("current_row") == 1, version), True).alias("current")
    per_user = users.groupBy("user_id").agg(current, count("*").alias("versions"))
    return per_user.select("user_id", "current.*", "versions")


@job
def dim_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the user dimension, returning every version of every listener."""
    return load_users(Lakehouse.scratch(spark), read_listens(spark, data_dir))


@job
def users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current version in the user dimension."""
    return get_current_versions(build_user_dimension(read_listens(spark, data_dir)))


@job
def level_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listen with its user's previous level and run number, to explain version boundaries."""
    observations = extract_user_observations(read_listens(spark, data_dir))
    timestamp = to_second("ts").alias("timestamp")
    return number_level_runs(user_timeline(observations)).select(
        *POSITION_COLUMNS,
        "user_id",
        timestamp,
        "level",
        "prev_level",
        "level_changed",
        "change_group",
    )


def get_version_spans(listens: DataFrame) -> DataFrame:
    """Return each user's versions, numbered in order, with their first and last listen times and listen count."""
    timeline = user_timeline(extract_user_observations(listens))
    spans = _aggregate_by_version(
        timeline, F.max("ts").alias("last_ts"), count("*").alias("listens")
    )
    numbered_spans = timeline.reduced_to(spans).running_sum("version_no", lit(1)).rows
    return numbered_spans.select(
        "user_id",
        "version_no",
        "change_group",
        *PROFILE_COLUMNS,
        "level",
        timestamp_millis("ts").alias("first_listen"),
        timestamp_millis("last_ts").alias("last_listen"),
        "listens",
    )


@job
def user_version_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the listens in each user version, to distinguish real changes from those caused by one outlier."""
    return get_version_spans(read_listens(spark, data_dir))
