"""SCD Type 2 merge: compare a batch with the current versions, expire changed rows and insert new versions.

Requires no event history, but applies at most one change per user per batch. `user_stream` is exact for any batching.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tunelake.functions.time import to_utc_date, to_second
from tunelake.jobs import job
from tunelake.layers.tables import DIM_USERS
from tunelake.layers.users import (
    PROFILE_COLUMNS,
    USER_CHANGE_POINTS,
    find_daily_change_points,
    load_users,
    log_sightings,
    read_users,
    extract_user_observations,
    build_user_dimension,
    version_columns,
    union_same_day_observations,
)
from tunelake.schemas import EVENT_ORDER
from tunelake.sources.export import FIRST_LOAD_END, read_listens, split_by_load_date
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import materialize
from tunelake.storage.table import BatchId


def detect_changes(users: DataFrame, listens: DataFrame) -> DataFrame:
    """Return the first listen for each new user, and the first with a different level for each existing user.

    A null level on either side does not count as a change. Each row contains the observation plus ``change_type``
    ('new' or 'changed'), ``old_level`` and ``old_user_key``.
    """
    observation = struct(*EVENT_ORDER, *PROFILE_COLUMNS, "level", "registration")
    first_per_level = (
        extract_user_observations(listens)
        .groupBy("user_id", "level")
        .agg(F.min(observation).alias("sighting"))
    )
    current_versions = users.filter(col("current_row") == 1).select(
        "user_id",
        col("level").alias("old_level"),
        col("user_key").alias("old_user_key"),
    )
    is_new = col("old_user_key").isNull()
    return (
        first_per_level.join(current_versions, "user_id", "left")
        .filter(is_new | (col("level") != col("old_level")))
        .groupBy("user_id", "old_level", "old_user_key")
        .agg(F.min("sighting").alias("sighting"))
        .withColumn("change_type", when(is_new, "new").otherwise("changed"))
        .select("user_id", "change_type", "old_level", "old_user_key", "sighting.*")
    )


def expire_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Expire superseded versions on the change date and return all rows, with ``action`` set to 'expired' or 'kept'."""
    expirations = changes.select(
        "user_id", lit(1).alias("current_row"), to_utc_date("ts").alias("ends_on")
    )
    should_expire = col("ends_on").isNotNull()
    return (
        users.join(expirations, ["user_id", "current_row"], "left")
        .withColumn("row_expiration_date", coalesce("ends_on", "row_expiration_date"))
        .withColumn("current_row", when(should_expire, 0).otherwise(col("current_row")))
        .select(
            *users.columns,
            when(should_expire, "expired").otherwise("kept").alias("action"),
        )
    )


def open_versions(changes: DataFrame) -> DataFrame:
    """Build an open-ended current version for each new or changed user."""
    return changes.select(
        *version_columns(lit(None).cast("bigint")), col("change_type").alias("action")
    )


def merge_users(lake: Lakehouse, listens: DataFrame, batch_number: int) -> DataFrame:
    """Merge a batch into the user dimension in a single write and return the expired and inserted versions.

    Only buckets containing new or changed users are rewritten, and replaying a merged batch number is a no-op.
    If the dimension has a change log, the listens are recorded there so that a stream can take over later.
    """
    users_table = lake.table(DIM_USERS)
    change_points_table = lake.table(USER_CHANGE_POINTS)
    batch_id = BatchId("merge", batch_number)
    if users_table.holds(batch_id):
        return open_versions(detect_changes(users_table.read(), listens.limit(0)))
    changes = materialize(detect_changes(users_table.read(), listens))
    if change_points_table.exists():
        change_points_table.append(
            find_daily_change_points(
                lake,
                union_same_day_observations(lake, extract_user_observations(listens)),
            ),
            batch_id,
        )
        log_sightings(lake, extract_user_observations(listens), batch_id)

    new_versions = open_versions(changes).withColumn("user_bucket", lake.user_bucket())
    affected_buckets = users_table.partitions_of(new_versions)
    merged_versions = expire_versions(
        users_table.read(affected_buckets), changes
    ).unionByName(new_versions)
    users_table.replace(affected_buckets, merged_versions.drop("action"), batch_id)
    return merged_versions.filter(col("action") != "kept").drop("user_bucket")


def with_merge_actions(users: DataFrame, merge_result: DataFrame) -> DataFrame:
    """Label each stored version with its ``action`` from `merge_users`, defaulting to 'kept'."""
    affected_versions = merge_result.select(
        struct(*users.columns).alias("version"), "action"
    ).join(
        users.select(struct(*users.columns).alias("version")), "version", "left_semi"
    )
    unchanged_versions = users.exceptAll(merge_result.select(users.columns)).withColumn(
        "action", lit("kept")
    )
    return unchanged_versions.union(affected_versions.select("version.*", "action"))


@job
def user_changes_detect(
    spark: SparkSession, data_dir: str, stored_until: date = FIRST_LOAD_END
) -> DataFrame:
    """Detect level changes and new users in the listens loaded after ``stored_until``."""
    initial_listens, new_listens = split_by_load_date(
        read_listens(spark, data_dir), stored_until
    )
    return detect_changes(build_user_dimension(initial_listens), new_listens).select(
        "user_id",
        "change_type",
        "old_level",
        col("level").alias("new_level"),
        to_second("ts").alias("timestamp"),
        *PROFILE_COLUMNS,
        "old_user_key",
    )


@job
def dim_users_merge(
    spark: SparkSession, data_dir: str, stored_until: date = FIRST_LOAD_END
) -> DataFrame:
    """Load the user dimension up to a date, merge later listens as one batch and return each row with its action."""
    lake = Lakehouse.scratch(spark)
    initial_listens, new_listens = split_by_load_date(
        read_listens(spark, data_dir), stored_until
    )
    load_users(lake, initial_listens)
    merge_result = merge_users(lake, new_listens, batch_number=1)
    return with_merge_actions(read_users(lake), merge_result)
