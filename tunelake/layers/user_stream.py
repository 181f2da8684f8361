"""Incrementally maintain the user dimension so it matches a full rebuild, even when listens arrive out of order.

Most listens match their user's current version and only need to be logged. A late listen can split a version at any
point, though, so the log keeps all observations, partitioned by date. Each batch re-reads only the user-days it
touches and reduces them to change points. For new users and users whose listens arrive in order, these extend the
history from the current version. Only the remaining users are rebuilt from all their change points, about one row
per active day. Only buckets that contain a changed version are rewritten.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from operator import and_
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_repeat,
    bool_and,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    unix_date,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.time import DAY_MS, to_utc_date, to_second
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
    user_versions,
    union_same_day_observations,
)
from tunelake.operators.joins import lookup_join, union_all
from tunelake.schemas import EVENT_ORDER, POSITION_COLUMNS
from tunelake.session import run_concurrently
from tunelake.sources.export import FIRST_LOAD_END, read_listens, split_by_load_date
from tunelake.sources.replay import replay
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import materialize
from tunelake.storage.table import BatchId
from tunelake.streaming.runner import await_streams_or_raise, start_stream

# A batch's lateness cutoff is one day before this quantile of its event times. Earlier listens count as late.
STRAGGLER_SHARE = 0.1


class _AffectedUsers(NamedTuple):
    """The users whose versions a batch may change, their buckets, and the buckets of users who need a rebuild.

    If ``continues`` is true, the user is updated incrementally from their ``current`` version (null for a new user).
    Otherwise their history is rebuilt.
    """

    users: DataFrame
    buckets: set[int]
    rebuilt_buckets: set[int]


def merge_sightings(lake: Lakehouse, seen: DataFrame, batch: BatchId) -> None:
    """Merge a batch of user observations into the dimension, committing all changed versions atomically."""
    users_table = lake.table(DIM_USERS)
    points_table = lake.table(USER_CHANGE_POINTS)
    if (
        users_table.exists()
        and not points_table.exists()
        and not users_table.holds(batch)
    ):
        raise ValueError(
            "this user dimension has no log of sightings; load it again with for_stream=True"
        )
    if seen.isEmpty():
        return

    def update_points_and_dimension() -> None:
        new_points, affected = run_concurrently(
            lake.spark,
            lambda: find_daily_change_points(
                lake, union_same_day_observations(lake, seen)
            ),
            partial(_find_affected_users, lake, seen),
        )
        update_dimension = partial(
            _update_user_dimension, lake, new_points, affected, batch
        )
        run_concurrently(
            lake.spark,
            partial(points_table.append, new_points, batch),
            update_dimension,
        )

    # Writes are idempotent per batch and observations read twice are deduplicated, so these can run in any order.
    run_concurrently(
        lake.spark,
        update_points_and_dimension,
        partial(log_sightings, lake, seen, batch),
    )


def _find_affected_users(lake: Lakehouse, seen: DataFrame) -> _AffectedUsers:
    """Find the batch's users, excluding those whose observations all match their current version on a later day."""
    users_table = lake.table(DIM_USERS)
    seen = seen.withColumn("user_bucket", lake.user_bucket())
    if not users_table.exists():
        return _AffectedUsers(seen.limit(0), set(), set())
    bucket_quantiles = dict(
        seen.groupBy("user_bucket")
        .agg(percentile_approx("ts", STRAGGLER_SHARE, 100))
        .collect()
    )
    cutoff_ts = median_low(bucket_quantiles.values()) - DAY_MS
    # File statistics let this filter skip older files entirely.
    recent_points = (
        lake.table(USER_CHANGE_POINTS)
        .read(bucket_quantiles)
        .filter(col("ts") >= cutoff_ts)
    )
    last_logged = recent_points.groupBy("user_id").agg(F.max("ts").alias("logged_ts"))
    observed_states = seen.groupBy(
        "user_id", "user_bucket", *PROFILE_COLUMNS, "level"
    ).agg(F.min("ts").alias("ts"), F.min("registration").alias("registration"))

    current = col("current")
    on_later_day = to_utc_date("ts") > current["row_activation_date"]
    matches_current = reduce(
        and_, (col(name) == current[name] for name in (*PROFILE_COLUMNS, "level"))
    )
    registration_unchanged = isnull("registration") | (
        to_second("registration") >= current["registration_time"]
    )
    in_order = col("ts") > coalesce("logged_ts", lit(cutoff_ts))
    affected_users = materialize(
        observed_states.join(
            _get_current_versions(users_table.read(bucket_quantiles)), "user_id", "left"
        )
        .join(last_logged, "user_id", "left")
        .groupBy("user_id", "user_bucket", "current")
        .agg(
            bool_and(
                (on_later_day & matches_current & registration_unchanged).eqNullSafe(
                    True
                )
            ).alias("confirms"),
            bool_and(
                current.isNull() | (on_later_day & in_order & col("fills_run"))
            ).alias("continues"),
        )
        .filter(~col("confirms"))
    )
    bucket_flags = (
        affected_users.select("user_bucket", "continues").distinct().collect()
    )
    return _AffectedUsers(
        affected_users,
        {bucket for bucket, _ in bucket_flags},
        {bucket for bucket, is_incremental in bucket_flags if not is_incremental},
    )


def _get_current_versions(users: DataFrame) -> DataFrame:
    """Return each user's ``current`` version and a ``fills_run`` flag.

    The flag is true if the version has a non-null level and no other version with that level expired on its
    activation date. This guarantees that all observations since the version began match it.
    """
    is_current = col("current_row") == 1
    version = struct(
        *PROFILE_COLUMNS,
        "level",
        "registration_time",
        "row_activation_date",
        "user_key",
    )
    by_level = users.groupBy("user_id", "level").agg(
        any_value(when(is_current, version), True).alias("current"),
        F.max(when(~is_current, col("row_expiration_date"))).alias("last_end"),
    )
    no_adjacent_version = isnull("last_end") | (
        col("last_end") < col("current.row_activation_date")
    )
    fills_run = (isnotnull("level") & no_adjacent_version).alias("fills_run")
    return by_level.filter(isnotnull("current")).select("user_id", "current", fills_run)


def _recompute_versions(
    lake: Lakehouse, doubted: _AffectedUsers, new_points: DataFrame
) -> DataFrame:
    """Recompute the full history of rebuilt users, and the current version onwards for incrementally updated users.

    In an incremental update, the current version is represented by a synthetic observation at the start of its
    activation date. Its original surrogate key is restored afterwards.
    """
    current_versions = doubted.users.filter(
        col("continues") & isnotnull("current")
    ).select("user_id", "current.*")
    synthetic_points = current_versions.select(
        "user_id",
        (unix_date("row_activation_date").cast("bigint") * DAY_MS).alias("ts"),
        *(lit(0).alias(name) for name in POSITION_COLUMNS),
        *PROFILE_COLUMNS,
        "level",
        unix_millis("registration_time").alias("registration"),
    )
    logged_points = (
        lake.table(USER_CHANGE_POINTS)
        .read(doubted.rebuilt_buckets)
        .withColumn("is_logged", lit(True))
    )
    points = lookup_join(
        union_all([logged_points, new_points]),
        doubted.users.select("user_id", "continues"),
        ["user_id"],
    )
    required_points = points.filter(isnull("is_logged") | ~col("continues")).select(
        synthetic_points.columns
    )
    versions = user_versions(
        materialize(required_points.union(synthetic_points).distinct())
    )
    original_keys = current_versions.select(
        "user_id", "row_activation_date", col("user_key").alias("own_key")
    )
    return (
        versions.join(original_keys, ["user_id", "row_activation_date"], "left")
        .withColumn("user_key", coalesce("own_key", "user_key"))
        .select(*versions.columns, lake.user_bucket().alias("user_bucket"))
    )


def _update_user_dimension(
    lake: Lakehouse, new_points: DataFrame, doubted: _AffectedUsers, batch: BatchId
) -> None:
    users_table = lake.table(DIM_USERS)
    if not users_table.exists():
        users_table.overwrite(
            user_versions(new_points.distinct()).withColumn(
                "user_bucket", lake.user_bucket()
            ),
            batch,
        )
    if not doubted.buckets or users_table.holds(batch):
        return
    versions = _recompute_versions(lake, doubted, new_points)
    affected_users = doubted.users.select(
        col("user_id").alias("doubted_id"), "continues"
    )
    is_outdated = (col("user_id") == col("doubted_id")) & (
        ~col("continues") | (col("current_row") == 1)
    )
    outdated = users_table.read(doubted.buckets).join(
        affected_users, is_outdated, "left_semi"
    )
    version_counts = materialize(
        versions.withColumn("is_new", lit(True))
        .unionByName(outdated.withColumn("is_new", lit(False)))
        .groupBy(versions.columns)
        .agg(
            count_if("is_new").cast("int").alias("now"),
            count_if(~col("is_new")).alias("before"),
        )
    )
    changed_buckets = users_table.partitions_of(
        version_counts.filter(col("now") != col("before"))
    )
    if changed_buckets:
        exploded_versions = inline(array_repeat(struct(*versions.columns), "now"))
        unchanged = users_table.read(changed_buckets).join(
            affected_users, is_outdated, "left_anti"
        )
        users_table.replace(
            changed_buckets,
            unchanged.union(
                version_counts.filter(col("user_bucket").isin(changed_buckets)).select(
                    exploded_versions
                )
            ),
            batch,
        )


def start_user_stream(
    lake: Lakehouse, listens: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the user dimension from a stream of raw or bronze listens, from scratch or after `load_users`."""
    return start_stream(
        lake,
        DIM_USERS,
        extract_user_observations(listens),
        partial(merge_sightings, lake),
        every=every,
        cache=True,
    )


def _run_user_stream(lake: Lakehouse, listens: DataFrame) -> DataFrame:
    columns = ("user_id", *EVENT_ORDER, *PROFILE_COLUMNS, "level", "registration")
    for listen_stream in replay(listens.select("kafka_timestamp", *columns)):
        await_streams_or_raise(start_user_stream(lake, listen_stream))
    return read_users(lake)


@job
def dim_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension by streaming the listens in arrival order, with restarts."""
    lake = Lakehouse.scratch(spark)
    listens = read_listens(spark, data_dir)
    return (
        load_users(lake, listens)
        if extract_user_observations(listens).isEmpty()
        else _run_user_stream(lake, listens)
    )


@job
def dim_users_handover(
    spark: SparkSession, data_dir: str, stored_until: date = FIRST_LOAD_END
) -> DataFrame:
    """Batch-load the user dimension up to a date, stream in the remaining listens, and flag the unchanged rows."""
    lake, (initial_listens, later_listens) = Lakehouse.scratch(
        spark
    ), split_by_load_date(read_listens(spark, data_dir), stored_until)
    initial_versions = load_users(lake, initial_listens).select(
        struct("*").alias("version"), lit(True).alias("as_loaded")
    )
    final_versions = _run_user_stream(lake, later_listens).select(
        struct("*").alias("version")
    )
    return (
        final_versions.join(initial_versions.distinct(), "version", "left")
        .select("version.*", "as_loaded")
        .fillna(False)
    )
