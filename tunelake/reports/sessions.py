"""Site usage reports: sessions, logins and browsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    timestamp_millis,
    trim,
    when,
)

from tunelake.functions.events import (
    SESSION_COLUMNS,
    is_login,
    known,
    play_ms,
    has_valid_time_and_fields,
)
from tunelake.functions.numbers import total
from tunelake.functions.text import null_if_empty, unknown_if_null
from tunelake.functions.time import MINUTE_MS, to_utc_date
from tunelake.jobs import job
from tunelake.operators.joins import asof_join, lookup_join
from tunelake.schemas import AUTHS, EVENT_ORDER, LISTENS, PAGE_VIEWS, STATUS_CHANGES
from tunelake.sources.export import read_events, read_table
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import TableSpec

SESSIONS = TableSpec("gold", "sessions")


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize all four topics into one row per session, using a single groupBy with map-side partial aggregation."""
    topic = col("topic")
    page_view = when(known("page"), struct(*EVENT_ORDER, "page"))
    return (
        events.filter(has_valid_time_and_fields(*SESSION_COLUMNS))
        .groupBy(*SESSION_COLUMNS)
        .agg(
            timestamp_millis(F.min("ts")).alias("start_time"),
            (F.max("ts") - F.min("ts")).alias("length_ms"),
            count_if(topic == PAGE_VIEWS).alias("page_views"),
            count_if(topic == LISTENS).alias("listens"),
            count_if(topic == STATUS_CHANGES).alias("status_changes"),
            count_if(~col("success")).alias("failed_logins"),
            total(play_ms()).alias("play_ms"),
            F.min(page_view)["page"].alias("entry_page"),
            F.max(page_view)["page"].alias("exit_page"),
        )
    )


@job
def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table with each session's start time, duration, activity, and entry and exit pages."""
    return Lakehouse.scratch(spark).store(
        SESSIONS, summarize_sessions(read_events(spark, data_dir))
    )


def daily_logins(
    auth_events: DataFrame, recovery_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Count daily login attempts, failures, and failures after which the user logged in within ``recovery_ms``."""
    is_failure = ~col("success")
    attempts = auth_events.filter(
        has_valid_time_and_fields() & (is_failure | is_login())
    ).select("user_id", *EVENT_ORDER, "success")
    successful_logins = auth_events.filter(
        has_valid_time_and_fields("user_id") & is_login()
    )
    return (
        asof_join(
            attempts,
            successful_logins,
            ["user_id"],
            EVENT_ORDER,
            forward=True,
            strict=True,
        )
        .groupBy(to_utc_date("ts").alias("login_date"))
        .agg(
            count("*").alias("attempts"),
            count_if(is_failure).alias("failures"),
            (count_if(is_failure) / count("*")).alias("failure_rate"),
            count_distinct(when(is_failure, col("user_id"))).alias("failed_users"),
            count_if(is_failure & (col("match.ts") - col("ts") <= recovery_ms)).alias(
                "recovered"
            ),
        )
    )


@job
def login_failures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily login attempts, failures, and failures soon followed by a successful login."""
    return daily_logins(read_table(spark, data_dir, AUTHS))


def views_by_browser(page_views: DataFrame, user_agents: DataFrame) -> DataFrame:
    """Count views, users and errors by browser and operating system, deduplicating the user agent lookup first."""
    client_columns = ("browser", "os")
    client_struct = struct(
        *(
            unknown_if_null(null_if_empty(trim(name))).alias(name)
            for name in client_columns
        )
    )
    client_lookup = user_agents.groupBy(col("useragent").alias("user_agent")).agg(
        F.min(client_struct).alias("client")
    )
    usage = (
        lookup_join(page_views, client_lookup, ["user_agent"], "left")
        .groupBy(
            *(unknown_if_null(f"client.{name}").alias(name) for name in client_columns)
        )
        .agg(
            count("*").alias("views"),
            count_distinct("user_id").alias("users"),
            count_if(col("status") >= 400).alias("errors"),
        )
    )
    # An unpartitioned window is safe here: the row count is bounded by the size of the static user agent lookup.
    total_views = F.sum("views").over(Window.partitionBy())
    return usage.withColumns(
        {
            "error_rate": col("errors") / col("views"),
            "view_share": col("views") / total_views,
        }
    )


@job
def browser_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page views, users and error rates by browser and operating system."""
    return views_by_browser(
        read_table(spark, data_dir, PAGE_VIEWS),
        read_table(spark, data_dir, "user_agents"),
    )
