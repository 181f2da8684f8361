"""Sessionize each user's page views into visits separated by more than 30 minutes of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.events import has_valid_time_and_fields
from tunelake.functions.numbers import floor_div
from tunelake.functions.time import DAY_MS, MINUTE_MS, to_utc_date
from tunelake.jobs import job
from tunelake.operators.joins import union_all
from tunelake.schemas import PAGE_VIEWS
from tunelake.sources.export import read_table
from tunelake.sources.replay import replay
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import materialize
from tunelake.storage.table import BatchId, TableSpec
from tunelake.storage.upserts import replace_rows, read_user_days
from tunelake.streaming.runner import await_streams_or_raise, start_stream

INACTIVITY_GAP_MS = 30 * MINUTE_MS

# Visits are partitioned by start date, except the few lasting about a day or more, which go in the null partition.
# Any visit that a page view can extend is therefore in the null partition or within one day of the view's date.
VISITS = TableSpec("gold", "visits", partition_by="filed_under")


def build_activity_spans(views: DataFrame) -> DataFrame:
    """Pre-aggregate page views into one span per user and 30-minute window.

    A window cannot contain two separate visits, so this safely reduces the rows shuffled for highly active users.
    """
    per_half_hour = views.groupBy(
        "user_id", floor_div("ts", INACTIVITY_GAP_MS).alias("half_hour")
    ).agg(
        F.min("ts").alias("start_ms"),
        F.max("ts").alias("end_ms"),
        count("*").alias("views"),
        count_if(col("page") == "NextSong").alias("song_views"),
    )
    return per_half_hour.drop("half_hour")


def find_changed_visits(spans: DataFrame) -> DataFrame:
    """Sessionize new spans and stored visits, keeping only the rows of visits that include a new span.

    Spans that overlap or are at most `INACTIVITY_GAP_MS` apart share a ``visit_no``. Each user has fewer than
    100 spans per day, regardless of the number of page views.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    max_prev_end_ms = F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", col("start_ms") - max_prev_end_ms > INACTIVITY_GAP_MS
        )
        .withColumn("visit_no", count_if("after_pause").over(user_window))
        .withColumn(
            "changed", bool_or("is_new").over(Window.partitionBy("user_id", "visit_no"))
        )
        .filter("changed")
        .drop("after_pause", "changed")
    )


def merge_visit_spans(spans: DataFrame) -> DataFrame:
    """Merge the spans from `find_changed_visits` into one row per visit."""
    visits = spans.groupBy("user_id", "visit_no").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("views").alias("views"),
        F.sum("song_views").alias("song_views"),
    )
    is_short = col("end_ms") - col("start_ms") <= DAY_MS - INACTIVITY_GAP_MS
    return visits.withColumn(
        "filed_under", when(is_short, to_utc_date("start_ms"))
    ).drop("visit_no")


def start_visits(
    lake: Lakehouse, page_views: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates the visits table. A late view can extend a stored visit or merge two."""
    table = lake.table(VISITS)
    start_date = to_utc_date("start_ms")
    candidate_partitions = explode(
        array(start_date - 1, start_date, start_date + 1, lit(None))
    ).alias("filed_under")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        spans = build_activity_spans(batch_df).withColumn("is_new", lit(True))
        if table.exists():
            spans = materialize(spans)
            stored_visits = read_user_days(
                table, spans.select("user_id", candidate_partitions)
            )
            spans = union_all([spans, stored_visits.withColumn("is_new", lit(False))])
        changed_spans = materialize(find_changed_visits(spans))
        replace_rows(
            table,
            changed_spans.filter(~col("is_new")),
            merge_visit_spans(changed_spans),
            ["user_id", "start_ms"],
            batch_id,
        )

    views = page_views.filter(has_valid_time_and_fields("user_id")).select(
        "user_id", "ts", "page"
    )
    return start_stream(lake, VISITS, views, process_batch, every=every)


def read_visits(lake: Lakehouse) -> DataFrame:
    """Return all stored visits, including those still open."""
    start = timestamp_millis("start_ms").alias("visit_start")
    end = timestamp_millis("end_ms").alias("visit_end")
    return lake.read(VISITS).select("user_id", start, end, "views", "song_views")


@job
def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page views and return each user's visits, sessionized with a 30-minute inactivity gap."""
    lake = Lakehouse.scratch(spark)
    for views in replay(
        read_table(spark, data_dir, PAGE_VIEWS).select(
            "kafka_timestamp", "user_id", "ts", "page"
        )
    ):
        await_streams_or_raise(start_visits(lake, views))
    return read_visits(lake)
