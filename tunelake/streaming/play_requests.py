"""Match NextSong requests to their listen events to detect slow and failed playback starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, try_add, when
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.events import (
    SESSION_COLUMNS,
    SONG_COLUMNS,
    known,
    has_valid_time_and_fields,
)
from tunelake.functions.time import MINUTE_MS, to_utc_date
from tunelake.jobs import job
from tunelake.operators.joins import asof_join, lookup_join, union_all
from tunelake.schemas import EVENT_ORDER, LISTENS, PAGE_VIEWS, POSITION_COLUMNS
from tunelake.sources.export import read_table
from tunelake.sources.replay import replay_tables
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import materialize
from tunelake.storage.table import BatchId, TableSpec
from tunelake.storage.upserts import replace_rows, read_user_days
from tunelake.streaming.runner import await_streams_or_raise, start_stream

MAX_DELAY_MS = MINUTE_MS
PLAY_STARTS = TableSpec("silver", "play_starts", partition_by="event_date")
PLAY_REQUESTS = TableSpec("gold", "play_requests", partition_by="event_date")

_PLAY_KEY = (*SESSION_COLUMNS, "listen_item")
_REQUEST_KEY = (*_PLAY_KEY, *EVENT_ORDER, "event_date")


def match_requests_to_plays(requests: DataFrame, play_starts: DataFrame) -> DataFrame:
    """As-of join each request to the first listen with the next item number that starts within `MAX_DELAY_MS`."""
    matched = asof_join(
        requests, play_starts, _PLAY_KEY, EVENT_ORDER, SONG_COLUMNS, forward=True
    )
    valid_match = when(col("match.ts") - col("ts") <= MAX_DELAY_MS, col("match"))
    return matched.select(
        *_REQUEST_KEY,
        valid_match.isNotNull().alias("answered"),
        (valid_match["ts"] - col("ts")).alias("delay_ms"),
        *(valid_match[name].alias(name) for name in SONG_COLUMNS),
    )


def _get_user_dates_with_offset(events: DataFrame, offset_ms: int) -> DataFrame:
    """Return two (user_id, event_date) rows per event: its own date and the date at ``ts + offset_ms``."""
    dates = array("event_date", to_utc_date(col("ts") + offset_ms))
    return events.select("user_id", explode(dates).alias("event_date"))


def start_request_matching(
    lake: Lakehouse, page_views: DataFrame, listens: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains one row per request, matched or not, regardless of the lag between the streams.

    Both sides are stored in date-partitioned tables instead of stream-stream join state. Each micro-batch matches
    its own requests and rematches only the stored requests that share a join key with one of its listens.
    """
    starts_table = lake.table(PLAY_STARTS)
    requests_table = lake.table(PLAY_REQUESTS)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        requests = batch_df.filter("is_request").select(*_REQUEST_KEY)
        new_starts = batch_df.filter("NOT is_request").drop("is_request")
        to_rematch = requests.limit(0)
        candidates = new_starts
        if requests_table.exists():
            stored_requests = read_user_days(
                requests_table, _get_user_dates_with_offset(new_starts, -MAX_DELAY_MS)
            ).select(*_REQUEST_KEY)
            to_rematch = materialize(
                lookup_join(
                    stored_requests, new_starts.select(*_PLAY_KEY).distinct(), _PLAY_KEY
                )
            )
            requests = requests.unionByName(to_rematch)
            stored_starts = read_user_days(
                starts_table, _get_user_dates_with_offset(requests, MAX_DELAY_MS)
            )
            candidates = new_starts.unionByName(materialize(stored_starts))
        starts_table.append(new_starts, batch_id)
        replace_rows(
            requests_table,
            to_rematch,
            match_requests_to_plays(requests, candidates),
            POSITION_COLUMNS,
            batch_id,
        )

    request_events = page_views.filter(col("page") == "NextSong").withColumns(
        {"is_request": lit(True), "listen_item": try_add("item_in_session", lit(1))}
    )
    start_events = listens.filter(known("item_in_session")).withColumns(
        {"is_request": lit(False), "listen_item": col("item_in_session")}
    )
    events = (
        union_all([request_events, start_events])
        .filter(has_valid_time_and_fields(*SESSION_COLUMNS))
        .withColumn("event_date", to_utc_date("ts"))
        .select("is_request", *_REQUEST_KEY, *SONG_COLUMNS)
    )
    return start_stream(
        lake, PLAY_REQUESTS, events, process_batch, every=every, cache=True
    )


@job
def stream_play_request_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page views and listens, and return each song request with its match status and playback delay."""
    lake = Lakehouse.scratch(spark)
    common_columns = (
        "kafka_timestamp",
        *SESSION_COLUMNS,
        "item_in_session",
        *EVENT_ORDER,
    )
    tables = {
        PAGE_VIEWS: read_table(spark, data_dir, PAGE_VIEWS).select(
            *common_columns, "page"
        ),
        LISTENS: read_table(spark, data_dir, LISTENS).select(
            *common_columns, *SONG_COLUMNS
        ),
    }
    for streams in replay_tables(tables):
        await_streams_or_raise(
            start_request_matching(lake, streams[PAGE_VIEWS], streams[LISTENS])
        )
    return lake.read(PLAY_REQUESTS).select(
        *POSITION_COLUMNS, "user_id", "answered", "delay_ms", *SONG_COLUMNS
    )
