"""Streaming results must not depend on batch boundaries, batch arrival order, or where a job crashes."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import unix_millis, xxhash64

from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.crashes import crash_after_each_table, retry_until_done
from tests.support.exports import NEW_YEAR_MS, make_event_df, make_df
from tunelake.expected import load_expected_sql
from tunelake.functions.time import DAY_MS, MINUTE_MS
from tunelake.layers.locations import start_location_stream
from tunelake.layers.tables import DIM_LOCATION
from tunelake.layers.user_stream import start_user_stream
from tunelake.layers.users import read_users
from tunelake.plans.star import StarInputs
from tunelake.schemas import AUTHS, LISTENS, PAGE_VIEWS, TOPICS
from tunelake.sources.export import read_listens, read_table
from tunelake.sources.replay import LandingDirectory, instalments
from tunelake.streaming import user_state
from tunelake.streaming.dedupe import (
    EVENT_DEDUP_KEYS,
    UNIQUE_LISTENS,
    start_dedupe,
    stream_event_dedupe,
)
from tunelake.streaming.hourly import HOURLY_LISTENS, start_hourly_listens
from tunelake.streaming.late_events import (
    LATE_LISTENS,
    ON_TIME_LISTENS,
    start_late_routing,
)
from tunelake.streaming.live_charts import LIVE_CHARTS, start_live_charts
from tunelake.streaming.login_alerts import (
    LOGIN_ALERTS,
    WINDOW_MS,
    count_recent_failures,
    start_login_alerts,
)
from tunelake.streaming.play_requests import PLAY_REQUESTS, start_request_matching
from tunelake.streaming.runner import await_streams_or_raise
from tunelake.streaming.user_state import read_user_state, start_user_state
from tunelake.streaming.visits import INACTIVITY_GAP_MS, read_visits, start_visits


def scattered(rows):
    """Split rows by hash into two batches with overlapping event-time ranges."""
    in_first_batch = xxhash64("kafka_partition", "kafka_offset") > 0
    return [rows.filter(in_first_batch), rows.filter(~in_first_batch)]


@pytest.fixture
def feed(lake, awkward_dir):
    """Stream the given topics' edge-case rows through a job, injecting a crash after each write in the last batch."""

    def run(start_job, *topics, cut=scattered):
        source_dfs = [read_table(lake.spark, awkward_dir, topic) for topic in topics]
        landing_dirs = list(map(LandingDirectory, source_dfs))

        def process_batches(batches):
            for landing_dir, rows in zip(landing_dirs, batches):
                landing_dir.deliver(rows)
            retry_until_done(
                lambda: await_streams_or_raise(
                    start_job(
                        lake, *(landing_dir.stream() for landing_dir in landing_dirs)
                    )
                )
            )

        *earlier_batches, last_batches = zip(*map(cut, source_dfs))
        for batches in earlier_batches:
            process_batches(batches)
        with crash_after_each_table() as crashed:
            process_batches(last_batches)
        assert crashed

    return run


@pytest.fixture
def expect(awkward_dir):
    def assert_matches_expected(actual_df, query_name):
        expected = run_sql(awkward_dir, load_expected_sql(query_name))
        assert_results_equal(actual_df.select(expected.column_names), expected)

    return assert_matches_expected


def test_user_dimension(lake, feed, expect):
    feed(start_user_stream, LISTENS)
    expect(read_users(lake), "dim_users_load")


def test_location_dimension(lake, feed, expect, awkward_dir):
    state_codes = StarInputs.exported(lake.spark, awkward_dir).state_codes
    feed(
        lambda lake, listens: start_location_stream(lake, listens, state_codes), LISTENS
    )
    expect(lake.read(DIM_LOCATION), "location_dimension")


def test_hourly_listens(lake, feed, expect):
    feed(start_hourly_listens, LISTENS)
    expect(lake.read(HOURLY_LISTENS), "stream_hourly_listens")


def test_live_charts(lake, feed, expect):
    feed(start_live_charts, LISTENS)
    expect(lake.read(LIVE_CHARTS), "stream_sliding_top_songs")


def test_visits(lake, feed, expect):
    feed(start_visits, PAGE_VIEWS)
    expect(read_visits(lake), "stream_activity_sessions")


def test_play_requests(lake, feed, expect):
    feed(start_request_matching, PAGE_VIEWS, LISTENS)
    expect(lake.read(PLAY_REQUESTS), "stream_play_request_match")


def test_login_alerts(lake, feed, expect):
    feed(start_login_alerts, AUTHS)
    expect(lake.read(LOGIN_ALERTS), "stream_failed_login_alerts")


def test_user_state(lake, feed, expect):
    feed(
        lambda lake, *streams: start_user_state(lake, dict(zip(TOPICS, streams))),
        *TOPICS,
    )
    expect(read_user_state(lake), "stream_user_latest_state")


def test_late_routing(lake, feed, expect, awkward_dir):
    feed(
        start_late_routing,
        LISTENS,
        cut=lambda rows: instalments(rows, "kafka_offset", 2),
    )
    expect(lake.read(LATE_LISTENS), "stream_late_events")
    routed_df = (
        lake.read(LATE_LISTENS)
        .drop("behind_ms")
        .unionByName(lake.read(ON_TIME_LISTENS))
    )
    assert_results_equal(
        routed_df, read_listens(lake.spark, awkward_dir).select(routed_df.columns)
    )


def assert_deduplicated(deduplicated_df, listens_df):
    dedup_keys = to_sorted_rows(listens_df.select(*EVENT_DEDUP_KEYS))
    null_ts_keys = [key for key in dedup_keys if key[-1] is None]
    assert Counter(
        to_sorted_rows(deduplicated_df.select(*EVENT_DEDUP_KEYS))
    ) == Counter([*(set(dedup_keys) - set(null_ts_keys)), *null_ts_keys])
    assert len(set(dedup_keys)) < len(dedup_keys)
    assert deduplicated_df.exceptAll(
        listens_df.select(deduplicated_df.columns)
    ).isEmpty()


def test_dedupe(lake, feed, awkward_dir):
    listens_df = read_listens(lake.spark, awkward_dir)
    feed(start_dedupe, LISTENS)
    assert_deduplicated(lake.read(UNIQUE_LISTENS).drop("listen_date"), listens_df)
    assert_deduplicated(stream_event_dedupe(lake.spark, awkward_dir), listens_df)


def run_stream_job(lake, start_job, topic, *batches):
    """Run a streaming job on each of the given event batches for a single user."""
    landing_dir = LandingDirectory(make_event_df(lake.spark, topic, []))
    for batch in batches:
        landing_dir.deliver(
            make_event_df(
                lake.spark, topic, [{"user_id": "7", **event} for event in batch]
            )
        )
        await_streams_or_raise(start_job(lake, landing_dir.stream()))


def test_late_view_merges_multi_day_visit_with_next_visit(lake):
    long_visit_views = [
        {"ts": ts}
        for ts in range(NEW_YEAR_MS, NEW_YEAR_MS + 5 * DAY_MS, INACTIVITY_GAP_MS)
    ]
    late_view_ts = NEW_YEAR_MS + 5 * DAY_MS
    next_visit_ts = NEW_YEAR_MS + 5 * DAY_MS + INACTIVITY_GAP_MS
    run_stream_job(
        lake,
        start_visits,
        PAGE_VIEWS,
        [
            *long_visit_views,
            {"ts": next_visit_ts},
            {"ts": next_visit_ts + INACTIVITY_GAP_MS + 1},
        ],
        [{"ts": late_view_ts}],
    )
    assert to_sorted_rows(read_visits(lake).select("views")) == [
        (1,),
        (len(long_visit_views) + 2,),
    ]


def test_late_view_extends_next_day_visit(lake):
    run_stream_job(
        lake,
        start_visits,
        PAGE_VIEWS,
        [{"ts": NEW_YEAR_MS}],
        [{"ts": NEW_YEAR_MS - 1}],
        [{"ts": NEW_YEAR_MS + 1}],
    )
    assert to_sorted_rows(read_visits(lake).select("views")) == [(3,)]


def test_late_login_failure_triggers_next_day_alert(lake):
    batches = (
        [{"ts": NEW_YEAR_MS + ms, "success": False} for ms in offsets_ms]
        for offsets_ms in (range(4), [-MINUTE_MS])
    )
    run_stream_job(lake, start_login_alerts, AUTHS, *batches)
    assert to_sorted_rows(
        lake.read(LOGIN_ALERTS).select(unix_millis("alert_time"), "failures")
    ) == [(NEW_YEAR_MS + 3, 5)]


def test_late_listen_updates_windows_starting_on_previous_day(lake):
    batches = (
        [{"ts": ts, "artist": "Ona", "song": "Rain"}]
        for ts in (NEW_YEAR_MS - 1, NEW_YEAR_MS + DAY_MS, NEW_YEAR_MS)
    )
    run_stream_job(lake, start_live_charts, LISTENS, *batches)
    charts_df = lake.read(LIVE_CHARTS).orderBy("window_start")
    assert [row.plays for row in charts_df.collect()] == [1, 2, 2, 2, 1, 1, 1, 1, 1]


def test_listen_after_midnight_matches_stored_request(lake):
    views_dir, listens_dir = (
        LandingDirectory(make_event_df(lake.spark, topic, []))
        for topic in (PAGE_VIEWS, LISTENS)
    )
    request = {
        "user_id": "7",
        "session_id": "1",
        "page": "NextSong",
        "item_in_session": 1,
        "ts": NEW_YEAR_MS - 1,
    }
    matching_listen = {**request, "item_in_session": 2, "ts": NEW_YEAR_MS + 59_999}
    for landing_dir, topic, event, expected_delay_ms in (
        (views_dir, PAGE_VIEWS, request, None),
        (listens_dir, LISTENS, matching_listen, 60_000),
    ):
        landing_dir.deliver(make_event_df(lake.spark, topic, [event]))
        await_streams_or_raise(
            start_request_matching(lake, views_dir.stream(), listens_dir.stream())
        )
        assert to_sorted_rows(lake.read(PLAY_REQUESTS).select("delay_ms")) == [
            (expected_delay_ms,)
        ]


def test_recent_failure_counts_match_brute_force(spark):
    rng = random.Random(0)
    timestamps = {
        NEW_YEAR_MS + rng.randrange(60) * MINUTE_MS + rng.choice([-1, 0, 1])
        for _ in range(80)
    }
    counts_df = count_recent_failures(
        make_df(
            spark, [("7", ts) for ts in timestamps] * 2, user_id="string", ts="bigint"
        )
    )
    expected_windows = {
        ts: [
            failure_ts for failure_ts in timestamps if 0 <= ts - failure_ts < WINDOW_MS
        ]
        for ts in sorted(timestamps)
    }
    actual_df = counts_df.select(
        unix_millis("alert_time"), unix_millis("first_failure"), "failures"
    )
    assert to_sorted_rows(actual_df) == [
        (ts, min(failures), len(failures)) for ts, failures in expected_windows.items()
    ]


def test_user_state_appends_and_compacts_periodically(lake, monkeypatch):
    monkeypatch.setattr(user_state, "MAX_WRITES", 2)
    batches = [
        make_event_df(
            lake.spark, LISTENS, [{"user_id": "7", "ts": ts, "level": str(ts)}], ts
        )
        for ts in (1, 3, 2)
    ]
    landing_dir = LandingDirectory(batches[0])
    row_counts = []
    for rows in batches:
        landing_dir.deliver(rows)
        await_streams_or_raise(start_user_state(lake, {LISTENS: landing_dir.stream()}))
        row_counts.append(lake.read(user_state.USER_STATE).count())
    assert row_counts == [1, 2, 1]
    assert to_sorted_rows(read_user_state(lake).select("events", "level")) == [(3, "3")]
