"""Tests for dimension tables and their flat-file sources. All users, songs and files are synthetic."""

from __future__ import annotations

import csv
import gzip
import hashlib
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.exports import (
    NEW_YEAR_MS,
    make_edge_case_tables,
    make_event_df,
    make_table_df,
)
from tunelake.expected import load_expected_sql
from tunelake.functions.time import DAY_MS, HOUR_MS
from tunelake.layers import user_stream
from tunelake.layers.calendar import Calendar, extend_calendar, load_calendar
from tunelake.layers.catalog import load_artists, load_songs
from tunelake.layers.tables import DIM_DATETIME, DIM_USERS
from tunelake.layers.tracks import load_playable_tracks, load_track_analysis
from tunelake.layers.user_agents import load_user_agents
from tunelake.layers.user_merge import merge_users, with_merge_actions
from tunelake.layers.user_stream import merge_sightings
from tunelake.layers.users import (
    USER_OBSERVATIONS,
    USER_CHANGE_POINTS,
    load_users,
    number_level_runs,
    read_users,
    extract_user_observations,
    build_user_dimension,
    user_timeline,
    user_versions,
)
from tunelake.schemas import ANALYSIS_FIELDS, LISTENS
from tunelake.session import overridden
from tunelake.sources.delimited import read_catalog, read_state_codes, read_user_agents
from tunelake.sources.export import read_table
from tunelake.storage import upserts
from tunelake.storage.lakehouse import USER_BUCKETS_SETTING
from tunelake.storage.table import BatchId

OPEN_END_DATE = date(9999, 12, 31)


@pytest.fixture
def listens_at(spark):
    """Build listen events from (hour of the year, level) pairs, using the hour as the Kafka offset."""

    def build_listens(*hour_levels, user="7"):
        rows = [
            {"ts": NEW_YEAR_MS + hour * HOUR_MS, "kafka_offset": hour, "level": level}
            for hour, level in hour_levels
        ]
        return make_event_df(spark, LISTENS, [{**row, "user_id": user} for row in rows])

    return build_listens


def collect_version_history(users_df):
    sorted_df = users_df.orderBy("row_activation_date", "row_expiration_date", "level")
    return [
        (row.level, row.row_activation_date.day, row.row_expiration_date)
        for row in sorted_df.collect()
    ]


def test_null_level_ends_run_without_starting_new_one(listens_at):
    runs_df = number_level_runs(
        user_timeline(listens_at((0, "free"), (1, "free"), (2, None), (3, "free")))
    )
    assert [row.level_changed for row in runs_df.orderBy("ts").collect()] == [
        1,
        0,
        0,
        1,
    ]


def test_same_day_changes_create_zero_length_version(listens_at):
    users_df = build_user_dimension(listens_at((0, "free"), (25, "paid"), (26, "free")))
    assert collect_version_history(users_df) == [
        ("free", 1, date(2025, 1, 2)),
        ("paid", 2, date(2025, 1, 2)),
        ("free", 2, OPEN_END_DATE),
    ]
    current = users_df.filter(col("current_row") == 1).first()
    assert (current.first_name, current.user_key) == (
        "Unknown",
        hashlib.md5(b"7|free|2025-01-02 02:00:00").hexdigest(),
    )


def test_late_arriving_listen_splits_existing_version(lake, listens_at):
    merge_sightings(
        lake,
        extract_user_observations(
            listens_at((0, "free"), (1, "free"), (72, "free"), (73, "free"))
        ),
        BatchId("a", 0),
    )
    merge_sightings(
        lake, extract_user_observations(listens_at((30, "paid"))), BatchId("a", 1)
    )
    expected = [
        ("free", 1, date(2025, 1, 2)),
        ("paid", 2, date(2025, 1, 4)),
        ("free", 4, OPEN_END_DATE),
    ]
    assert collect_version_history(read_users(lake)) == expected


def test_in_order_changes_and_new_users_do_not_reprocess_history(
    lake, listens_at, monkeypatch
):
    history_df = listens_at(
        *((24 * day + 5, "free" if day < 10 else "paid") for day in range(30))
    )
    batch_df = listens_at((800, "paid"), (801, "free")).union(
        listens_at((802, "free"), user="8")
    )
    load_users(lake, history_df)
    observation_counts = []

    def spy_user_versions(observations_df):
        observation_counts.append(observations_df.count())
        return user_versions(observations_df)

    monkeypatch.setattr(user_stream, "user_versions", spy_user_versions)
    assert not user_stream._find_affected_users(
        lake, extract_user_observations(batch_df)
    ).rebuilt_buckets
    merge_sightings(lake, extract_user_observations(batch_df), BatchId("a", 0))
    assert observation_counts == [batch_df.count() + 1]
    assert_results_equal(
        read_users(lake), build_user_dimension(history_df.union(batch_df))
    )


def test_incremental_updates_with_partial_rebuilds_match_full_rebuild(lake):
    rng, batches = random.Random(0), [[], [], []]
    for user in range(600):
        level, name = "free", "Ona"
        for hour in sorted(rng.choices(range(216), k=rng.randrange(1, 14))):
            level = rng.choice([level] * 6 + ["free", "paid", "paid", None])
            name = rng.choice([name] * 8 + ["Ona", "Bel"])
            registration = rng.choice([None, 5000, 5000, 5400, rng.randrange(9000)])
            listen = {
                "user_id": str(user),
                "level": level,
                "last_name": name,
                "registration": registration,
            }
            arrival_batch = hour // 72 if rng.random() < 0.93 else rng.randrange(3)
            batches[arrival_batch].append(
                {**listen, "ts": NEW_YEAR_MS + (hour + 9) * HOUR_MS}
            )
    batch_dfs = [
        make_event_df(lake.spark, LISTENS, rows, 10_000 * batch_number)
        for batch_number, rows in enumerate(batches)
    ]
    for batch_number, batch_df in enumerate(batch_dfs):
        merge_sightings(
            lake, extract_user_observations(batch_df), BatchId("a", batch_number)
        )
    assert_results_equal(
        read_users(lake),
        build_user_dimension(batch_dfs[0].union(batch_dfs[1]).union(batch_dfs[2])),
    )


def test_redelivery_with_new_batch_id_is_idempotent(lake, listens_at):
    listens_df = listens_at((0, "free"), (1, None), (2, None), (30, "paid"))
    for batch_number in range(2):
        merge_sightings(
            lake, extract_user_observations(listens_df), BatchId("a", batch_number)
        )
    assert_results_equal(read_users(lake), build_user_dimension(listens_df))


def test_empty_batch_is_skipped(lake, listens_at):
    merge_sightings(
        lake, extract_user_observations(listens_at((0, "free"))), BatchId("a", 0)
    )
    initial_snapshot = lake.table(DIM_USERS).snapshot()
    merge_sightings(
        lake,
        extract_user_observations(listens_at((1, "paid"), user=None)),
        BatchId("a", 1),
    )
    assert lake.table(DIM_USERS).snapshot() == initial_snapshot


def test_empty_first_batch_creates_no_tables(lake, listens_at):
    merge_sightings(
        lake,
        extract_user_observations(listens_at((1, "paid"), user=None)),
        BatchId("a", 0),
    )
    assert not any(
        lake.table(spec).exists()
        for spec in (DIM_USERS, USER_OBSERVATIONS, USER_CHANGE_POINTS)
    )


def test_stream_resumes_from_initial_load_only_with_observation_log(lake, listens_at):
    initial_df = listens_at((0, "free"), (1, "free"), (3, "free"))
    late_df = listens_at((2, "paid"))
    load_users(lake, initial_df, for_stream=False)
    with pytest.raises(ValueError, match="no log"):
        merge_sightings(lake, extract_user_observations(late_df), BatchId("a", 0))
    load_users(lake, initial_df)
    merge_sightings(lake, extract_user_observations(late_df), BatchId("a", 0))
    assert_results_equal(
        read_users(lake), build_user_dimension(initial_df.union(late_df))
    )


def test_streaming_and_batch_merges_can_be_interleaved(lake, listens_at):
    merge_sightings(
        lake, extract_user_observations(listens_at((0, "free"))), BatchId("a", 0)
    )
    merge_users(lake, listens_at((30, "paid")), batch_number=1)
    merge_sightings(
        lake, extract_user_observations(listens_at((60, "free"))), BatchId("a", 1)
    )
    assert_results_equal(
        read_users(lake),
        build_user_dimension(listens_at((0, "free"), (30, "paid"), (60, "free"))),
    )


@pytest.mark.parametrize("broadcast_hashes", [0, 100])
def test_batch_rewrites_only_buckets_with_changed_versions(
    lake, listens_at, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(upserts, "MAX_BROADCAST_HASHES", broadcast_hashes)
    user_ids = explode(lit([str(user) for user in range(60)]))
    load_users(
        lake, listens_at((0, "free"), (72, "paid")).withColumn("user_id", user_ids)
    )
    initial_files = set(lake.read(DIM_USERS).inputFiles())
    change_point_count = lake.read(USER_CHANGE_POINTS).count()
    for batch_number, same_level_listen in enumerate([(100, "paid"), (1, "free")]):
        merge_sightings(
            lake,
            extract_user_observations(listens_at(same_level_listen)),
            BatchId("a", batch_number),
        )
    assert set(lake.read(DIM_USERS).inputFiles()) == initial_files
    assert lake.read(USER_CHANGE_POINTS).count() == change_point_count + 2

    merge_sightings(
        lake, extract_user_observations(listens_at((200, "free"))), BatchId("a", 2)
    )
    merge_users(lake, listens_at((300, "paid")), batch_number=1)
    assert len(initial_files - set(lake.read(DIM_USERS).inputFiles())) == 1
    for file in lake.read(DIM_USERS).inputFiles():
        table = pq.ParquetFile(file.removeprefix("file:")).read(
            ["user_id", "row_activation_date"]
        )
        assert table == table.sort_by(
            [(name, "ascending") for name in table.column_names]
        )


def test_lakehouse_retains_user_bucket_count_after_config_change(lake):
    users_df = lake.spark.range(500).select(col("id").cast("string").alias("user_id"))
    with overridden(lake.spark, {USER_BUCKETS_SETTING: "3"}):
        lake.user_bucket()
    assert users_df.select(lake.user_bucket()).distinct().count() == 3


def test_batch_merge_is_idempotent(lake, listens_at):
    load_users(lake, listens_at((0, "free")))
    for expected_count in (2, 0):
        assert (
            merge_users(
                lake, listens_at((30, "paid"), (60, "free")), batch_number=1
            ).count()
            == expected_count
        )
    assert collect_version_history(read_users(lake)) == [
        ("free", 1, date(2025, 1, 2)),
        ("paid", 2, OPEN_END_DATE),
    ]
    merged_df = merge_users(lake, listens_at((90, "free")), batch_number=2)
    assert to_sorted_rows(
        with_merge_actions(read_users(lake), merged_df).select("action")
    ) == [("changed",), ("expired",), ("kept",)]


def test_calendar_flags_configured_weekend_days(spark):
    assert Calendar().rows(spark).count() == 56_976
    for weekend, expected_days in (((6, 7), [(3,), (4,)]), ((7, 1), [(4,), (5,)])):
        calendar_df = Calendar(date(2025, 1, 1), date(2025, 1, 7), weekend).rows(spark)
        assert (
            to_sorted_rows(
                calendar_df.filter("weekend_flag").select("day_of_month").distinct()
            )
            == expected_days
        )


def test_extend_calendar_is_idempotent_and_ignores_far_future_timestamps(
    lake, listens_at
):
    load_calendar(lake, Calendar(date(2025, 1, 1), date(2025, 1, 1)))
    for _ in range(2):
        extend_calendar(lake, listens_at((48, "free"), (24 * 366 * 80, "free")))
    date_keys = sorted(
        key for (key,) in to_sorted_rows(lake.read(DIM_DATETIME).select("date_key"))
    )
    assert date_keys == list(
        range(NEW_YEAR_MS // 1000, (NEW_YEAR_MS + 3 * DAY_MS) // 1000, 3600)
    )


def write_csv(path, records):
    """Write a spreadsheet-style CSV (byte order mark, CRLF, reordered columns) and return its path."""
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.DictWriter(file, sorted(records[0]))
        writer.writeheader()
        writer.writerows(records)
    return str(path)


@pytest.mark.parametrize(
    ("load", "expected"),
    [(load_songs, "song_dimension"), (load_artists, "artist_dimension")],
)
def test_catalog_dimensions_are_overwritten_from_csv(
    lake, awkward_dir, tmp_path, load, expected
):
    catalog_df = read_catalog(
        lake.spark,
        write_csv(tmp_path / "catalog.csv", make_edge_case_tables()["song_catalog"]),
    )
    load(lake, catalog_df)
    assert_results_equal(
        load(lake, catalog_df), run_sql(awkward_dir, load_expected_sql(expected))
    )


def test_large_csv_is_parsed_in_parallel_unless_multiline(spark, tmp_path):
    for name, allowed_partition_counts in (
        ('The "North", 1', range(5, 100)),
        ("two\nlines", [spark.sparkContext.defaultParallelism]),
    ):
        records = [{"state_code": str(i), "state_name": name} for i in range(2000)]
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
            states_df = read_state_codes(
                spark, write_csv(tmp_path / f"{len(name)}.csv", records)
            )
            assert (
                states_df.select(spark_partition_id()).distinct().count()
                in allowed_partition_counts
            )
            assert to_sorted_rows(states_df) == sorted(
                tuple(record.values()) for record in records
            )
            assert (
                "Exchange" in states_df._jdf.queryExecution().executedPlan().toString()
            ) == ("\n" in name)


def test_load_songs_cleans_artist_names_only_when_enabled(lake):
    catalog_df = make_table_df(
        lake.spark, "song_catalog", [{"title": "Rain", "artist_name": 'The "Bel"'}]
    )
    assert load_songs(lake, catalog_df).first().artist_name == 'The "Bel"'
    assert (
        load_songs(lake, catalog_df, clean_artists=True).first().artist_name
        == "The Bel"
    )


def test_loads_user_agents_from_csv_with_byte_order_mark(lake, awkward_dir, tmp_path):
    user_agents_df = load_user_agents(
        lake, write_csv(tmp_path / "agents.csv", make_edge_case_tables()["user_agents"])
    )
    assert_results_equal(
        user_agents_df, run_sql(awkward_dir, load_expected_sql("typed_user_agents"))
    )


def test_csv_reader_accepts_camel_case_headers_and_rejects_missing_columns(
    spark, tmp_path
):
    path = write_csv(
        tmp_path / "states.csv", [{"stateCode": "AA", "StateName": "", "area.km": "5"}]
    )
    assert to_sorted_rows(read_state_codes(spark, path)) == [("AA", None)]
    with pytest.raises(ValueError, match="percent"):
        read_user_agents(spark, path)


def test_loads_tracks_from_gzipped_files(lake, awkward_dir, tmp_path):
    paths = {
        table: tmp_path / f"{table}.txt.gz"
        for table in ("analysis_lines", "listen_count_lines")
    }
    for table, path in paths.items():
        path.write_bytes(
            gzip.compress(
                "\n".join(
                    row["line"] for row in make_edge_case_tables()[table]
                ).encode()
            )
        )
    tracks_df = load_playable_tracks(lake, *map(str, paths.values()))
    assert_results_equal(
        tracks_df, run_sql(awkward_dir, load_expected_sql("playable_tracks"))
    )


def test_track_analysis_schema_has_all_thirty_typed_columns(lake, awkward_dir):
    tracks_df, _ = load_track_analysis(
        lake, read_table(lake.spark, awkward_dir, "analysis_lines")
    )
    assert tracks_df.dtypes == [("line_id", "bigint"), *ANALYSIS_FIELDS.items()]
    assert len(ANALYSIS_FIELDS) == 30
