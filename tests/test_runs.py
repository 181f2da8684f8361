"""Tests for the scheduled pipeline run, fact table maintenance and the CLI."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.crashes import crash_after_each_table, retry_until_done
from tests.support.exports import (
    NEW_YEAR_MS,
    make_event_df,
    events,
    make_table_df,
    write_export,
)
from tunelake.cli import main
from tunelake.expected import load_expected_sql
from tunelake.functions.time import DAY_MS
from tunelake.layers.fact import join_dimensions, plays
from tunelake.layers.raw import create_export_broker
from tunelake.layers.tables import DIM_USERS, FACT, WIDE_FACT
from tunelake.plans.fact_upkeep import (
    LISTEN_FACT,
    backfill_fact,
    compact_fact,
    upsert_listens,
)
from tunelake.plans.medallion import RunSettings, count_rows, run_medallion
from tunelake.plans.star import StarInputs, load_star_from_export, load_dimensions
from tunelake.schemas import LISTENS
from tunelake.sources.broker import FileBroker
from tunelake.sources.export import table_glob, table_path


def make_run_settings(data_dir, broker):
    return RunSettings(
        table_path(data_dir, "song_catalog"),
        table_path(data_dir, "state_codes"),
        broker,
    )


def test_pipeline_recovers_from_crash_after_each_table_and_is_idempotent(
    lake, awkward_dir
):
    settings = make_run_settings(awkward_dir, create_export_broker(awkward_dir))
    with crash_after_each_table() as crashes:
        retry_until_done(lambda: run_medallion(lake, settings))
    row_counts = to_sorted_rows(count_rows(lake))
    run_medallion(lake, settings)

    assert len(crashes) == 24
    assert to_sorted_rows(count_rows(lake)) == row_counts
    assert lake.spark.catalog.getTable(lake.sql_name(WIDE_FACT)).tableType == "VIEW"
    assert_results_equal(
        lake.spark.table(lake.sql_name(WIDE_FACT)),
        run_sql(awkward_dir, load_expected_sql("wide_fact_of_messages")),
    )


def test_pipeline_creates_empty_tables_when_there_are_no_messages(
    lake, awkward_dir, tmp_path
):
    run_medallion(lake, make_run_settings(awkward_dir, FileBroker(str(tmp_path))))
    non_empty_tables_df = (
        count_rows(lake).filter(col("row_count") > 0).select("table_name")
    )
    assert to_sorted_rows(non_empty_tables_df) == [
        ("dim_artists",),
        ("dim_datetime",),
        ("dim_songs",),
    ]


def make_listens_df(spark, days, first_offset=0):
    timestamps = (None if day is None else NEW_YEAR_MS + day * DAY_MS for day in days)
    records = [
        {"user_id": "7", "ts": ts, "artist": 'The "Bel"', "song": "Rain"}
        for ts in timestamps
    ]
    return make_event_df(spark, LISTENS, records, first_offset)


@pytest.fixture
def catalog(spark):
    song = {
        "song_id": "S1",
        "title": "Rain",
        "artist_name": 'The "Bel"',
        "artist_id": "A1",
    }
    return make_table_df(spark, "song_catalog", [song])


def test_backfill_rewrites_only_affected_partitions(lake, catalog):
    existing_df = make_listens_df(lake.spark, [0, 1])
    late_df = make_listens_df(lake.spark, [1, None], first_offset=2)
    inputs = StarInputs(
        existing_df.union(late_df),
        catalog,
        make_table_df(lake.spark, "state_codes", []),
    )
    lake.store(FACT, join_dimensions(plays(existing_df), load_dimensions(lake, inputs)))
    unaffected_files = lake.table(FACT).read([date(2025, 1, 1)]).inputFiles()
    for _ in range(2):
        assert backfill_fact(lake, inputs.listens, late_df) == {date(2025, 1, 2), None}
        assert lake.read(FACT).count() == 4
    assert lake.table(FACT).read([date(2025, 1, 1)]).inputFiles() == unaffected_files


def test_upsert_is_idempotent(lake, catalog):
    upsert_listens(lake, make_listens_df(lake.spark, [0]), catalog=None)
    for _ in range(2):
        upsert_listens(lake, make_listens_df(lake.spark, [0, 0, None]), catalog)
        fact_df = lake.read(LISTEN_FACT).select(
            "kafka_offset", isnotnull("song_key"), "repaired"
        )
        assert to_sorted_rows(fact_df) == [
            (0, True, True),
            (1, True, False),
            (2, True, False),
        ]


def test_compaction_preserves_fact_table_contents(lake, awkward_dir):
    fact_df, _ = load_star_from_export(lake.spark, awkward_dir)
    for predicate in (isnull("song_key"), isnotnull("song_key")):
        lake.table(FACT).append(fact_df.filter(predicate))
    report_df = compact_fact(lake)
    assert_results_equal(
        report_df.drop("files_before", "files_after"),
        run_sql(awkward_dir, load_expected_sql("fact_contents_by_date")),
    )
    assert to_sorted_rows(
        report_df.agg(F.max("files_before"), F.min("files_after"), F.max("files_after"))
    ) == [(2, 1, 1)]


def test_cli_loads_and_queries_lakehouse(spark, awkward_dir, tmp_path):
    lake_name = f"cli_{uuid.uuid4().hex}"
    lake_args = [
        "--root",
        str(tmp_path / "lake house"),
        "--name",
        lake_name,
        "--checkpoints",
        str(tmp_path / "progress"),
    ]
    input_options = {
        "--messages": table_glob(awkward_dir, "topic_messages"),
        "--catalog": table_path(awkward_dir, "song_catalog"),
        "--state-codes": table_path(awkward_dir, "state_codes"),
    }
    main(
        [
            "run",
            *lake_args,
            "--grow-calendar",
            *(arg for option in input_options.items() for arg in option),
        ]
    )
    main(["compact", *lake_args, "--logs"])
    april_query = f"SELECT count(*), count(date_key) FROM {lake_name}_gold.fact_stream WHERE date_part = '2025-04-01'"
    main(["--output", str(tmp_path / "april"), "sql", *lake_args, april_query])

    fact_count, date_key_count = spark.read.parquet(str(tmp_path / "april")).first()
    assert fact_count == date_key_count > 0
    assert (tmp_path / "progress" / "gold" / "fact_stream" / "commits").is_dir()


def test_cli_backfills_stale_facts_after_late_arriving_listen(lake, tmp_path):
    lake_args = ["--root", lake.root, "--name", lake.name]
    for offset, day in enumerate([5, 0]):
        listens = events(
            LISTENS,
            [{"user_id": "7", "level": "free", "ts": NEW_YEAR_MS + day * DAY_MS}],
            offset,
        )
        export_dir = write_export(tmp_path, listen_events=listens)
        input_args = [
            "--catalog",
            table_path(export_dir, "song_catalog"),
            "--state-codes",
            table_path(export_dir, "state_codes"),
        ]
        main(["import", *lake_args, export_dir])
        main(["run", *lake_args, *input_args])
    (current_key,) = to_sorted_rows(lake.read(DIM_USERS).select("user_key"))
    assert to_sorted_rows(lake.read(FACT).select("user_key")).count(current_key) == 1

    main(["backfill", *lake_args])
    assert (
        to_sorted_rows(lake.spark.table(lake.sql_name(FACT)).select("user_key"))
        == [current_key] * 2
    )


def test_cli_lists_and_runs_jobs(spark, awkward_dir, capsys):
    main(["jobs"])
    assert "top_songs_weekly" in capsys.readouterr().out
    main(["job", "browser_usage", awkward_dir])
    assert "view_share" in capsys.readouterr().out
