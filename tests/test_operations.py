"""Tests for monitoring, recovery and other downstream jobs. All failures and corrupted rows are synthetic."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.exports import make_event_df
from tunelake.expected import load_expected_sql
from tunelake.layers.bronze import to_bronze
from tunelake.layers.raw import create_export_broker
from tunelake.layers.tables import BRONZE, DIM_USERS, RAW
from tunelake.plans.consumers import consume
from tunelake.plans.medallion import count_rows, run_medallion, run_on_history
from tunelake.plans.monitoring import run_monitored
from tunelake.plans.recovery import back_up, recover, restore, validate_layers
from tunelake.quality.reconciliation import compare_layers
from tunelake.schemas import LISTENS
from tunelake.storage import table
from tunelake.storage.scratch import materialize
from tunelake.streaming.runner import await_streams_or_raise, start_stream


def test_recovery_after_completed_run_adds_no_duplicates_and_validation_detects_them(
    spark, awkward_dir, tmp_path
):
    lake, settings = run_on_history(spark, awkward_dir)
    backup_dir = str(tmp_path / "backup")
    settings = replace(settings, broker=create_export_broker(awkward_dir))
    back_up(lake, backup_dir)
    run_medallion(lake, settings)
    with pytest.raises(FileExistsError):
        restore(lake, backup_dir)

    restored_lake = replace(lake, checkpoints=str(tmp_path / "restored"))
    recover(restored_lake, backup_dir, settings)
    run_medallion(restored_lake, settings)
    assert_results_equal(
        count_rows(lake),
        run_sql(awkward_dir, load_expected_sql("row_counts_after_next_run")),
    )

    for spec in (DIM_USERS, RAW[LISTENS]):
        lake.table(spec).append(lake.read(spec))
    with pytest.raises(ValueError, match="(?=.*dim_users).*raw.listen_events"):
        validate_layers(lake)


def test_failed_stream_reports_backlog_and_resumes(lake, awkward_dir):
    def fail_on_listens(topic, df):
        return (
            df.withColumn("city", raise_error("no listens").cast("string"))
            if topic == LISTENS
            else df
        )

    run_monitored(lake, create_export_broker(awkward_dir), fail_on_listens)
    statuses = {
        row[:3]: row
        for row in run_monitored(lake, create_export_broker(awkward_dir)).collect()
    }
    failed_status = statuses.pop((1, "bronze", LISTENS))
    listen_count = lake.read(RAW[LISTENS]).count()
    assert (
        failed_status[3:7]
        == (f"Streaming_Raw_to_Bronze_{LISTENS}", "failed", 0, listen_count)
        and "no listens" in failed_status.error
    )
    assert statuses[1, "raw", LISTENS][3:6] == (
        f"Streaming_Kafka_to_Raw_{LISTENS}",
        "finished",
        listen_count,
    )
    assert [
        key for key, row in statuses.items() if key[0] == 2 and row.stored_rows
    ] == [(2, "bronze", LISTENS)]
    assert (
        len(statuses) == 15
        and statuses[2, "bronze", LISTENS].stored_rows == listen_count
    )
    for row in statuses.values():
        assert (row.state, row.waiting_rows, row.error) == ("finished", 0, None)
        assert row.message and row.duration_ms >= (1 if row.stored_rows else 0)


def test_published_table_is_consumed_exactly_once_across_schema_evolution(
    lake, tmp_path
):
    spec = BRONZE[LISTENS]
    for delivery, extra_columns in enumerate([{}, {"device": lit("tv")}, None], 1):
        if extra_columns is not None:
            lake.table(spec).append(
                to_bronze(
                    make_event_df(lake.spark, LISTENS, [{}], delivery)
                ).withColumns(extra_columns)
            )
            lake.read(spec).write.parquet(
                f"{lake.table(spec).path}/_unfinished{delivery}"
            )
        lake.publish(spec)
        consumed_df = consume(
            lake.spark,
            {("bronze", LISTENS): lake.sql_name(spec)},
            str(tmp_path),
            delivery,
        )
    assert to_sorted_rows(consumed_df.select("kafka_offset", "delivery")) == [
        (1, 1),
        (2, 2),
    ]
    assert_results_equal(lake.spark.table(lake.sql_name(spec)), lake.read(spec))


def test_backlog_is_drained_in_bounded_batches_and_scratch_files_are_removed(
    lake, monkeypatch
):
    monkeypatch.setattr(table, "BATCH_BYTES", 1)
    for offset in range(3):
        lake.table(RAW[LISTENS]).append(
            make_event_df(lake.spark, LISTENS, [{}], offset).coalesce(1)
        )
    batches, scratch_files = [], []

    def process_batch(df, batch):
        materialized_df = materialize(df.select("kafka_offset"))
        batches.append(to_sorted_rows(materialized_df))
        scratch_files.extend(
            Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()
        )

    await_streams_or_raise(
        start_stream(
            lake, BRONZE[LISTENS], lake.table(RAW[LISTENS]).read_stream(), process_batch
        )
    )
    assert sorted(batches) == [[(0,)], [(1,)], [(2,)]]
    assert scratch_files and not any(map(Path.exists, scratch_files))


FIRST = {"kafka_offset": 0, "session_id": "5"}
SECOND = {"kafka_offset": 1, "song": "Rain"}
COPY_CASES = {
    "faithful": [SECOND, FIRST],
    "changed": [FIRST, {**SECOND, "song": "rain"}],
    "moved": [{"kafka_offset": 0, "user_id": "5"}, SECOND],
    "lost": [FIRST],
    "doubled": [FIRST, SECOND, SECOND],
}


@pytest.mark.parametrize("kind", COPY_CASES)
def test_reconciliation_detects_mismatches(spark, kind):
    raw_df, copy_df = (
        make_event_df(spark, LISTENS, rows)
        for rows in ([FIRST, SECOND], COPY_CASES[kind])
    )
    assert to_sorted_rows(
        compare_layers(raw_df, to_bronze(copy_df)).select("same_contents")
    ) == [(kind == "faithful",)]
