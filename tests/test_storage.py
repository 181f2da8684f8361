from __future__ import annotations

import json
from dataclasses import asdict
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support.compare import assert_results_equal, to_sorted_rows
from tests.support.exports import make_df
from tunelake.storage import upserts
from tunelake.storage.compaction import compact, file_stats
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import materialize, create_scratch_folder
from tunelake.storage.table import NULL_PARTITION, BatchId, Snapshot, TableSpec
from tunelake.storage.upserts import replace_rows, read_user_days, upsert

DAILY = TableSpec("gold", "daily", partition_by="day")
FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


@pytest.fixture
def table(lake):
    return lake.table(DAILY)


@pytest.fixture
def dated(spark):
    def build_df(*rows):
        df = make_df(
            spark, [(n, day and str(day)) for n, day in rows], n="bigint", day="string"
        )
        return df.withColumn("day", col("day").cast("date"))

    return build_df


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_batch_append_is_idempotent_per_writer(table, dated):
    for writer in ("old", "old", "new"):
        table.append(dated((1, FIRST)), BatchId(writer, 0))
    assert to_sorted_rows(table.read()) == [(1, FIRST), (1, FIRST)]


def test_replace_does_not_affect_other_partitions_or_active_readers(table, dated):
    table.append(dated((1, FIRST), (2, SECOND), (3, None)))
    original_df = table.read()
    untouched_files = table.read([SECOND]).inputFiles()
    table.replace([FIRST, None], dated((4, None)))
    assert to_sorted_rows(table.read()) == [(2, SECOND), (4, None)]
    assert table.read([SECOND]).inputFiles() == untouched_files
    assert original_df.count() == 3
    assert [Path(folder).name for folder in table.unused_folders()] == [
        f"day={FIRST}",
        f"day={NULL_PARTITION}",
    ]


def test_failed_write_leaves_table_unchanged(table, dated):
    table.append(dated((1, FIRST), (2, SECOND)))
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn(
                "n", when(col("n") == 1, 5).otherwise(raise_error("stop"))
            )
        )
    table.overwrite(table.read().withColumn("n", col("n") + 10))
    assert to_sorted_rows(table.read()) == [(11, FIRST), (12, SECOND)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, dated):
    table.append(dated((1, FIRST)))
    table.append(dated((2, FIRST)).withColumn("note", lit("new")))
    assert to_sorted_rows(table.read()) == [(1, FIRST, None), (2, FIRST, "new")]
    with pytest.raises(ValueError, match="note"):
        table.append(dated((3, FIRST)).withColumn("note", lit(3)))


def test_upsert_matches_null_keys(table, dated):
    upsert(
        table, dated((None, FIRST), (1, FIRST)).withColumn("value", lit("old")), ["n"]
    )
    upsert(
        table, dated((None, FIRST), (2, SECOND)).withColumn("value", lit("new")), ["n"]
    )
    assert to_sorted_rows(table.read()) == [
        (1, FIRST, "old"),
        (2, SECOND, "new"),
        (None, FIRST, "new"),
    ]


def test_read_user_days_filters_users_on_high_and_low_volume_dates(
    table, dated, monkeypatch
):
    def make_user_days(*rows):
        return dated(*rows).withColumnRenamed("n", "user_id")

    monkeypatch.setattr(upserts, "MAX_BROADCAST_HASHES", 2)
    table.append(
        make_user_days(
            *(
                (user, day)
                for user in (1, 2, None)
                for day in (FIRST, SECOND, None, date(2025, 1, 3))
            )
        )
    )
    result_df = read_user_days(
        table,
        make_user_days((1, FIRST), (2, FIRST), (2, SECOND), (2, SECOND), (None, None)),
    )
    assert to_sorted_rows(result_df) == [
        (1, FIRST),
        (2, FIRST),
        (2, SECOND),
        (None, None),
    ]


def test_replace_rows_rewrites_only_partitions_with_deletes(table, dated):
    table.append(dated((1, FIRST), (2, FIRST), (3, SECOND)))
    untouched_files = table.read([SECOND]).inputFiles()
    replace_rows(
        table,
        dated((1, FIRST)),
        dated((4, FIRST), (5, SECOND)),
        ["n"],
        BatchId("writer", 0),
    )
    assert to_sorted_rows(table.read()) == [
        (2, FIRST),
        (3, SECOND),
        (4, FIRST),
        (5, SECOND),
    ]
    assert set(untouched_files) < set(table.read([SECOND]).inputFiles())


def test_compaction_merges_small_files_and_preserves_rows(table, dated):
    table.append(dated((0, SECOND)))
    for _ in range(3):
        table.append(dated((1, FIRST), (1, FIRST), (2, None)))
    original_df = table.read()
    untouched_files = table.read([SECOND]).inputFiles()
    assert dict(compact(table).select("partition", "files").collect()) == {
        FIRST: 3,
        None: 3,
        SECOND: 1,
    }
    assert dict(file_stats(table).select("partition", "files").collect()) == {
        FIRST: 1,
        None: 1,
        SECOND: 1,
    }
    assert_results_equal(table.read(), original_df)
    assert table.read([SECOND]).inputFiles() == untouched_files

    compacted_snapshot = table.snapshot()
    compact(table)
    assert table.snapshot() == compacted_snapshot


def test_compaction_splits_large_partition_of_identical_rows(table, dated):
    for _ in range(8):
        table.append(dated(*[(1, FIRST)] * 50))
    compact(table, target_file_bytes=file_stats(table).first().bytes // 4)
    assert 1 < file_stats(table).first().files <= 4
    assert table.read().count() == 400


def test_compaction_rejects_append_only_table(lake):
    with pytest.raises(ValueError, match="append-only"):
        compact(lake.table(TableSpec("raw", "followed", append_only=True)))


def test_compaction_of_unpartitioned_table_preserves_batch_ids(lake, dated):
    log_table = lake.table(TableSpec("raw", "log"))
    for batch_number in range(3):
        log_table.append(dated((batch_number, FIRST)), BatchId("writer", batch_number))
    assert compact(log_table).first().files >= 3
    log_table.append(dated((2, FIRST)), BatchId("writer", 2))
    assert to_sorted_rows(log_table.read()) == [
        (batch_number, FIRST) for batch_number in range(3)
    ]
    assert to_sorted_rows(compact(log_table).select("partition", "files")) == [
        (None, 1)
    ]
    assert log_table.snapshot().folders == ["load=4"]


def test_serialized_snapshot_stays_small_after_a_year_of_appends():
    snapshot = Snapshot(
        105_000,
        {"n": "bigint"},
        [f"load={load}" for load in range(1, 105_001)],
        marks={"0": 7},
    )
    assert (
        len(snapshot.as_note()) < 200
        and Snapshot.of_note(snapshot.as_note()) == snapshot
    )


def test_snapshot_round_trips_gaps_and_partitions_in_current_and_legacy_formats():
    folders = [
        f"load={load}/day={day}"
        for load in (2, 9, 10, 12)
        for day in (FIRST, NULL_PARTITION)
    ][1:]
    snapshot = Snapshot(12, {"day": "date"}, folders, {"writer": 3})
    assert (
        Snapshot.of_note(snapshot.as_note())
        == Snapshot.of_note(json.dumps(asdict(snapshot)))
        == snapshot
    )


def test_sql_reads_last_published_snapshot(lake, table, dated):
    table.append(dated())
    for n in range(3):
        lake.publish(DAILY)
        table.replace([None], dated((n, None), (n, FIRST)))
    assert to_sorted_rows(lake.spark.table(lake.sql_name(DAILY))) == [
        (0, FIRST),
        (1, None),
        (1, FIRST),
    ]
    assert len(lake.spark.catalog.listTables(f"{lake.name}_snapshots")) == 2
    assert table.read().count() == 4


def test_lakehouse_name_must_be_valid_identifier(spark):
    with pytest.raises(ValueError):
        Lakehouse(spark, "anywhere", "two words")


def test_rename_raises_if_destination_exists(spark):
    source = create_scratch_folder(spark)
    destination = create_scratch_folder(spark)
    with pytest.raises(FileExistsError):
        source.rename(destination)
    assert source.exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
