"""Tests for message parsing and exactly-once ingestion. All messages, including malformed ones, are synthetic."""

from __future__ import annotations

import json
import os
import time
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull

from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.crashes import crash_after_each_table, retry_until_done
from tests.support.exports import (
    NEW_YEAR_MS,
    make_arrow_table,
    make_event_df,
    make_df,
    instant,
)
from tunelake.expected import load_expected_sql
from tunelake.layers import raw
from tunelake.layers.bronze import load_bronze
from tunelake.layers.raw import (
    ingest,
    read_ingest_progress,
    log_progress,
    parse_messages,
    quarantine_failures,
    read_topics,
    stream_progress_report,
)
from tunelake.layers.tables import BRONZE, INGEST_STATUS, PROGRESS, QUARANTINE, RAW
from tunelake.quality.validation import ACCEPTED, REJECTED, validate
from tunelake.schemas import ENVELOPE_FIELDS, EVENT_FIELDS, LISTENS, MESSAGE_FIELDS
from tunelake.sources.broker import FileBroker, KafkaBroker
from tunelake.sources.export import read_listens, read_table, stream_table
from tunelake.sources.replay import LandingDirectory, instalments
from tunelake.storage.upserts import append_unseen

FIELDS = {"ts": "bigint", "user_id": "string", "lat": "double", "success": "boolean"}
MALFORMED = {"reason": "malformed"}
LISTENS_ONLY = {LISTENS: EVENT_FIELDS[LISTENS]}


def wrong_type_row(bad_fields, **values):
    return {**values, "reason": "wrong_type", "bad_fields": bad_fields}


PARSE_CASES = {
    b'{"ts": 1, "userId": "7", "lat": 2, "success": false}': {
        "ts": 1,
        "user_id": "7",
        "lat": 2.0,
        "success": False,
    },
    b' {"ts": -9223372036854775808, "lat": 1e-3}\n': {"ts": -(2**63), "lat": 0.001},
    b'{"userId": 7, "other": {"a": 1, "a": 2}}': {"user_id": "7"},
    b'{"userId": {"a": [1, true]}}': {"user_id": '{"a":[1,true]}'},
    '{"userId": "\\u00e9é\\""}'.encode(): {"user_id": 'éé"'},
    b'{"userid": "7", "TS": 1, "lat": null}': {},
    b'{"ts": "x", "ts": 2, "userId": "7", "userId": null}': {"ts": 2},
    b'{"ts": 2, "ts": "x"}': wrong_type_row("ts"),
    b'{"ts": 1.0, "userId": "7"}': wrong_type_row("ts", user_id="7"),
    b'{"ts": 1e3}': wrong_type_row("ts"),
    b'{"ts": 9223372036854775808}': wrong_type_row("ts"),
    b'{"ts": "1", "success": 1, "lat": "NaN"}': wrong_type_row("lat,success,ts"),
    b'{"lat": [1, 2], "success": "true", "ts": 3}': wrong_type_row("lat,success", ts=3),
    b'{"ts": {"a": 1, "a": 2}, "userId": "7"}': wrong_type_row("ts", user_id="7"),
    b'{"userId": "a\\\\", "lat": 1e999}': {"user_id": "a\\", "lat": float("inf")},
    b'{"userId": [" a\\" b", {"": ""}], "end": ""}': {"user_id": '[" a\\" b",{"":""}]'},
    b'{"userId": " \\" ", " ts": 1}': {"user_id": ' " '},
    b'{"debug": ' + b'{"a": [' * 3000 + b"]}" * 3000 + b', "ts": 4}': {"ts": 4},
    b'{"ts": ' + b"9" * 1200 + b', "userId": "7"}': wrong_type_row("ts", user_id="7"),
    b"{}": {},
    None: {},
    **dict.fromkeys(
        [
            b"",
            b" ",
            b"42",
            b"null",
            b'"x"',
            b"[{}]",
            b"timed out",
            b'{"userId": "\xff"}',
        ],
        MALFORMED,
    ),
    **dict.fromkeys(
        [b'{"ts": 1', b'{"ts": 1} x', b'{"ts": 1}{}', b'{"ts": 1},{}', b'{"ts": 1}]}'],
        MALFORMED,
    ),
    **dict.fromkeys(
        [
            b"{'ts': 1}",
            b'{"lat": NaN}',
            b'{"ts": 01}',
            b'{"ts": 1,}',
            b'{"userId": "\t"}',
        ],
        MALFORMED,
    ),
    **dict.fromkeys(
        [
            b'{"userId": "\\x", "ts": 1}',
            b'{"ts": [1,], "userId": "7"}',
            b'{"lat": tru}',
        ],
        MALFORMED,
    ),
}


def test_parsing_is_strict_and_preserves_payload_on_failure(spark):
    messages = [
        ("topic", 0, offset, None, payload)
        for offset, payload in enumerate(PARSE_CASES)
    ]
    parsed_df = parse_messages(
        make_df(spark, messages, **ENVELOPE_FIELDS, payload="binary"), FIELDS
    ).orderBy("kafka_offset")
    for (payload, expected), row in zip(
        PARSE_CASES.items(), parsed_df.collect(), strict=True
    ):
        actual = {
            name: row[name]
            for name in (*FIELDS, "reason", "bad_fields")
            if row[name] is not None
        }
        assert actual == expected, payload
        assert row.payload == (payload if "reason" in expected else None)


def test_ingestion_is_exactly_once_across_crashes_and_reruns(lake, awkward_dir):
    messages_df = read_table(lake.spark, awkward_dir, "topic_messages")
    landing_dir, (early_df, late_df) = LandingDirectory(messages_df), instalments(
        messages_df, "msg_timestamp", 2
    )

    def run_ingest():
        ingest(
            lake,
            FileBroker(landing_dir.pattern),
            follow_ups=[quarantine_failures, log_progress],
        )

    landing_dir.deliver(early_df)
    run_ingest()
    landing_dir.deliver(late_df)
    with crash_after_each_table() as crashes:
        retry_until_done(run_ingest)
    run_ingest()

    assert len(crashes) == 12
    assert_results_equal(
        read_topics(lake, RAW).drop("ingestion_timestamp"),
        run_sql(awkward_dir, load_expected_sql("raw_ingest")),
    )
    assert read_topics(lake, RAW).filter(isnull("ingestion_timestamp")).isEmpty()
    assert read_topics(lake, QUARANTINE).count() == len(
        run_sql(awkward_dir, load_expected_sql("raw_quarantine"))
    )
    assert (
        read_ingest_progress(lake).agg(F.sum("input_rows")).first()[0]
        == read_topics(lake, RAW).count()
    )


def test_progress_report_matches_broker_offsets(spark, awkward_dir):
    report_df = stream_progress_report(spark, awkward_dir)
    broker_offsets = run_sql(awkward_dir, load_expected_sql("broker_offsets"))
    assert_results_equal(
        report_df.drop("batches"), broker_offsets.drop(["lost_messages"])
    )
    assert report_df.agg(F.max("batches")).first()[0] == 3


def test_subscriptions_catch_up_and_stop_on_context_exit(lake, awkward_dir):
    with raw.subscribed(
        lake, raw.create_export_broker(awkward_dir), every="100 milliseconds"
    ):
        streams = [
            stream
            for stream in lake.spark.streams.active
            if stream.name.startswith(lake.name)
        ]
    assert [stream.isActive for stream in streams] == [False] * 4
    assert_results_equal(
        raw.lost_messages(lake),
        run_sql(awkward_dir, load_expected_sql("broker_offsets")),
    )


def write_segment(directory: Path, offset: int) -> Path:
    payload = json.dumps({"ts": offset, "deviceType": "tv"}).encode()
    envelope = {
        "topic": LISTENS,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_timestamp": instant(NEW_YEAR_MS),
    }
    pq.write_table(
        make_arrow_table([{**envelope, "msg_value": payload}], MESSAGE_FIELDS),
        directory / f"{offset}.parquet",
    )
    return directory / f"{offset}.parquet"


def test_ingestion_continues_when_retention_deletes_unread_messages(lake, tmp_path):
    segments = [write_segment(tmp_path, offset) for offset in range(3)]

    def expire_unread_segment(ingested):
        if ingested.batch.number == 0:
            segments[(ingested.rows.first().kafka_offset + 1) % 3].unlink()

    ingest(
        lake,
        FileBroker(str(tmp_path), files_per_batch=1, expires=True),
        LISTENS_ONLY,
        [expire_unread_segment],
    )
    assert lake.read(RAW[LISTENS]).count() == 2


def test_live_streams_skip_and_count_expired_messages(lake, tmp_path, monkeypatch):
    segments = [write_segment(tmp_path, offset) for offset in range(4)]
    for offset, segment in enumerate(segments):
        os.utime(segment, (time.time(), time.time() - 60 + offset))

    def expire_middle_segments(ingested):
        if ingested.topic == LISTENS:
            for segment in segments[1:3]:
                segment.unlink(missing_ok=True)

    monkeypatch.setattr(raw, "quarantine_failures", expire_middle_segments)
    streams = raw.start_live_ingest(
        lake, FileBroker(str(tmp_path), 1, expires=True), every="10 milliseconds"
    )
    try:
        for stream in streams:
            stream.processAllAvailable()
        assert all(stream.isActive for stream in streams)
    finally:
        for stream in streams:
            stream.stop()
    assert to_sorted_rows(
        raw.lost_messages(lake).select("input_rows", "lost_messages")
    ) == [(2, 2)]


def test_statuses_and_durations_are_recorded_when_source_file_is_deleted(
    lake, tmp_path
):
    segments = [write_segment(tmp_path, offset) for offset in range(2)]

    def delete_all_segments(ingested):
        if ingested.topic == LISTENS:
            for segment in segments:
                segment.unlink()

    with pytest.raises(StreamingQueryException):
        raw.ingest_with_status(
            lake,
            FileBroker(str(tmp_path), files_per_batch=1),
            [log_progress, delete_all_segments],
        )
    statuses = {row.stream_name: row for row in lake.read(INGEST_STATUS).collect()}
    assert len(statuses) == 4 and all(row.message for row in statuses.values())
    failed_status = statuses[f"Streaming_Kafka_to_Raw_{LISTENS}"]
    assert failed_status.state == "failed" and failed_status.error
    assert (
        failed_status.duration_ms > 0
        and lake.read(PROGRESS[LISTENS]).first().duration_ms > 0
    )


def test_appending_in_order_batch_does_not_read_existing_files(lake):
    table = lake.table(RAW[LISTENS])
    append_unseen(table, make_event_df(lake.spark, LISTENS, [{}, {}]), None)
    snapshot = table.snapshot()
    for file in table.read().inputFiles():
        Path(file.removeprefix("file:")).write_bytes(b"damage made up for the test")
    append_unseen(table, make_event_df(lake.spark, LISTENS, [{}], first_offset=2), None)
    assert to_sorted_rows(table.read_since(snapshot).select("kafka_offset")) == [(2,)]


def test_schema_evolution_does_not_rewrite_existing_files(lake, tmp_path):
    write_segment(tmp_path, 0)
    ingest(lake, FileBroker(str(tmp_path)), LISTENS_ONLY)
    original_df = lake.read(RAW[LISTENS])
    write_segment(tmp_path, 1)
    ingest(
        lake,
        FileBroker(str(tmp_path)),
        {LISTENS: {**EVENT_FIELDS[LISTENS], "device_type": "string"}},
    )
    assert "device_type" not in original_df.columns
    assert set(original_df.inputFiles()) < set(lake.read(RAW[LISTENS]).inputFiles())
    assert to_sorted_rows(lake.read(RAW[LISTENS]).select("ts", "device_type")) == [
        (0, None),
        (1, "tv"),
    ]


def test_append_unseen_skips_only_existing_partition_offsets(lake):
    def make_events_at(*partition_offsets):
        return make_event_df(
            lake.spark,
            LISTENS,
            [{"kafka_partition": p, "kafka_offset": o} for p, o in partition_offsets],
        )

    append_unseen(
        lake.table(RAW[LISTENS]), make_events_at((0, 1), (0, 3), (1, 9)), None
    )
    append_unseen(
        lake.table(RAW[LISTENS]), make_events_at((0, 2), (0, 3), (1, 9), (2, 1)), None
    )
    stored_offsets = to_sorted_rows(
        lake.read(RAW[LISTENS]).select("kafka_partition", "kafka_offset")
    )
    assert stored_offsets == [(0, 1), (0, 2), (0, 3), (1, 9), (2, 1)]


def test_kafka_subscription_starts_at_earliest_offset_and_tolerates_data_loss(spark):
    columns = {
        "value": "binary",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    mock_spark = Mock()
    reader = mock_spark.readStream.format.return_value
    reader.options.return_value.load.return_value = make_df(
        spark, [(b"{}", LISTENS, 2, 5, None)], **columns
    )

    messages_df = KafkaBroker(
        "broker.invalid:9092", options={"kafka.client.id": "test"}
    ).subscribe(mock_spark, LISTENS)

    mock_spark.readStream.format.assert_called_once_with("kafka")
    expected_options = {
        "subscribe": LISTENS,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "kafka.client.id": "test",
    }
    assert expected_options.items() <= reader.options.call_args.kwargs.items()
    assert messages_df.dtypes == [*ENVELOPE_FIELDS.items(), ("payload", "binary")]
    assert to_sorted_rows(messages_df) == [(LISTENS, 2, 5, None, b"{}")]


def test_bronze_load_preserves_raw_columns_and_is_idempotent(lake, awkward_dir):
    for _ in range(2):
        load_bronze(lake, {LISTENS: stream_table(lake.spark, awkward_dir, LISTENS)})
    source_df = read_listens(lake.spark, awkward_dir)
    bronze_df = lake.read(BRONZE[LISTENS])
    assert_results_equal(bronze_df.select(source_df.columns), source_df)
    assert (
        bronze_df.filter(isnotnull("ingestion_date"))
        .select("bronze_id")
        .distinct()
        .count()
        == source_df.count()
    )


def test_union_of_accepted_and_rejected_rows_equals_input(lake, awkward_dir):
    validate(lake, {LISTENS: stream_table(lake.spark, awkward_dir, LISTENS)})
    source_df = read_listens(lake.spark, awkward_dir)
    accepted_df, rejected_df = (
        lake.read(tables[LISTENS]).select(source_df.columns)
        for tables in (ACCEPTED, REJECTED)
    )
    assert not accepted_df.isEmpty()
    assert_results_equal(accepted_df.union(rejected_df), source_df)


@pytest.mark.parametrize("order", ["kafka_timestamp", "kafka_offset"])
def test_replay_batches_contain_all_rows_in_order(spark, awkward_dir, order):
    listens_df = read_listens(spark, awkward_dir).select(order)
    batches = [
        sorted(to_sorted_rows(batch_df))
        for batch_df in instalments(listens_df, order, 4)
    ]
    assert all(batches)
    assert sum(batches, []) == sorted(to_sorted_rows(listens_df))
