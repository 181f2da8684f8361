"""MERGE patterns used by jobs, each reading and writing only the affected part of a table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tunelake.operators.joins import can_broadcast, null_safe_anti_join
from tunelake.schemas import POSITION_COLUMNS
from tunelake.storage.scratch import materialize, temporary_copies
from tunelake.storage.table import BatchId, Table, in_partitions

MAX_BROADCAST_HASHES = 2_000_000


def read_user_days(table: Table, user_days: DataFrame) -> DataFrame:
    """Read the rows of a date-partitioned table for each (user, date) pair in ``user_days``, matched by hash.

    Most of a batch's users fall on one or two dates, while late events span many. High-volume dates use a shuffle
    join. Sparse dates are filtered during the scan by a broadcast of at most `MAX_BROADCAST_HASHES` hashes, so that
    a few late events do not cause weeks of data to be shuffled.
    """
    date_col = table.partition_by
    user_day_hash = xxhash64("user_id", date_col)
    hashes = user_days.select(date_col, user_day_hash.alias("_hash")).distinct()
    counts = dict(
        sorted(hashes.groupBy(date_col).count().collect(), key=itemgetter("count"))
    )
    sparse_dates = {
        date
        for date, total in zip(counts, accumulate(counts.values()))
        if total <= MAX_BROADCAST_HASHES
    }
    sparse_hashes = broadcast(
        hashes.filter(in_partitions(date_col, sparse_dates)).select("_hash")
    )
    join_condition = user_day_hash == col("_hash")
    dense_rows = table.read(counts.keys() - sparse_dates).join(
        hashes.select("_hash"), join_condition, "left_semi"
    )
    return dense_rows.union(
        table.read(sparse_dates).join(sparse_hashes, join_condition, "left_semi")
    )


def replace_rows(
    table: Table,
    stale_rows: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    batch: BatchId,
) -> None:
    """Atomically delete ``stale_rows`` and insert ``rows``. Partitions without deletes are only appended to."""
    partitions = table.partitions_of(stale_rows) if table.exists() else set()
    if partitions:
        rows = null_safe_anti_join(
            table.read(partitions), stale_rows, keys
        ).unionByName(rows)
    table.replace(partitions, rows, batch)


def upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Replace existing rows that match on ``keys`` and insert the rest. A key must never move between partitions."""
    table.merge(
        rows,
        lambda existing, updates: null_safe_anti_join(
            existing, updates, keys
        ).unionByName(updates),
    )


def append_unseen(
    table: Table,
    events: DataFrame,
    batch: BatchId | None,
    keys: Sequence[str] = POSITION_COLUMNS,
) -> None:
    """Append events from a single topic, skipping those whose keys are already in the table.

    The table stores the highest offset of each Kafka partition as a high-water mark. Normally all events are above
    these marks, so no data files are listed and nothing is shuffled. Otherwise only the overlapping offsets are read.
    """
    snapshot = table.snapshot()
    max_offsets = snapshot.marks
    if max_offsets is None:
        max_offsets = (
            {
                str(partition): end
                for partition, _, end in _collect_offset_ranges(table.read())
            }
            if snapshot.load
            else {}
        )
    offset_ranges = _collect_offset_ranges(events)
    overlap_filters = [
        f"(kafka_partition = {partition} AND kafka_offset >= {start} AND kafka_offset <= {end})"
        for partition, start, end in offset_ranges
        if start <= max_offsets.get(str(partition), start - 1)
    ]
    new_max_offsets = {
        str(partition): max(end, max_offsets.get(str(partition), end))
        for partition, _, end in offset_ranges
    }
    with temporary_copies():
        if overlap_filters:
            events = _filter_new_events(
                events, table.read().filter(" OR ".join(overlap_filters)).select(*keys)
            )
        table.append(events, batch, max_offsets | new_max_offsets)


def _filter_new_events(events: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return events not in ``existing_keys``. A large replay anti-joins only the keys, as few of its events are new."""
    keys = existing_keys.columns
    if all(can_broadcast(existing_keys)):
        return events.join(broadcast(existing_keys), keys, "left_anti")
    new_keys = materialize(
        events.select(keys)
        .join(existing_keys, keys, "left_anti")
        .select(struct(*keys).alias("_new"))
    )
    return events.join(new_keys, struct(*keys) == col("_new"), "left_semi").select(
        *keys, *events.drop(*keys).columns
    )


def _collect_offset_ranges(events: DataFrame) -> list[Row]:
    return (
        events.groupBy("kafka_partition")
        .agg(F.min("kafka_offset"), F.max("kafka_offset"))
        .collect()
    )
