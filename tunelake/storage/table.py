"""Parquet tables with atomic commits and idempotent batch writes.

Plain Parquet has no MERGE, and overwriting a folder in place loses rows if the job fails midway. Each change is
therefore written to a hidden staging folder and committed by renaming it to the table's next ``load=N`` folder.
A snapshot file inside it lists the table's active folders and committed micro-batches. Each table supports one
writer at a time and, like Spark's streaming checkpoints, requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from tunelake.schemas import to_ddl
from tunelake.storage.paths import SharedPath

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Approximate micro-batch size when a stream processes a backlog of files.
BATCH_BYTES = 64 << 30

# IDs and keys are hexadecimal digests, which Snappy cannot compress at all.
COMPRESSION = "zstd"

_SNAPSHOT_FILE = "_snapshot.json"
_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


@dataclass(frozen=True)
class TableSpec:
    """A table's name and layout. The partition column holds dates or integers.

    ``sort_by`` orders the rows within each file. An ``append_only`` table is unpartitioned and can be streamed.
    """

    layer: str
    name: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    append_only: bool = False


class BatchId(NamedTuple):
    """Idempotency key. A write is skipped if its writer has already committed this or a later batch number."""

    writer: str
    number: int


@dataclass(frozen=True)
class Snapshot:
    """Table metadata as of one load. ``marks`` holds any high-water marks recorded by that load's writer."""

    load: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] | None = None

    def as_note(self) -> str:
        """Serialize to JSON, encoding each partition's folders as load ranges so that appends do not grow the file."""
        ranges: dict[str, list[list[int]]] = defaultdict(list)
        for folder in self.folders:
            load, _, partition = folder.removeprefix("load=").partition("/")
            if ranges[partition] and ranges[partition][-1][1] == int(load):
                ranges[partition][-1][1] += 1
            else:
                ranges[partition].append([int(load), int(load) + 1])
        return json.dumps(vars(self) | {"folders": ranges})

    @classmethod
    def of_note(cls, snapshot_json: str) -> Snapshot:
        """Deserialize the output of `as_note`, or the legacy format that lists folders individually."""
        state = json.loads(snapshot_json)
        if isinstance(ranges := state["folders"], dict):
            pairs = sorted(
                (load, partition)
                for partition in ranges
                for span in ranges[partition]
                for load in range(*span)
            )
            state["folders"] = [
                f"load={load}/{partition}".rstrip("/") for load, partition in pairs
            ]
        return cls(**state)


def in_partitions(name: str, partitions: Collection[Any]) -> Column:
    """Return a null-safe predicate that checks whether a column's value is in ``partitions``."""
    return when(isnull(name), None in partitions).otherwise(
        col(name).isin(*set(partitions) - {None})
    )


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with these columns that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(dtype).alias(name) for name, dtype in columns.items()))
        .limit(0)
    )


def small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few Python tuples, so that it is written as one file."""
    return spark.createDataFrame(rows, schema).repartition(1)


class Table:
    """A Parquet table in which every write is committed atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        append_only: bool = False,
    ) -> None:
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.append_only = append_only

    def snapshot(self) -> Snapshot:
        loads = [
            int(name.removeprefix("load=")) for name in self.path.children("load=")
        ]
        if not loads:
            return Snapshot()
        return Snapshot.of_note(
            (self.path / f"load={max(loads)}/{_SNAPSHOT_FILE}").read_text()
        )

    def exists(self) -> bool:
        return bool(self.path.children("load="))

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether this batch is already committed, in which case writing it again is a no-op."""
        return batch_id.number <= self.snapshot().batches.get(batch_id.writer, -1)

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. Partitions are pruned before files are listed."""
        current = self._existing_snapshot()
        folders = (
            current.folders
            if partitions is None
            else list(filter(_make_partition_filter(partitions), current.folders))
        )
        return self._load("parquet", current.columns, folders)

    def read_since(self, previous: Snapshot) -> DataFrame:
        """Read the current rows that were written after the ``previous`` snapshot."""
        current = self._existing_snapshot()
        return self._load(
            "parquet",
            current.columns,
            sorted(set(current.folders) - set(previous.folders)),
        )

    def writes_per_partition(self) -> Counter[str]:
        """Count the writes that make up each partition, keyed by the partition value in the folder name."""
        return Counter(folder.rpartition("=")[2] for folder in self.snapshot().folders)

    def files(self) -> DataFrame:
        """List the ``path``, ``length`` and partition value, if any, of each data file without opening it."""
        current = self._existing_snapshot()
        partition = (
            {self.partition_by: current.columns[self.partition_by]}
            if self.partition_by
            else {}
        )
        return self._load(
            "binaryFile", _FILE_COLUMNS | partition, current.folders
        ).select("path", "length", *partition)

    def read_stream(self) -> DataFrame:
        """Read an unpartitioned, append-only table as a stream."""
        reader = self.spark.readStream.schema(to_ddl(self._existing_snapshot().columns))
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(
            f"{self.path}/load=*"
        )

    def partitions_of(self, rows: DataFrame) -> set[Any]:
        """Collect the distinct partition values in ``rows``: at most one per date or bucket."""
        return {row[0] for row in rows.select(self.partition_by).distinct().collect()}

    def append(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        marks: dict[str, int] | None = None,
    ) -> None:
        """Append rows. New columns are added to the schema and are null in existing rows."""
        self._write(
            self._balanced(rows), batch_id, replaced=lambda folder: False, marks=marks
        )

    def overwrite(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the whole table. The new rows may be derived from the table itself."""
        self._write(self._balanced(rows), batch_id, replaced=lambda folder: True)

    def replace(
        self,
        partitions: Collection[Any],
        rows: DataFrame,
        batch_id: BatchId | None = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically truncate the given partitions and append rows. Files in other partitions are not rewritten."""
        self._write(
            self._balanced(rows) if rebalance else rows,
            batch_id,
            replaced=_make_partition_filter(partitions),
        )

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``merge_fn(existing rows in those partitions, rows)``."""
        partitions = self.partitions_of(rows) if self.exists() else set()
        existing = self.read(partitions) if partitions else rows.limit(0)
        self.replace(partitions, merge_fn(existing, rows), batch_id)

    def reset(self, state: Snapshot) -> None:
        """Restore the folders and batches of the given snapshot with a new, metadata-only commit."""
        staging = self.path / f"_{uuid.uuid4().hex}"
        staging.make_folder()
        self._commit(staging, replace(state, load=self.snapshot().load + 1))

    def unused_folders(self) -> list[str]:
        """List folders the current snapshot no longer references. They are not deleted, as readers may be using them."""
        current = self.snapshot()
        folders = [f"load={number}" for number in range(1, current.load)]
        if self.partition_by:
            prefix = f"{self.partition_by}="
            folders = [
                f"{load}/{name}"
                for load in folders
                for name in (self.path / load).children(prefix)
            ]
        unreferenced = (
            self.path / folder for folder in sorted(set(folders) - set(current.folders))
        )
        return [str(folder) for folder in unreferenced if folder.exists()]

    def _existing_snapshot(self) -> Snapshot:
        current = self.snapshot()
        if not current.load:
            raise FileNotFoundError(f"no table at {self.path}")
        return current

    def _load(
        self, file_format: str, columns: Mapping[str, str], folders: list[str]
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, columns)
        reader = (
            self.spark.read.format(file_format)
            .schema(to_ddl(columns))
            .option("basePath", str(self.path))
        )
        return reader.load([f"{self.path}/{folder}" for folder in folders]).select(
            *columns
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that a small partition is written as one file and a large one is split across tasks."""
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    def _write(
        self,
        rows: DataFrame,
        batch_id: BatchId | None,
        replaced: Callable[[str], bool],
        marks: dict[str, int] | None = None,
    ) -> None:
        current = self.snapshot()
        if batch_id and batch_id.number <= current.batches.get(batch_id.writer, -1):
            return
        retained_folders = [
            folder for folder in current.folders if not replaced(folder)
        ]
        columns = _merge_schemas(
            current.columns if retained_folders else {}, dict(rows.dtypes)
        )
        staging = self.path / f"_{uuid.uuid4().hex}"
        load = f"load={current.load + 1}"
        if self.sort_by:
            rows = rows.sortWithinPartitions(
                *filter(None, [self.partition_by, *self.sort_by])
            )
        if self.partition_by:
            rows.write.partitionBy(self.partition_by).parquet(
                str(staging), compression=COMPRESSION
            )
            new_folders = [
                f"{load}/{name}" for name in staging.children(f"{self.partition_by}=")
            ]
        else:
            rows.write.parquet(str(staging), compression=COMPRESSION)
            new_folders = [load]
        batches = (
            {**current.batches, batch_id.writer: batch_id.number}
            if batch_id
            else current.batches
        )
        self._commit(
            staging,
            Snapshot(
                current.load + 1,
                columns,
                retained_folders + new_folders,
                batches,
                marks,
            ),
        )

    def _commit(self, staging: SharedPath, state: Snapshot) -> None:
        (staging / _SNAPSHOT_FILE).write_text(state.as_note())
        staging.rename(self.path / f"load={state.load}")


def _make_partition_filter(partitions: Collection[Any]) -> Callable[[str], bool]:
    values = {NULL_PARTITION if value is None else str(value) for value in partitions}
    return lambda folder: folder.rpartition("=")[2] in values


def _merge_schemas(
    existing: dict[str, str], incoming: dict[str, str]
) -> dict[str, str]:
    type_conflicts = sorted(
        name for name, dtype in incoming.items() if existing.get(name, dtype) != dtype
    )
    if type_conflicts:
        raise ValueError(
            f"columns cannot change their type: {', '.join(type_conflicts)}"
        )
    return {**existing, **incoming}
