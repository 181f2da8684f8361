"""An incremental suffix array over a corpus, stored in levels using the logarithmic method (Bentley and Saxe, 1980).

Each document batch gets its own suffix array, which is merge-joined with every existing level to find suffixes with
a common prefix. It then becomes a level, and levels with equal batch counts are merged, like the carry in a binary
counter. After n batches, both the number of levels and the number of writes per suffix are at most log2(n) + 1.

The arrays are sparse. Each window of ``length`` bytes selects one suffix by content (its minimizer), so equal windows
select suffixes with the same prefix while only about one suffix in 85 is stored. An entry holds the suffix's first
`PREFIX_LENGTH` bytes and its *run*: the consecutive windows that selected it. Suffixes with equal prefixes are *tied*.
All long matches fall within the runs of tied suffixes, which `repeats` goes on to sort by the full match length.

Each level is a Parquet table bucketed and sorted by prefix, so Spark can join and merge levels without a shuffle.
Entries are deduplicated by prefix, so a passage that occurs in every document does not cause bucket skew.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
)

from tunelake.llm.corpus import workspace
from tunelake.llm.tasks import Batches, make_record_batch, split_batches
from tunelake.llm.words import sliding_uint64_view, concat_texts, minimizer_runs
from tunelake.operators.joins import lookup_join
from tunelake.operators.partitions import get_shuffle_partitions, ensure_parallelism
from tunelake.session import overridden
from tunelake.storage.paths import OwnedFolder, SharedPath
from tunelake.storage.scratch import materialize

PREFIX_LENGTH = 32

# A run covers ``windows`` windows from byte ``start`` of document ``key``; ``lead`` is its suffix's offset in the run.
RUN_COLUMNS = ("key", "start", "windows", "lead", "digest")
ENTRY_SCHEMA = (
    "prefix binary, key bigint, start int, windows int, lead int, digest bigint"
)
_LEVEL_SCHEMA = f"{ENTRY_SCHEMA}, is_tied boolean, is_first boolean"

# Ties are detected map-side within text chunks of this size, before the shuffle.
_PRESORTED_BYTES = 1 << 23

_MERGE_JOIN_SETTINGS = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


class IndexLevel(NamedTuple):
    name: str
    batches: int


class SuffixIndex:
    """A suffix index in a shared folder, created if the folder is empty and resumed otherwise. Single writer only.

    A batch is committed when the state file listing the levels is written, so a failed `add` is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str, length: int = 200) -> None:
        if length < PREFIX_LENGTH:
            raise ValueError(f"matches must be at least {PREFIX_LENGTH} bytes long")
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._written: dict[str, OwnedFolder] = {}
        state_files = self._folder.children("state-")
        state = (
            json.loads((self._folder / state_files[-1]).read_text())
            if state_files
            else {}
        )
        if state.get("length", length) != length:
            raise ValueError(
                f"the index in {folder} is for matches of {state['length']} bytes"
            )
        self.length = length
        self.levels = [IndexLevel(*level) for level in state.get("levels", [])]
        self._ties: list[str] = state.get("ties", [])
        self._buckets: int | None = state.get("buckets")

    def add(self, texts: DataFrame) -> None:
        """Index a batch of ``key`` and ``text`` rows, as in `Corpus.texts`. Keys must not appear in earlier batches."""
        self._buckets = self._buckets or get_shuffle_partitions(texts)
        with workspace(self._spark), overridden(self._spark, _MERGE_JOIN_SETTINGS):
            entries = materialize(_sample_suffixes(texts, self.length))
            new_level = self._write(self._sorted(entries.filter("is_first")), batches=1)
            ties = f"ties_{uuid.uuid4().hex}"
            with self._tables(new_level, *self.levels) as (new_table, *existing_tables):
                tied_entries = (
                    entries.filter(~col("is_first"))
                    .union(new_table.filter("is_tied"))
                    .select("prefix", *RUN_COLUMNS)
                )
                for existing_table in existing_tables:
                    tied_entries = tied_entries.union(
                        _merge_scan(new_table, existing_table)
                    )
                tied_entries.write.parquet(str(self._folder / ties))

            levels = [*self.levels, new_level]
            while len(levels) > 1 and levels[-2].batches == levels[-1].batches:
                with self._tables(*levels[-2:]) as tables_to_merge:
                    levels[-2:] = [
                        self._write(_merged(*tables_to_merge), 2 * levels[-1].batches)
                    ]
        self._commit(levels, [*self._ties, ties])

    @property
    def batches(self) -> int:
        """The number of batches added so far."""
        return len(self._ties)

    def tied_suffixes(self, since: int = 0) -> DataFrame:
        """Return all entries that share their first `PREFIX_LENGTH` bytes with another entry. May contain duplicates.

        Ties confined to the first ``since`` batches are excluded.
        """
        new_ties = self._read_ties(self._ties[since:])
        if not since:
            return new_ties
        affected_prefixes = new_ties.select("prefix").distinct()
        return new_ties.unionByName(
            lookup_join(
                self._read_ties(self._ties[:since]),
                affected_prefixes,
                ["prefix"],
                "left_semi",
            )
        )

    def _read_ties(self, names: list[str]) -> DataFrame:
        paths = [str(self._folder / name) for name in names]
        reader = self._spark.read.schema(ENTRY_SCHEMA)
        return (
            reader.parquet(*paths)
            if paths
            else self._spark.createDataFrame([], ENTRY_SCHEMA)
        )

    def _sorted(self, entries: DataFrame) -> DataFrame:
        prefix_window = Window.partitionBy("prefix").orderBy("key", "start")
        is_first = isnull(lag("key").over(prefix_window))
        is_last = isnull(lead("key").over(prefix_window))
        return entries.repartition(self._buckets, "prefix").withColumns(
            {"is_tied": col("is_tied") | ~(is_first & is_last), "is_first": is_first}
        )

    def _write(self, entries: DataFrame, batches: int) -> IndexLevel:
        name = f"suffix_level_{uuid.uuid4().hex}"
        self._written[name] = OwnedFolder(self._spark, str(self._folder / name))
        writer = (
            entries.write.format("parquet")
            .bucketBy(self._buckets, "prefix")
            .sortBy("prefix")
        )
        writer.option("parquet.enable.dictionary", False).saveAsTable(
            name, path=str(self._written[name])
        )
        self._spark.sql(f"DROP TABLE {name}")
        return IndexLevel(name, batches)

    @contextmanager
    def _tables(self, *levels: IndexLevel) -> Iterator[list[DataFrame]]:
        """Temporarily register levels as external tables, since Spark only reads their sort order from the catalog."""
        try:
            for level in levels:
                location = (
                    str(self._folder / level.name)
                    .replace("\\", "\\\\")
                    .replace("'", "\\'")
                )
                self._spark.sql(
                    f"CREATE TABLE {level.name} ({_LEVEL_SCHEMA}) USING parquet CLUSTERED BY (prefix) "
                    f"SORTED BY (prefix) INTO {self._buckets} BUCKETS LOCATION '{location}'"
                )
            yield [self._spark.table(level.name) for level in levels]
        finally:
            for level in levels:
                self._spark.sql(f"DROP TABLE IF EXISTS {level.name}")

    def _commit(self, levels: list[IndexLevel], ties: list[str]) -> None:
        """Commit the new state, then delete superseded levels written by this instance. Older levels stay on disk."""
        temp_path = self._folder / f"draft-{uuid.uuid4().hex}"
        temp_path.write_text(
            json.dumps(
                {
                    "length": self.length,
                    "buckets": self._buckets,
                    "levels": levels,
                    "ties": ties,
                }
            )
        )
        temp_path.rename(self._folder / f"state-{len(ties):09}.json")
        self.levels, self._ties = levels, ties
        for name in set(self._written) - {level.name for level in levels}:
            self._written.pop(name).remove()


def _merge_join_levels(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two levels on ``prefix``, returning their entries as ``left`` and ``right`` structs."""
    left, right = (
        level.filter("is_first").select("prefix", struct(*RUN_COLUMNS).alias(side))
        for level, side in ((left, "left"), (right, "right"))
    )
    return left.hint("merge").join(right, "prefix", how)


def _merge_scan(new: DataFrame, old: DataFrame) -> DataFrame:
    return _merge_join_levels(new, old, "inner").select(
        "prefix", inline(array("left", "right"))
    )


def _merged(old: DataFrame, new: DataFrame) -> DataFrame:
    entries = _merge_join_levels(old, new, "full").select(
        "prefix", coalesce("left", "right").alias("entry")
    )
    return entries.select(
        "prefix", "entry.*", lit(False).alias("is_tied"), lit(True).alias("is_first")
    )


def _sample_suffixes(texts: DataFrame, length: int) -> DataFrame:
    def sample_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches, _PRESORTED_BYTES):
            data, offsets = concat_texts(chunk["text"])
            runs = minimizer_runs(
                sliding_uint64_view(data), offsets, length, length - PREFIX_LENGTH + 1
            )
            if not len(runs.row):
                continue
            prefix_bytes = sliding_window_view(
                np.frombuffer(data, dtype=np.uint8), PREFIX_LENGTH
            )[runs.anchor]
            prefixes = pa.Array.from_buffers(
                pa.binary(PREFIX_LENGTH),
                len(prefix_bytes),
                [None, pa.py_buffer(prefix_bytes)],
            )
            run_ranges = zip(
                runs.first.tolist(), (runs.first + runs.windows + length - 1).tolist()
            )
            digests = np.array(
                [
                    xxhash.xxh3_64_intdigest(data[start:end])
                    for start, end in run_ranges
                ],
                np.uint64,
            )
            # Dictionary encoding assigns prefix IDs in order of first appearance.
            prefix_ids = prefixes.dictionary_encode().indices.to_numpy()
            position_columns = (
                runs.first - offsets[runs.row],
                runs.windows,
                runs.anchor - runs.first,
            )
            yield make_record_batch(
                prefixes.cast(pa.binary()),
                chunk["key"].take(runs.row),
                *(column.astype(np.int32) for column in position_columns),
                digests.view(np.int64),
                np.bincount(prefix_ids)[prefix_ids] > 1,
                np.diff(np.maximum.accumulate(prefix_ids), prepend=-1) > 0,
            )

    return ensure_parallelism(texts.select("key", "text")).mapInArrow(
        sample_partition, _LEVEL_SCHEMA
    )
