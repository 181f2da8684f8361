"""Helpers for processing rows in size-bounded chunks in Python tasks and aggregating per-task counts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
_Made = TypeVar("_Made")

# Text is processed in chunks of about this many bytes so that the derived arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

COUNTS_SCHEMA = "page int, cells array<int>, counts array<bigint>"
PAGE_CELLS = 1 << 16

# Salt groups per shuffle partition for pre-aggregating count pages, so that no task receives a page from all others.
PAGE_GROUPS_PER_TASK = 1 / 256


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks of about ``size`` bytes of ``text``. Rows stay whole, even if they exceed ``size``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
        for start, end in pairwise([*boundaries.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_record_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a record batch with placeholder column names. Spark matches columns to the declared schema by position."""
    return pa.record_batch(
        list(columns), names=[str(idx) for idx in range(len(columns))]
    )


def make_bigint_batch(
    rows: Sequence[Sequence[int]], num_columns: int
) -> pa.RecordBatch:
    """Convert rows of ``num_columns`` integers to a record batch of bigint columns."""
    return make_record_batch(*np.array(rows, dtype=np.int64).reshape(-1, num_columns).T)


def with_computed_columns(
    rows: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], Sequence[Any]]
) -> DataFrame:
    """Add the columns that ``compute`` returns for each batch. Columns with the same name are replaced in place."""
    fields = [*rows.schema, *StructType.fromDDL(schema)]
    output_indices = list(
        {field.name.lower(): idx for idx, field in enumerate(fields)}.values()
    )
    has_text = dict(rows.dtypes).get("text") == "string"

    def add_columns(batches: Batches) -> Batches:
        for chunk in split_batches(batches) if has_text else batches:
            yield make_record_batch(*chunk.columns, *compute(chunk)).select(
                output_indices
            )

    return rows.mapInArrow(
        add_columns, StructType([fields[idx] for idx in output_indices])
    )


def broadcast_worker_resource(
    spark: SparkSession, make: Callable[[bytes], _Made], content: bytes
) -> Callable[[], _Made]:
    """Broadcast a small file and return a getter that lazily builds a resource from it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_resource() -> _Made:
        if "made" not in broadcast.value:
            broadcast.value["made"] = make(broadcast.value["content"])
        return broadcast.value["made"]

    return get_resource


def encode_count_pages(counts: np.ndarray, first_page: int = 0) -> Batches:
    """Encode the non-zero entries of a task's count array as `COUNTS_SCHEMA` rows."""
    for page, start in enumerate(range(0, len(counts), PAGE_CELLS), first_page):
        page_counts = counts[start : start + PAGE_CELLS]
        cells = np.flatnonzero(page_counts)
        if len(cells):
            columns = [
                pa.array([page], pa.int32()),
                pa.array([cells.astype(np.int32)]),
                pa.array([page_counts[cells]]),
            ]
            yield pa.record_batch(columns, names=["page", "cells", "counts"])


def sum_count_pages(pages: DataFrame, size: int) -> np.ndarray:
    """Sum the `encode_count_pages` output of all tasks on the cluster and collect it as an array of length ``size``."""

    def sum_page(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(PAGE_CELLS, dtype=np.int64)
        for batch in batches:
            np.add.at(
                sums,
                batch["cells"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
        yield from encode_count_pages(sums, key[0].as_py())

    num_groups = int(
        int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * PAGE_GROUPS_PER_TASK
    )
    if num_groups > 1:
        pages = pages.withColumn("group", pmod(xxhash64("counts"), lit(num_groups)))
        pages = pages.groupBy("page", "group").applyInArrow(sum_page, COUNTS_SCHEMA)
    totals = np.zeros(size, dtype=np.int64)
    for page, cells, counts in zip(
        *pages.groupBy("page").applyInArrow(sum_page, COUNTS_SCHEMA).toArrow().columns
    ):
        totals[page.as_py() * PAGE_CELLS + cells.values.to_numpy()] = (
            counts.values.to_numpy()
        )
    return totals
