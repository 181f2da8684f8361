"""NumPy kernels that run inside Spark tasks on tiles or batches of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

Numbers = TypeVar("Numbers", np.ndarray, Column)

# Approximate number of array entries to process per chunk, sized to fit in the CPU cache.
CHUNK_ENTRIES = 1 << 17

# For rows that update more than this fraction of a tile, a dense matrix product is faster than sparse updates.
DENSITY_THRESHOLD = 0.004


def accumulate_cooccurrences(
    counts: np.ndarray, left: pa.ListArray, right: pa.ListArray
) -> None:
    """Add ``left.T @ right`` to ``counts``. Both are binary matrices given as non-empty column index lists per row."""
    is_dense = (
        left.value_lengths().to_numpy() * right.value_lengths().to_numpy()
        > DENSITY_THRESHOLD * counts.size
    )
    if is_dense.any():
        left_matrix, right_matrix = (
            _indicator_matrix(side.filter(is_dense), len(counts))
            for side in (left, right)
        )
        counts += (left_matrix.T @ right_matrix).astype(counts.dtype)
    if not is_dense.all():
        _count_sparse(counts, left.filter(~is_dense), right.filter(~is_dense))


def _indicator_matrix(index_lists: pa.ListArray, num_columns: int) -> np.ndarray:
    matrix = np.zeros((len(index_lists), num_columns), dtype=np.float32)
    matrix[index_lists.value_parent_indices(), index_lists.flatten()] = 1
    return matrix


def _count_sparse(counts: np.ndarray, left: pa.ListArray, right: pa.ListArray) -> None:
    left_values, right_values = (
        side.flatten().to_numpy().astype(np.int64) for side in (left, right)
    )
    right_lengths = right.value_lengths().to_numpy()
    row_indices = left.value_parent_indices().to_numpy()
    starts = (np.cumsum(right_lengths) - right_lengths)[row_indices]
    lengths = right_lengths[row_indices]
    chunk_size = max(CHUNK_ENTRIES // right_lengths.max(), 1)
    increment = counts.dtype.type(1)
    for offset in range(0, len(row_indices), chunk_size):
        chunk = slice(offset, offset + chunk_size)
        ends = np.cumsum(lengths[chunk])
        paired_values = right_values[
            np.arange(ends[-1])
            + np.repeat(starts[chunk] - ends + lengths[chunk], lengths[chunk])
        ]
        np.add.at(
            counts.reshape(-1),
            np.repeat(left_values[chunk] * counts.shape[1], lengths[chunk])
            + paired_values,
            increment,
        )


def poisson_z_score(counts: Numbers, stddev: Numbers) -> Numbers:
    """Return the Poisson z-score of ``counts``, scaled by 1000. The expected count is ``stddev`` squared."""
    return 1000 * (counts / stddev - stddev)


def top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's ``k`` highest-scoring entries, breaking ties by lowest column."""
    order = np.lexsort((columns, -scores, rows))
    rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
    return order[rank < k]


def as_blob(rows: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, so Spark can shuffle and store it without per-row overhead."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def of_blob(blob: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        blob.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def split_by_group(
    rows: pa.Table, group_ids: np.ndarray
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each group ID with its rows, preserving row order. Group IDs must be non-negative."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
    )
    rows = rows.take(order)
    group_ids = group_ids[order]
    for start, end in pairwise(
        np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1))
    ):
        yield int(group_ids[start]), rows[start:end]


def is_row_argmax(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return a boolean mask marking each row's maximum entry, breaking ties by lowest column."""
    row_max = np.full(rows.max() + 1, values.min())
    row_argmax = np.full(rows.max() + 1, columns.max())
    np.maximum.at(row_max, rows, values)
    max_indices = np.flatnonzero(values == row_max[rows])
    np.minimum.at(row_argmax, rows[max_indices], columns[max_indices])
    return columns == row_argmax[rows]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D array."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def nearest_indices(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` nearest points for each query, nearest first."""
    # Center the data to preserve precision when all points are close together.
    queries = queries - points[0]
    points_t = np.ascontiguousarray((points - points[0]).T)
    half_sq_norms = (points_t * points_t).sum(axis=0) / 2
    indices = np.empty((len(queries), min(k, len(points))), dtype=np.int32)
    chunk_size = max(CHUNK_ENTRIES // len(points), 1)
    for offset in range(0, len(queries), chunk_size):
        distance_scores = (
            half_sq_norms - queries[offset : offset + chunk_size] @ points_t
        )
        rows = np.arange(len(distance_scores))
        for rank in range(indices.shape[1]):
            nearest = indices[offset : offset + chunk_size, rank] = (
                distance_scores.argmin(axis=1)
            )
            distance_scores[rows, nearest] = np.inf
    return indices


def min_hashes(sets: pa.ListArray, num_hashes: int) -> np.ndarray:
    """Compute a MinHash signature of length ``num_hashes`` for each non-empty list of well-mixed 64-bit values."""
    multipliers = np.random.default_rng(0).integers(
        1 << 32, size=num_hashes, dtype=np.uint32
    ) | np.uint32(1)
    signatures = np.full(
        (len(sets), num_hashes), np.iinfo(np.int32).max, dtype=np.int32
    )
    chunk_size = max(CHUNK_ENTRIES // num_hashes, 1)
    for signature, elements in zip(signatures, sets):
        values = elements.values.to_numpy().astype(np.uint32)
        for offset in range(0, len(values), chunk_size):
            permuted = (values[offset : offset + chunk_size, None] * multipliers).view(
                np.int32
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures


def band_buckets(partial_signatures: pa.ListArray, num_bands: int) -> np.ndarray:
    """Merge each set's partial `min_hashes` signatures and return one 64-bit LSH bucket per set and band."""
    num_partials = partial_signatures.value_lengths().to_numpy()
    signatures = np.minimum.reduceat(
        to_matrix(partial_signatures.flatten()), np.cumsum(num_partials) - num_partials
    )
    weights = np.random.default_rng(1).integers(1 << 63, size=signatures.shape[1]) | 1
    return (signatures * weights).reshape(len(signatures), num_bands, -1).sum(axis=2)


def matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a 2D array to an Arrow column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
