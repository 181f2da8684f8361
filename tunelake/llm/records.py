"""Pack small records into compressed blobs for shuffling, where Spark's per-row overhead would otherwise dominate."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

PACKS_SCHEMA = "bucket bigint, count bigint, records binary"


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices for uint32 values. Sorting packed value/index keys is much faster than ``argsort``."""
    sort_keys = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    sort_keys.sort()
    return sort_keys.astype(np.uint32)


def pack_records(
    records: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Bucket records by the high 32 bits of their 64-bit hashes; return one `PACKS_SCHEMA` row per non-empty bucket."""
    bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
    order = stable_argsort(bucket_ids)
    codec = pa.Codec("zstd")
    bucket_ids = bucket_ids[order]
    rows = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    boundaries = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=num_buckets))
    packs = [
        codec.compress(rows[start:end].T.copy(), asbytes=True)
        for start, end in pairwise(boundaries)
    ]
    columns = [
        bucket_ids[boundaries[:-1]],
        np.diff(boundaries),
        pa.array(packs, pa.binary()),
    ]
    return pa.record_batch(columns, names=["bucket", "count", "records"])


def unpack_records(packs: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress packed records into a single structured array."""
    counts = packs["count"].to_pylist()
    record_size = dtype.itemsize
    offset = 0
    rows = np.empty((sum(counts), record_size), dtype=np.uint8)
    codec = pa.Codec("zstd")
    for count, pack in zip(counts, packs["records"]):
        byte_planes = np.frombuffer(
            codec.decompress(pack.as_buffer(), count * record_size), dtype=np.uint8
        )
        rows[offset : offset + count] = byte_planes.reshape(record_size, count).T
        offset += count
    return rows.reshape(-1).view(dtype)


def build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype=dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


class DuplicateGroups:
    """Groups of two or more ``records`` with the same ``value``. The input must be sorted by ``value``."""

    def __init__(self, records: np.ndarray) -> None:
        is_boundary = np.ones(len(records) + 1, dtype=bool)
        is_boundary[1:-1] = records["value"][1:] != records["value"][:-1]
        duplicate_indices = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        self.records = records.take(duplicate_indices)
        self._firsts = np.flatnonzero(is_boundary[duplicate_indices])

    def total(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per group with ``operation`` and repeat the result for each record in the group."""
        return np.repeat(
            operation.reduceat(values, self._firsts),
            np.diff(self._firsts, append=len(values)),
        )
