"""Compare each window that has uncovered words (a query) with earlier windows sharing its seed pair (its sources).

Identical source windows are deduplicated to their first occurrence, and skewed seed pairs are split into tiles. Each
query scans its sources in blocks of increasing size, earliest first, and stops once all its words are covered. A lower
bound on the edit distance prunes most of a block at once. The remaining candidates are aligned as long as they could
cover another word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tunelake.llm.chaining import EDIT_COST, MAX_DROP, Alignment, find_covering_passages
from tunelake.llm.corpus import stored
from tunelake.llm.tasks import (
    Batches,
    to_utf8_bytes,
    make_record_batch,
    make_bigint_batch,
    split_batches,
)
from tunelake.llm.words import (
    concat_texts,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tunelake.operators.partitions import get_shuffle_partitions
from tunelake.storage.scratch import materialize

PASSAGES_SCHEMA = "key bigint, source bigint, start bigint, end bigint, source_start bigint, source_end bigint, edits bigint"

# A tile holds up to about this many query windows, and as many source windows.
TILE_WINDOWS = 8192
WINDOWS_PER_STEP = 2048
PAIRS_PER_CHUNK = 8192
BLOCK_SOURCES = 64

# Index width of the hash table that records a window's words, bigrams and seeds. Slot 0 is never set.
_SLOT_BITS = 13
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_TILE_KEYS = ("pair", "row", "column")


@stored
def passages_in(
    windows: DataFrame,
    texts: DataFrame,
    spans: DataFrame,
    seed_words: int,
    min_matched: int,
) -> DataFrame:
    """Find passages covering every word outside ``spans`` that any passage in these `shared_windows` can cover."""

    def compare_partition(batches: Batches) -> Batches:
        for tiles in _rebatch_by_tile(batches):
            yield make_bigint_batch(
                list(_compare_windows(tiles, seed_words, min_matched)), 7
            )

    return assign_tiles(_with_word_hashes(windows, texts, spans)).mapInArrow(
        compare_partition, PASSAGES_SCHEMA
    )


def assign_tiles(windows: DataFrame) -> DataFrame:
    """Partition and sort windows so each query shares exactly one tile with each distinct source of its seed pair.

    The two sides are bucketed separately, so a window is only replicated if the other side exceeds one tile.
    """

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("key", "start"), ceil(col(count_col) / TILE_WINDOWS))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(count_col) / TILE_WINDOWS) - 1))

    sort_cols = ("key", "answers", "start", "words")
    queries = windows.filter("asks").withColumn("answers", lit(False))
    sources = (
        windows.filter("answers")
        .groupBy("pair", "n_asking", "n_answering", "answers", "words")
        .agg(F.min(struct("key", "start")).alias("first"))
        .select("*", "first.*", lit(None).cast("binary").alias("is_open"))
    )
    return (
        queries.select(
            "pair",
            hash_bucket("n_asking").alias("row"),
            explode_buckets("n_answering").alias("column"),
            *sort_cols,
            "is_open",
        )
        .union(
            sources.select(
                "pair",
                explode_buckets("n_asking"),
                hash_bucket("n_answering"),
                *sort_cols,
                "is_open",
            )
        )
        .repartition(get_shuffle_partitions(windows), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, *sort_cols)
    )


@stored
def _with_word_hashes(
    windows: DataFrame, texts: DataFrame, spans: DataFrame
) -> DataFrame:
    """Add each window's ``words`` as 32-bit hashes and an ``is_open`` mask with one byte per word, 1 if uncovered."""

    def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
        byte_offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(lengths),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
        )

    def hash_windows(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            hashes = words.hashes().astype(np.uint32)
            is_uncovered = np.ones(len(words.starts), dtype=np.uint8)
            for offset, covered_spans in zip(words.offsets, batch["spans"].to_pylist()):
                for span in covered_spans or ():
                    is_uncovered[offset + span["start"] : offset + span["end"]] = 0
            flat_windows = batch["windows"].flatten()
            rows = np.repeat(
                np.arange(len(batch)), batch["windows"].value_lengths().to_numpy()
            )
            for low in range(0, len(rows), WINDOWS_PER_STEP):
                chunk_rows, chunk = (
                    rows[low : low + WINDOWS_PER_STEP],
                    flat_windows[low : low + WINDOWS_PER_STEP],
                )
                start, length = (
                    chunk.field(name).to_numpy() for name in ("start", "length")
                )
                word_idx = np.repeat(
                    words.offsets[chunk_rows] + start, length
                ) + concat_ranges(length)
                word_arrays = to_binary_array(
                    hashes[word_idx], length
                ), to_binary_array(is_uncovered[word_idx], length)
                yield make_record_batch(
                    batch["key"].take(chunk_rows), *chunk.flatten(), *word_arrays
                )

    window_struct = struct(
        "pair", "n_asking", "n_answering", "start", "length", "asks", "answers"
    )
    window_schema = "pair bigint, n_asking bigint, n_answering bigint, start int, length smallint, asks boolean, answers boolean"
    windows_by_doc = (
        windows.groupBy("key")
        .agg(collect_list(window_struct).alias("windows"))
        .join(spans, "key", "left")
    )
    documents = texts.select("key", "text").join(
        windows_by_doc.hint("shuffle_hash"), "key"
    )
    return documents.mapInArrow(
        hash_windows, f"key bigint, {window_schema}, words binary, is_open binary"
    )


def _tile_starts(windows: pa.Table) -> np.ndarray:
    key_changes = [np.diff(windows[name].to_numpy()) != 0 for name in _TILE_KEYS]
    return np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch sorted windows on tile boundaries, with about `WINDOWS_PER_STEP` rows before each batch's last tile."""
    remainder: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        windows = pa.Table.from_batches([*remainder, batch])
        tile_starts = _tile_starts(windows)
        boundaries = tile_starts[
            np.diff(tile_starts // WINDOWS_PER_STEP, prepend=-1) > 0
        ].tolist()
        yield from (windows[low:high] for low, high in pairwise(boundaries))
        remainder = windows[boundaries[-1] :].to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def _compare_windows(
    tiles: pa.Table, seed_words: int, min_matched: int
) -> Iterator[tuple[int, ...]]:
    """Yield matching passages. Each tile is sorted, so the sources preceding a query come from earlier documents."""
    keys, starts = (tiles[name].to_numpy().tolist() for name in ("key", "start"))
    is_source = tiles["answers"].to_numpy()
    words = to_utf8_bytes(tiles["words"])
    bounds = MatchBounds(words, seed_words, min_matched)
    is_uncovered = np.zeros_like(bounds.is_word)
    is_uncovered[bounds.is_word & ~is_source[:, None]] = np.frombuffer(
        concat_texts(tiles["is_open"])[0], dtype=bool
    )

    @lru_cache(maxsize=1 << 13)
    def align(
        query: bytes, source: bytes, target_positions: tuple[int, ...]
    ) -> list[Alignment]:
        """Align two windows. Cached because repetitive text produces many identical comparisons."""
        sequences = (
            memoryview(window).cast("I").tolist() for window in (query, source)
        )
        return list(
            find_covering_passages(
                *sequences, target_positions, seed_words, min_matched
            )
        )

    for block in _iter_comparison_blocks(_tile_starts(tiles), is_source, is_uncovered):
        for query, source, is_coverable in bounds.hopeful(*block, is_uncovered):
            if target_positions := np.flatnonzero(
                is_coverable & is_uncovered[query, : len(is_coverable)]
            ).tolist():
                query_offset = starts[query]
                source_offset = starts[source]
                for start, end, source_start, source_end, edits in align(
                    words[query], words[source], tuple(target_positions)
                ):
                    is_uncovered[query, start:end] = False
                    yield keys[query], keys[
                        source
                    ], query_offset + start, query_offset + end, source_offset + source_start, source_offset + source_end, edits


def _iter_comparison_blocks(
    tile_starts: np.ndarray, is_source: np.ndarray, is_uncovered: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of queries with uncovered words, a matrix of their next sources, and each query's row in it."""
    queries = np.flatnonzero(~is_source)
    sources = np.append(np.flatnonzero(is_source), len(is_source) - 1)
    cursors = np.searchsorted(
        sources, tile_starts[np.searchsorted(tile_starts, queries, side="right") - 1]
    )
    block_size = 1
    while (
        is_active := (sources.take(cursors, mode="clip") < queries)
        & is_uncovered[queries].any(axis=1)
    ).any():
        queries = queries[is_active]
        cursors = cursors[is_active]
        chunk_size = min(PAIRS_PER_CHUNK // block_size, WINDOWS_PER_STEP)
        for low in range(0, len(queries), chunk_size):
            block_starts, source_rows = np.unique(
                cursors[low : low + chunk_size], return_inverse=True
            )
            yield queries[low : low + chunk_size], sources.take(
                block_starts[:, None] + np.arange(block_size), mode="clip"
            ), source_rows
        cursors = cursors + block_size
        block_size = min(2 * block_size, BLOCK_SOURCES)


class MatchBounds:
    """Vectorized prefilter that finds which words of a query could be in a passage shared with a source window.

    A word missing from the other window costs one edit. Two adjacent words that only occur separately in it cost at
    least half an edit. Hash collisions can only undercount edits, so there are no false negatives. Arrays have one row
    per word position and one column per window pair, so each step along the windows processes all pairs.
    """

    def __init__(self, windows: list[bytes], seed_words: int, min_matched: int) -> None:
        self._seed_words = seed_words
        self._min_matched = min_matched
        self._lengths = np.array([len(window) // 4 for window in windows])
        self.is_word = self._lengths[:, None] > np.arange(self._lengths.max())
        self._words = np.zeros(self.is_word.shape, dtype=np.uint32)
        self._words[self.is_word] = np.frombuffer(b"".join(windows), dtype=np.uint32)

    def hopeful(
        self,
        queries: np.ndarray,
        sources: np.ndarray,
        source_rows: np.ndarray,
        is_uncovered: np.ndarray,
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (query, source, mask of coverable words) for each candidate pair that may cover an uncovered word.

        Each query is checked against the earlier windows in its row of ``sources``.
        """
        min_distance = self._min_matched - 1
        is_feasible = self._gains(queries, sources, source_rows)
        uncovered_cumsum = np.cumsum(
            np.pad(
                is_uncovered[queries, : len(is_feasible) + min_distance],
                [(0, 0), (1, 0)],
            ),
            axis=1,
            dtype=np.int16,
        )
        has_uncovered = np.ascontiguousarray(
            (
                uncovered_cumsum[:, min_distance + 1 :]
                > uncovered_cumsum[:, : -min_distance - 1]
            ).T
        )
        query_idx, column = np.nonzero(
            (is_feasible & has_uncovered[:, :, None]).any(axis=0)
            & (sources[source_rows] < queries[:, None])
        )
        if len(query_idx):
            candidates, (unique_queries, query_rows) = sources[
                source_rows[query_idx], column
            ], np.unique(queries[query_idx], return_inverse=True)
            is_mutual = self._gains(
                candidates, unique_queries[:, None], query_rows
            ).any(axis=0)[:, 0]
            query_idx = query_idx[is_mutual]
            column = column[is_mutual]
            candidates = candidates[is_mutual]
            feasible_cumsum = np.cumsum(
                np.pad(
                    is_feasible[:, query_idx, column].T,
                    [(0, 0), (min_distance + 1, min_distance)],
                ),
                axis=1,
                dtype=np.int16,
            )
            yield from zip(
                queries[query_idx].tolist(),
                candidates.tolist(),
                feasible_cumsum[:, min_distance + 1 :]
                > feasible_cumsum[:, : -min_distance - 1],
            )

    def _slots(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hash table slots of the word, bigram and seed at each position in these windows."""
        lengths = self._lengths[windows]
        words, is_word = (
            rows[windows, : lengths.max()].T.copy()
            for rows in (self._words, self.is_word)
        )
        for size in (1, 2, self._seed_words):
            hashes = np.zeros_like(words)
            count = len(words) - size + 1
            for offset in range(size):
                hashes[:count] += words[offset : offset + count]
                hashes *= _HASH_MULTIPLIER
            hashes[:count] = (
                np.maximum(hashes[:count] >> 32 - _SLOT_BITS, 1) * is_word[size - 1 :]
            )
            yield hashes

    def _held(
        self, queries: np.ndarray, sources: np.ndarray, source_rows: np.ndarray
    ) -> list[np.ndarray]:
        hash_table = np.zeros(
            (len(sources) << _SLOT_BITS, sources.shape[1]), dtype=np.int8
        )
        row, column = np.divmod(np.arange(sources.size), sources.shape[1])
        for slots in self._slots(sources.ravel()):
            hash_table.put(
                slots * sources.shape[1]
                + ((row << _SLOT_BITS) * sources.shape[1] + column),
                1,
            )
        hash_table[:: 1 << _SLOT_BITS] = 0
        return [
            hash_table.take(slots + (source_rows << _SLOT_BITS), axis=0).reshape(
                len(slots), -1
            )
            for slots in self._slots(queries)
        ]

    def _gains(
        self, queries: np.ndarray, sources: np.ndarray, source_rows: np.ndarray
    ) -> np.ndarray:
        """Flag each (position, query, source column) where a passage could span the next ``min_matched`` words."""
        word_hits, bigram_hits, seed_hits = self._held(queries, sources, source_rows)
        for offset in range(self._seed_words - 1):
            seed_hits[: len(seed_hits) - offset] &= bigram_hits[offset:]
        deltas = word_hits * (2 * EDIT_COST) + (2 - 2 * EDIT_COST)
        deltas[1:] -= (word_hits[:-1] & word_hits[1:] & ~bigram_hits[:-1]) * EDIT_COST

        # A passage cannot cross a position where the score (in half points) has dropped more since the last seed than
        # the aligner allows: `MAX_DROP`, plus the extra edit it tries, plus half an edit from the previous word.
        drop_limit = 2 * MAX_DROP + 3 * EDIT_COST
        budget = seed_hits * drop_limit
        max_budget = np.full(seed_hits.shape[1], drop_limit, dtype=np.int8)
        for previous, current, delta in zip([max_budget, *budget], budget, deltas):
            np.minimum(np.maximum(previous, current) + delta, max_budget, out=current)
        deltas -= (budget < 0).view(np.int8) * drop_limit

        # A passage must start and end with a seed, reach the minimum length, and end at a higher score than it started.
        dtype = np.min_scalar_type(-128 * len(deltas))
        score = _accumulate_in_place(np.add, deltas.astype(dtype))
        high_sentinel = dtype.type(2 * len(deltas) + 2)
        low_sentinel = dtype.type(-120 * len(deltas))
        min_distance = self._min_matched - 1
        prefix_min = _accumulate_in_place(
            np.minimum, (score - high_sentinel) * seed_hits + (high_sentinel - 2)
        )
        suffix_max = _accumulate_in_place(
            np.maximum,
            (
                (score - low_sentinel)
                * np.roll(seed_hits, self._seed_words - 1, axis=0)
                + low_sentinel
            )[::-1],
        )
        return (
            prefix_min[: len(score) - min_distance] < suffix_max[::-1][min_distance:]
        ).reshape(-1, len(queries), sources.shape[1])


def _accumulate_in_place(operation: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Accumulate along axis 0 in place. For wide rows this is many times faster than ``ufunc.accumulate``."""
    for previous, current in pairwise(rows):
        operation(previous, current, out=current)
    return rows
