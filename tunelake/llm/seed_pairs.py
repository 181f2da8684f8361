"""Generate candidate word windows in which two documents may share a passage that has not been detected yet.

A passage starts and ends with a seed (a word n-gram), so seeds are taken at every position and every occurrence is
considered. To avoid a quadratic self-join on frequent seeds, the join key combines the seeds at both ends:

1. Each seed found in at least two documents is labelled by its first occurrence. Adjacent seeds usually get the same
   label and form one *segment*. In a repeated phrase, labels alternate and their segments overlap.
2. Two segments of a document that are far enough apart to contain a passage delimit a *window*.
3. A window with a word outside the known spans is matched against all earlier windows with the same label pair.

Equal seeds always get equal labels. Label collisions cost an extra comparison but do not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from tunelake.llm.corpus import stored, total_text_bytes
from tunelake.llm.records import (
    PACKS_SCHEMA,
    DuplicateGroups,
    stable_argsort,
    pack_records,
    build_records,
    unpack_records,
)
from tunelake.llm.tasks import Batches, make_record_batch, split_batches
from tunelake.llm.words import ngram_hashes, concat_ranges, split_words, mix64
from tunelake.operators.joins import union_all
from tunelake.operators.partitions import get_shuffle_partitions, ensure_parallelism

STRETCH_SEEDS = 32
WINDOWS_PER_STEP = 1 << 18

# Runs with the same label are merged into one segment if more than this many start in a block of `STRETCH_SEEDS` words.
SEPARATE_RUNS = 4

# Approximate bytes of input text per seed bucket.
BUCKET_BYTES = 6 << 20

# `value` holds a seed hash, a seed label or a span's end position.
_SEED_POSITION_DTYPE = np.dtype([("key", "i8"), ("x", "i4"), ("value", "u4")])
_WINDOW_DTYPE = np.dtype(
    [
        ("value", "i8"),
        ("key", "i8"),
        ("start", "i4"),
        ("length", "i2"),
        ("is_open", "?"),
    ],
    align=True,
)


def bucket_count(texts: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Return a bucket count that keeps all tasks busy and limits each bucket to about ``bucket_bytes`` of input text."""
    return max(get_shuffle_partitions(texts), total_text_bytes(texts) // bucket_bytes)


@stored
def shared_windows(
    texts: DataFrame, spans: DataFrame, seed_words: int, min_words: int, reach: int
) -> DataFrame:
    """Return windows around all seed pairs that span ``min_words`` and start at most ``reach`` words apart.

    ``asks`` marks a query window: it is not covered by its document's ``spans`` and an earlier document has the same
    ``pair``. ``answers`` marks a reference window: a later document has a query window for its pair.
    ``n_asking`` and ``n_answering`` count the query and reference windows of each pair.
    """
    buckets = bucket_count(texts)

    def pack_spans(batches: Batches) -> Batches:
        for batch in batches:
            yield _pack_by_document(
                build_records(
                    _SEED_POSITION_DTYPE,
                    *(column.to_numpy() for column in batch.columns),
                ),
                buckets,
            )

    def build_windows(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        packs = pa.Table.from_batches(batches)
        seeds, known_spans = (
            unpack_records(
                packs.filter(pc.equal(packs["is_span"], is_span)), _SEED_POSITION_DTYPE
            )
            for is_span in (False, True)
        )
        for windows in _generate_windows(
            seeds, known_spans, seed_words, min_words, reach
        ):
            yield pack_records(windows, windows["value"].view(np.uint64), buckets)

    def filter_shared_windows(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in _iter_shared_windows(pa.Table.from_batches(batches)):
            yield pa.record_batch(columns, names=column_names)

    column_names = [
        "pair",
        "n_asking",
        "n_answering",
        "key",
        "start",
        "length",
        "asks",
        "answers",
    ]
    schema = (
        "pair bigint, n_asking bigint, n_answering bigint, "
        "key bigint, start int, length smallint, asks boolean, answers boolean"
    )
    packed_spans = spans.select("key", inline("spans")).mapInArrow(
        pack_spans, PACKS_SCHEMA
    )
    return (
        union_all(
            _label_shared_seeds(texts, seed_words, buckets, half) for half in (0, 1)
        )
        .withColumn("is_span", lit(False))
        .union(packed_spans.withColumn("is_span", lit(True)))
        .groupBy("bucket")
        .applyInArrow(build_windows, PACKS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(filter_shared_windows, schema)
    )


def _pack_by_document(records: np.ndarray, buckets: int) -> pa.RecordBatch:
    return pack_records(records, mix64(records["key"].view(np.uint64)), buckets)


@stored
def _label_shared_seeds(
    texts: DataFrame, seed_words: int, buckets: int, half: int
) -> DataFrame:
    """Label the seeds in one half of the hash space that occur in multiple documents, and pack them by document.

    The full set of seeds is larger than the input text, so only one half is on disk at a time.
    """

    def extract_seeds(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = split_words(chunk["text"])
        counts = np.maximum(np.diff(words.offsets) - seed_words + 1, 0)
        positions = concat_ranges(counts)
        hashes = ngram_hashes(words.hashes(), seed_words)[
            np.repeat(words.offsets[:-1], counts) + positions
        ]
        selected = np.flatnonzero(hashes >> 63 == half)
        return (
            np.repeat(chunk["key"].to_numpy(), counts)[selected],
            positions[selected].astype(np.int32),
            hashes[selected],
        )

    def bucket_seeds(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            keys, positions, hashes = map(
                np.concatenate, zip(*map(extract_seeds, split_batches([batch])))
            )
            yield pack_records(
                build_records(_SEED_POSITION_DTYPE, keys, positions, hashes),
                hashes,
                buckets,
            )

    def label_seeds(packs: pa.Table) -> pa.Table:
        seeds = unpack_records(packs, _SEED_POSITION_DTYPE)
        groups = DuplicateGroups(seeds.take(stable_argsort(seeds["value"])))
        keys = groups.records["key"]
        positions = groups.records["x"]
        first_key = groups.total(np.minimum, keys)
        first_position = groups.total(
            np.minimum, np.where(keys == first_key, positions, np.iinfo(np.int32).max)
        )
        labels = mix64(
            mix64(first_key.view(np.uint64))
            + (first_position // STRETCH_SEEDS).astype(np.uint64)
        )
        shared_seeds = build_records(
            _SEED_POSITION_DTYPE, keys, positions, labels
        ).compress(first_key < groups.total(np.maximum, keys))
        return pa.Table.from_batches([_pack_by_document(shared_seeds, buckets)])

    bucketed_seeds = ensure_parallelism(texts.select("key", "text")).mapInArrow(
        bucket_seeds, PACKS_SCHEMA
    )
    return bucketed_seeds.groupBy("bucket").applyInArrow(label_seeds, PACKS_SCHEMA)


def _generate_windows(
    seeds: np.ndarray, spans: np.ndarray, seed_words: int, min_words: int, reach: int
) -> Iterator[np.ndarray]:
    """Yield batches of windows for complete documents. Positions encode the document index in their upper 32 bits."""
    if not len(seeds):
        return
    keys, doc_idx = np.unique(
        np.concatenate([seeds["key"], spans["key"]]), return_inverse=True
    )
    positions = doc_idx[: len(seeds)] << 32 | seeds["x"]
    span_doc_offsets = doc_idx[len(seeds) :] << 32
    span_starts, span_ends = (
        np.append(-1, np.sort(span_doc_offsets | spans[field]))
        for field in ("x", "value")
    )

    order = np.argsort(positions)
    starts, last_positions, labels = _find_stretches(
        positions[order], seeds["value"][order]
    )
    first_right_idx = np.searchsorted(
        np.maximum.accumulate(last_positions), starts + min_words - seed_words
    )
    counts = (
        np.searchsorted(starts, last_positions + reach, side="right") - first_right_idx
    )

    for low, high in _batch_ranges(counts):
        segment_idx = np.arange(low, high)
        left_idx = np.repeat(segment_idx, counts[segment_idx])
        right_idx = first_right_idx[left_idx] + concat_ranges(counts[segment_idx])
        start = starts[left_idx]
        end = last_positions[right_idx] + seed_words
        is_uncovered = (
            span_ends[np.searchsorted(span_starts, start, side="right") - 1] < end
        )
        pair_hashes = mix64(labels[left_idx] << 32 | labels[right_idx]).view(np.int64)
        windows = build_records(
            _WINDOW_DTYPE,
            pair_hashes,
            keys[start >> 32],
            start.astype(np.int32),
            end - start,
            is_uncovered,
        )
        yield windows.compress(end - start >= min_words)


def _find_stretches(
    positions: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each segment's first position, last position and label, in order.

    Every seed falls in a segment with its label. Frequent runs are merged because the window count is quadratic in
    the number of nearby segments, and a repeated phrase can start a new run at every word.
    """
    run_starts = np.flatnonzero(
        np.append(True, (np.diff(positions) != 1) | (labels[1:] != labels[:-1]))
    )
    start_idx = np.flatnonzero(
        concat_ranges(np.diff(run_starts, append=len(positions))) % STRETCH_SEEDS == 0
    )
    starts = positions[start_idx]
    last_positions = positions[np.append(start_idx[1:], len(positions)) - 1]
    labels = labels[start_idx]

    block_label_keys = (
        np.cumsum(np.diff(starts // STRETCH_SEEDS, prepend=-1) > 0) << 32 | labels
    )
    _, first_idx, group_idx, group_sizes = np.unique(
        block_label_keys, return_index=True, return_inverse=True, return_counts=True
    )
    should_merge = (group_sizes[group_idx] > SEPARATE_RUNS) & (
        first_idx[group_idx] < np.arange(len(starts))
    )
    np.maximum.at(
        last_positions, first_idx[group_idx[should_merge]], last_positions[should_merge]
    )
    return (
        starts[~should_merge],
        last_positions[~should_merge],
        labels[~should_merge].astype(np.uint64),
    )


def _batch_ranges(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose window counts each sum to about `WINDOWS_PER_STEP`."""
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(counts) // WINDOWS_PER_STEP, prepend=-1)
    )
    return pairwise([*boundaries.tolist(), len(counts)])


def _iter_shared_windows(packs: pa.Table) -> Iterator[list[np.ndarray]]:
    """Yield the output columns of `shared_windows` for one bucket.

    A frequent pair can have an unbounded number of windows, so they are unpacked in batches over three passes: find
    each pair's first document and last querying document, count its query and reference windows, and emit them.
    """

    def iter_window_batches() -> Iterator[np.ndarray]:
        return (
            unpack_records(packs[low:high], _WINDOW_DTYPE)
            for low, high in _batch_ranges(packs["count"].to_numpy())
        )

    def get_key_bounds(windows: np.ndarray) -> tuple[np.ndarray, ...]:
        key = windows["key"]
        return _min_max_by_pair(
            windows["value"],
            key,
            np.where(windows["is_open"], key, np.iinfo(np.int64).min),
        )

    pairs, first_key, last_query_key = _min_max_by_pair(
        *map(np.concatenate, zip(*map(get_key_bounds, iter_window_batches())))
    )
    has_query = first_key < last_query_key
    pairs, first_key, last_query_key = (
        pairs[has_query],
        first_key[has_query],
        last_query_key[has_query],
    )
    if not len(pairs):
        return

    def classify_windows(windows: np.ndarray) -> tuple[np.ndarray, ...]:
        pair_idx = np.minimum(np.searchsorted(pairs, windows["value"]), len(pairs) - 1)
        is_query = windows["is_open"] & (windows["key"] > first_key[pair_idx])
        is_reference = windows["key"] < last_query_key[pair_idx]
        selected = np.flatnonzero(
            (pairs[pair_idx] == windows["value"]) & (is_query | is_reference)
        )
        return (
            windows.take(selected),
            pair_idx[selected],
            is_query[selected],
            is_reference[selected],
        )

    query_counts, reference_counts = np.zeros((2, len(pairs)), dtype=np.int64)
    for _, pair_idx, is_query, is_reference in map(
        classify_windows, iter_window_batches()
    ):
        np.add.at(query_counts, pair_idx[is_query], 1)
        np.add.at(reference_counts, pair_idx[is_reference], 1)
    for windows, pair_idx, is_query, is_reference in map(
        classify_windows, iter_window_batches()
    ):
        pair, key, start, length, _ = (windows[name] for name in _WINDOW_DTYPE.names)
        yield [
            pair,
            query_counts[pair_idx],
            reference_counts[pair_idx],
            key,
            start,
            length,
            is_query,
            is_reference,
        ]


def _min_max_by_pair(
    pairs: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs, with the minimum of ``lows`` and the maximum of ``highs`` for each."""
    order = np.argsort(pairs)
    group_starts = np.flatnonzero(np.append(True, np.diff(pairs[order]) != 0))
    return (
        pairs[order[group_starts]],
        np.minimum.reduceat(lows[order], group_starts),
        np.maximum.reduceat(highs[order], group_starts),
    )
