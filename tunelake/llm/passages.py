"""Detect and remove passages duplicated from an earlier document, either verbatim or with edits.

This applies the seed-chain-align approach of sequence aligners (Li, 2018) to words:

1. *Seed.* Minimizers sample about one position in six. Each yields a short k-mer, which tolerates nearby edits, and a
   long one. Each occurrence is joined only to the first occurrence of the same k-mer, so a passage in n documents
   produces n matches. The long k-mers prevent short quotations elsewhere from masking a passage.
2. *Chain.* The matches between two documents are chained in order, with gap costs, using a Fenwick tree.
3. *Align.* The words around each chain are fetched in blocks and aligned to get its exact boundaries and edits.
4. *Complete.* The steps above are cheap and cover most duplicated words, but miss passages whose few seeds are edited
   or first occur elsewhere. For the remaining words, `seed_pairs` and `window_search` use every position as a seed
   and every earlier document containing it as a candidate source.

Words are split on ASCII whitespace, with A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
)

from tunelake.functions.numbers import floor_div
from tunelake.llm.chaining import (
    TRIM_WORDS,
    Match,
    align_chain,
    find_best_chains,
    merge_seed_matches,
    guaranteed_aligned_words,
)
from tunelake.llm.corpus import Corpus, output_file_count, stored
from tunelake.llm.records import (
    PACKS_SCHEMA,
    DuplicateGroups,
    pack_records,
    build_records,
    unpack_records,
)
from tunelake.llm.seed_pairs import BUCKET_BYTES, bucket_count, shared_windows
from tunelake.llm.spans import Span, remove_spans, merge_spans, empty_if_null
from tunelake.llm.tasks import (
    Batches,
    make_record_batch,
    make_bigint_batch,
    split_batches,
)
from tunelake.llm.window_search import PASSAGES_SCHEMA, passages_in
from tunelake.llm.words import (
    minimizer_runs,
    ngram_hashes,
    concat_ranges,
    split_words,
    mix64,
)
from tunelake.operators.partitions import get_shuffle_partitions, ensure_parallelism
from tunelake.storage.scratch import gathered_copies, materialize

# Words are fetched as 32-bit hashes in blocks of BLOCK_WORDS, with MARGIN_WORDS of context at each end of a chain.
BLOCK_WORDS = 512
MARGIN_WORDS = 96

# Seeds must span this fraction of the minimum passage length before their words are fetched.
MIN_CHAIN_SHARE = 0.4

_WORD = re.compile(rb"\S+")
_CHAIN_KEYS = ("key", "source", "number")

# "value" is the hash of the short k-mer. Seeds near the end of a text have no long k-mer.
_SEED_DTYPE = np.dtype(
    [("value", "u8"), ("key", "i8"), ("x", "i4"), ("long", "u4"), ("has_long", "?")],
    align=True,
)
_MATCH_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("source", "i8"),
        ("x", "i4"),
        ("diagonal", "i4"),
        ("length", "i4"),
    ],
    align=True,
)


@dataclass(frozen=True)
class Sensitivity:
    """Passage detection settings. A passage's word count minus its edit count must be at least ``min_matched``.

    Its words are guaranteed to be detected, regardless of other documents, if it starts and ends with ``seed_words``
    matching words, has fewer than one edit per five words and no gap that stops alignment, and is at most
    `MARGIN_WORDS` longer than ``min_matched``. Longer passages are detected where such segments or their chains cover
    them. The initial sparse search picks one seed from each window of ``seed_choices`` positions.
    """

    min_matched: int = 40
    seed_words: int = 5
    seed_choices: int = 11


def find_passages(
    docs: DataFrame, sensitivity: Sensitivity = Sensitivity()
) -> DataFrame:
    """Add the ``passages`` duplicated from earlier documents, and ``spans``, the word ranges they cover.

    A passage has word offsets ``start`` and ``end``, ``source_id``, ``source_start``, ``source_end`` and ``edits``.
    A passage is not flagged in the first document containing it. ``n_copiers`` counts the documents that have this
    document as a source. Repetition within a single document is ignored.

    Null, empty or short text has no passages, and duplicate rows do not match each other. See `corpus` for the
    handling of null or duplicate ids, extra columns and empty tables.
    """
    corpus = Corpus(docs)
    with gathered_copies(output_file_count(docs)):
        annotated_docs = corpus.attach(_detect_passages(corpus.texts, sensitivity))
    return annotated_docs.withColumns(
        {name: empty_if_null(name) for name in ("passages", "spans")}
    ).fillna({"n_copiers": 0})


def remove_passages(
    docs: DataFrame, sensitivity: Sensitivity = Sensitivity()
) -> DataFrame:
    """Run `find_passages`, remove the matched words and their trailing spaces from ``text``, and add ``kept_bytes``."""
    return remove_spans(find_passages(docs, sensitivity), locate=_to_byte_spans)


def _to_byte_spans(text: bytes, spans: list[Span]) -> list[Span]:
    byte_offsets = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    return [(byte_offsets[start], byte_offsets[end]) for start, end in spans]


@stored
def _detect_passages(texts: DataFrame, sensitivity: Sensitivity) -> DataFrame:
    chains = _build_chains(texts, sensitivity)
    sparse_passages = materialize(
        _align_chains(chains, _split_word_blocks(texts), sensitivity.min_matched)
    )
    all_passages = sparse_passages.union(
        _find_missed_passages(texts, sparse_passages, sensitivity)
    )
    with_source_ids = all_passages.join(
        texts.select("key", "doc_id").toDF("source", "source_id"), "source"
    )
    passage = struct("start", "end", "source_id", "source_start", "source_end", "edits")
    passages_by_doc = with_source_ids.groupBy("key").agg(
        sort_array(collect_list(passage)).alias("passages")
    )
    copier_counts = (
        all_passages.select("source", "key")
        .distinct()
        .groupBy("source")
        .count()
        .toDF("key", "n_copiers")
    )
    return passages_by_doc.join(merge_spans(all_passages), "key").join(
        copier_counts, "key", "full"
    )


@stored
def _find_missed_passages(
    texts: DataFrame, found: DataFrame, sensitivity: Sensitivity
) -> DataFrame:
    """Find passages with words not covered by ``found``, realigning overlapping segments as a single passage."""
    seed_words = sensitivity.seed_words
    min_matched = sensitivity.min_matched
    covered_spans = materialize(merge_spans(found))
    windows = shared_windows(
        texts,
        covered_spans,
        seed_words,
        min_matched,
        reach=min_matched + MARGIN_WORDS - seed_words,
    )
    segments = materialize(
        _drop_nested_passages(
            passages_in(windows, texts, covered_spans, seed_words, min_matched)
        )
    )
    chains = materialize(_chain_overlapping_parts(segments, seed_words))
    keys = chains.select(explode(array("key", "source")).alias("key")).distinct()
    blocks = _split_word_blocks(
        texts.join(keys.hint("shuffle_hash"), "key", "left_semi")
    )
    return _drop_nested_passages(
        segments.union(_align_chains(chains, blocks, min_matched))
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage. For identical ranges, keep the one with the earliest source."""
    tiebreakers = ("source", "edits", "source_start", "source_end")
    window_spec = Window.partitionBy("key").orderBy("start", desc("end"), *tiebreakers)
    with_max_end = passages.withColumn(
        "reached",
        F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return with_max_end.filter(isnull("reached") | (col("end") > col("reached"))).drop(
        "reached"
    )


def _chain_overlapping_parts(segments: DataFrame, seed_words: int) -> DataFrame:
    """Build a chain from the first and last seeds of each run of segments that overlap in both documents."""
    window_spec = Window.partitionBy("key", "source").orderBy("start")
    prev_end, prev_source_start, prev_source_end = (
        lag(name).over(window_spec) for name in ("end", "source_start", "source_end")
    )
    overlaps_previous = (col("start") <= prev_end) & col("source_start").between(
        prev_source_start, prev_source_end
    )
    starts = [F.min("start"), F.min("source_start")]
    ends = [F.max("end"), max_by("source_end", "end")]
    seed_length = lit(seed_words).cast("bigint")
    first = col("matches")[0]
    last = col("matches")[1]
    return (
        segments.withColumn("opens", ~overlaps_previous)
        .withColumn("number", count_if("opens").over(window_spec))
        .groupBy(*_CHAIN_KEYS)
        .agg(
            array(
                array(*starts, seed_length),
                array(*(end - seed_length for end in ends), seed_length),
            ).alias("matches"),
            array(*map(array, starts, ends)).alias("ranges"),
            count("*").alias("count"),
        )
        .filter(
            (col("count") > 1)
            & (first[0] + seed_length <= last[0])
            & (first[1] + seed_length <= last[1])
        )
        .drop("count")
    )


def _find_seed_matches(texts: DataFrame, sensitivity: Sensitivity) -> DataFrame:
    """Match minimizer k-mers to their first occurrence in an earlier document, packed by (document, source) bucket."""
    short_k = sensitivity.seed_words
    window_size = sensitivity.seed_choices
    long_k = sensitivity.min_matched
    n_buckets = bucket_count(texts, BUCKET_BYTES * (window_size + 1) // 4)

    def extract_seeds(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = split_words(chunk["text"])
        hashes = words.hashes()
        short_hashes = ngram_hashes(hashes, short_k)
        row, _, _, anchor = minimizer_runs(
            short_hashes, words.offsets, short_k + window_size - 1, window_size
        )
        long_hashes = ngram_hashes(hashes, long_k)[anchor]
        has_long = anchor + long_k <= words.offsets[row + 1]
        return (
            short_hashes[anchor],
            chunk["key"].to_numpy()[row],
            anchor - words.offsets[row],
            long_hashes,
            has_long,
        )

    def pack_seeds(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            seeds = build_records(
                _SEED_DTYPE,
                *map(np.concatenate, zip(*map(extract_seeds, split_batches([batch])))),
            )
            yield pack_records(seeds, seeds["value"], n_buckets)

    def match_first_occurrence(
        seeds: np.ndarray, length: int
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        groups = DuplicateGroups(seeds.take(np.argsort(seeds["value"])))
        key = groups.records["key"]
        x = groups.records["x"]
        source = groups.total(np.minimum, key)
        y = groups.total(np.minimum, np.where(key == source, x, np.iinfo(np.int32).max))
        matches = build_records(_MATCH_DTYPE, key, source, x, x - y, length).compress(
            source < key
        )
        pair_hashes = mix64(
            mix64(matches["key"].view(np.uint64)) + matches["source"].view(np.uint64)
        )
        return groups.records, pack_records(matches, pair_hashes, n_buckets)

    def match_bucket(packed_seeds: pa.Table) -> pa.Table:
        shared_seeds, short_matches = match_first_occurrence(
            unpack_records(packed_seeds, _SEED_DTYPE), short_k
        )
        shared_seeds["value"] += mix64(shared_seeds["long"].astype(np.uint64))
        _, long_matches = match_first_occurrence(
            shared_seeds.compress(shared_seeds["has_long"]), long_k
        )
        return pa.Table.from_batches([short_matches, long_matches])

    bucketed_seeds = ensure_parallelism(texts.select("key", "text")).mapInArrow(
        pack_seeds, PACKS_SCHEMA
    )
    return bucketed_seeds.groupBy("bucket").applyInArrow(match_bucket, PACKS_SCHEMA)


@stored
def _build_chains(texts: DataFrame, sensitivity: Sensitivity) -> DataFrame:
    """Build the candidate chains for each (document, source) pair, with the word ranges to fetch from both."""

    def chain_bucket(
        bucket: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        matches = unpack_records(pa.Table.from_batches(batches), _MATCH_DTYPE)
        chain_rows = [
            (key, source, chain_index, chain, _context_spans(chain))
            for key, source, seeds in _runs_by_pair(
                matches, MIN_CHAIN_SHARE * sensitivity.min_matched
            )
            for chain_index, chain in enumerate(
                _select_candidate_chains(seeds, sensitivity.min_matched)
            )
        ]
        if chain_rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*chain_rows))),
                names=[*_CHAIN_KEYS, "matches", "ranges"],
            )

    schema = "key bigint, source bigint, number bigint, matches array<array<bigint>>, ranges array<array<bigint>>"
    return (
        _find_seed_matches(texts, sensitivity)
        .groupBy("bucket")
        .applyInArrow(chain_bucket, schema)
    )


def _runs_by_pair(
    matches: np.ndarray, min_span: float
) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """Merge contiguous matches per diagonal and yield (key, source, runs) for pairs spanning ``min_span`` or more words."""
    matches = matches.take(
        np.lexsort([matches[name] for name in ("x", "diagonal", "source", "key")])
    )
    key, source, x, diagonal, length = (
        matches[name].astype(np.int64) for name in _MATCH_DTYPE.names
    )
    is_pair_start = np.append(True, (key[1:] != key[:-1]) | (source[1:] != source[:-1]))
    packed_positions = (
        np.cumsum(is_pair_start | np.append(True, diagonal[1:] != diagonal[:-1])) << 32
        | x
    )
    run_offsets = np.flatnonzero(
        np.append(
            True,
            packed_positions[1:]
            > np.maximum.accumulate(packed_positions + length)[:-1],
        )
    )
    starts = x[run_offsets]
    ends = np.maximum.reduceat(x + length, run_offsets)
    runs = np.stack([starts, starts - diagonal[run_offsets], ends - starts], 1)
    pair_offsets = np.flatnonzero(is_pair_start[run_offsets])
    pairs = np.stack(
        [
            key[is_pair_start],
            source[is_pair_start],
            pair_offsets,
            np.append(pair_offsets[1:], len(runs)),
        ],
        1,
    )
    meets_min_span = (
        np.maximum.reduceat(ends, pair_offsets)
        - np.minimum.reduceat(starts, pair_offsets)
        >= min_span
    )
    return (
        (doc_key, source_key, runs[start:end].tolist())
        for doc_key, source_key, start, end in pairs[meets_min_span].tolist()
    )


def _select_candidate_chains(
    seeds: list[tuple[int, int, int]], min_matched: int
) -> Iterator[list[Match]]:
    """Yield chains that span enough words not covered by better chains, or have a long match disjoint from theirs.

    Repetitive text matches its source on many diagonals, each of which would realign the same words. Long gaps in a
    better chain do not count as covered, because they may contain moved text.
    """
    covered_positions: set[int] = set()
    long_match_positions: set[int] = set()
    for chain in find_best_chains(merge_seed_matches(seeds)):
        new_positions = (
            set(range(chain[0].x, chain[-1].x + chain[-1].length)) - covered_positions
        )
        long_matches = [
            range(x, x + length)
            for x, _, length in chain
            if length + TRIM_WORDS >= min_matched
        ]
        if len(new_positions) >= MIN_CHAIN_SHARE * min_matched or any(
            map(long_match_positions.isdisjoint, long_matches)
        ):
            covered_positions.update(guaranteed_aligned_words(chain))
            long_match_positions.update(*long_matches)
            yield chain


def _context_spans(chain: list[Match]) -> list[Span]:
    first, last = chain[0], chain[-1]
    return [
        (max(first[side] - MARGIN_WORDS, 0), last[side] + last.length + MARGIN_WORDS)
        for side in (0, 1)
    ]


def _split_word_blocks(texts: DataFrame) -> DataFrame:
    def split_into_blocks(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            words = split_words(chunk["text"])
            block_counts = -(-np.diff(words.offsets) // BLOCK_WORDS)
            row = np.repeat(np.arange(len(chunk)), block_counts)
            block = concat_ranges(block_counts)
            block_offsets = np.append(
                words.offsets[row] + block * BLOCK_WORDS, words.offsets[-1]
            )
            buffers = [
                None,
                pa.py_buffer(4 * block_offsets.astype(np.int32)),
                pa.py_buffer(words.hashes().astype(np.int32)),
            ]
            yield make_record_batch(
                chunk["key"].take(row),
                block,
                pa.Array.from_buffers(pa.binary(), len(row), buffers),
            )

    return ensure_parallelism(texts.select("key", "text")).mapInArrow(
        split_into_blocks, "holder bigint, block bigint, words binary"
    )


def _align_chains(chains: DataFrame, blocks: DataFrame, min_matched: int) -> DataFrame:
    """Align each chain. Words are fetched by block, so the cost scales with chain length, not document length."""
    range_start = col("range")[0]
    range_end = col("range")[1]
    block_start = col("block") * BLOCK_WORDS
    offset = greatest(range_start - block_start, lit(0))
    words_in_range = substring(
        "words",
        (4 * offset + 1).cast("int"),
        (4 * (range_end - block_start - offset)).cast("int"),
    )
    chain_words = (
        chains.select(*_CHAIN_KEYS, posexplode("ranges").alias("side", "range"))
        .withColumn("holder", array("key", "source")[col("side")])
        .withColumn(
            "block",
            explode(
                sequence(
                    floor_div(range_start, BLOCK_WORDS),
                    floor_div(range_end - 1, BLOCK_WORDS),
                )
            ),
        )
        .join(blocks.hint("merge"), ["holder", "block"])
        .withColumn("words", words_in_range)
        .repartition(get_shuffle_partitions(chains), *_CHAIN_KEYS)
        .groupBy(*_CHAIN_KEYS)
        .agg(sort_array(collect_list(struct("side", "block", "words"))).alias("parts"))
    )

    def align_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield make_bigint_batch(
                [
                    passage
                    for chain in batch.to_pylist()
                    for passage in _extract_chain_passages(chain, min_matched)
                ],
                7,
            )

    return chain_words.join(chains, list(_CHAIN_KEYS)).mapInArrow(
        align_partition, PASSAGES_SCHEMA
    )


def _extract_chain_passages(chain: dict, min_matched: int) -> Iterator[tuple[int, ...]]:
    (x, _), (y, _) = chain["ranges"]
    words, source_words = (
        memoryview(
            b"".join(part["words"] for part in chain["parts"] if part["side"] == side)
        ).cast("i")
        for side in (0, 1)
    )
    matches = [
        Match(match_x - x, match_y - y, length)
        for match_x, match_y, length in chain["matches"]
    ]
    for start, end, source_start, source_end, edits in align_chain(
        matches, words, source_words
    ):
        if max(end - start, source_end - source_start) - edits >= min_matched:
            yield chain["key"], chain[
                "source"
            ], x + start, x + end, y + source_start, y + source_end, edits
