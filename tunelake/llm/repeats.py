"""Exact substring deduplication across a corpus, using the suffix arrays of a `SuffixIndex`.

Has the same goal as Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). The index reduces
the corpus to candidate stretches: runs of consecutive byte windows around suffixes with matching prefixes (ties).
If a stretch has an exact duplicate, all its windows are duplicates. Other stretches match only partially, e.g. at the
boundary of a quoted passage, so their suffixes are sorted by the full window and adjacent entries are compared.
The resulting spans are byte-exact.

The *unique* windows are mapped back to the documents and subtracted from the candidate stretches. Each belongs to a
single document, whereas mapping a duplicate passage back to all its occurrences would be a skewed join on a hot key.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tunelake.functions.numbers import floor_div
from tunelake.llm.corpus import Corpus, stored, unused_name
from tunelake.llm.spans import remove_spans, merge_spans, empty_if_null
from tunelake.llm.suffix_index import PREFIX_LENGTH, RUN_COLUMNS, SuffixIndex
from tunelake.llm.tasks import Batches, to_utf8_bytes, make_record_batch
from tunelake.llm.words import concat_texts, lengths_to_offsets, concat_ranges
from tunelake.operators.joins import lookup_join
from tunelake.operators.partitions import get_shuffle_partitions
from tunelake.storage.scratch import create_scoped_folder, materialize

# Groups with more distinct stretches than this are split before sorting.
MAX_SORTED_STRETCHES = 512

# Maximum number of parts per stretch in each recursive split. Splitting stops at single windows.
DIVISOR = 13

_WINDOWS_PER_SORT = 1 << 11
_RUN_COLUMNS = ("key", "start", "windows")


def find_repeats(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges covered by ``length``-byte substrings that occur more than once.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All of them are
    marked, including the first. A new index is built in ``batches`` batches; the count does not affect the result.

    Text that is null, empty or shorter than ``length`` has no spans. Duplicate rows count as fully repeated.
    See `corpus` for the handling of null or duplicate ids, extra columns and empty tables.
    """
    corpus = Corpus(docs)
    return corpus.attach(_index_and_match(corpus.texts, length, batches)).withColumn(
        "spans", empty_if_null("spans")
    )


def remove_repeats(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """Run `find_repeats`, remove the spans from ``text`` and add the exact remaining bytes as ``kept_bytes``."""
    return remove_spans(find_repeats(docs, length, batches))


def strip_repeats(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """Deduplicate ``text`` as in `remove_repeats`, without adding or changing any other columns."""
    corpus = Corpus(docs)
    spans_col = unused_name("spans")
    with_spans = corpus.attach(
        _index_and_match(corpus.texts, length, batches).withColumnRenamed(
            "spans", spans_col
        )
    )
    return remove_spans(with_spans, spans_col, with_bytes=False).drop(spans_col)


@stored
def _index_and_match(texts: DataFrame, length: int, batches: int) -> DataFrame:
    index = SuffixIndex(
        texts.sparkSession, str(create_scoped_folder(texts.sparkSession)), length
    )
    for batch_id in range(batches):
        index.add(texts.filter(pmod(xxhash64("key"), lit(batches)) == batch_id))
    return find_repeated_spans(texts, index)


def find_repeated_spans(
    texts: DataFrame, index: SuffixIndex, since: int = 0
) -> DataFrame:
    """Return ``key`` and ``spans`` for each document with repeats, given an index and all its `Corpus.texts`.

    For an incremental run, set ``since`` to an earlier `SuffixIndex.batches` to resolve only ties involving later
    batches. This returns all spans for the new documents and at least the newly repeated spans for existing ones.
    """
    ties = index.tied_suffixes(since).select(
        xxhash64("prefix").alias("group"), *RUN_COLUMNS
    )
    ties = ties.withColumns({"origin": lit(0), "is_copied": lit(False)})
    sources = texts.select("key", lit(0).alias("origin"), "text")
    unique_runs = _find_unique_windows(
        ties, sources, index.length, index.length - PREFIX_LENGTH + 1
    )
    spans = _compute_covered_spans(
        ties.select(*_RUN_COLUMNS), unique_runs, index.length
    )
    duplicate_docs = texts.filter(
        (col("rows") > 1) & (octet_length("text") >= index.length)
    )
    return merge_spans(
        spans.union(duplicate_docs.select("key", lit(0), octet_length("text")))
    )


def _compute_covered_spans(
    tied_runs: DataFrame, unique_runs: DataFrame, length: int
) -> DataFrame:
    """Subtract the unique runs from the tied runs with a sweep line and return the remaining windows' byte spans."""
    start, weight = col("start"), col("weight")
    endpoints = ((start, weight), (start + col("windows"), -weight))
    events = (
        struct(position.alias("at"), delta.alias("by")) for position, delta in endpoints
    )
    runs = tied_runs.withColumn("weight", lit(1)).union(
        unique_runs.withColumn("weight", lit(-1))
    )
    deltas = runs.repartition("key").distinct().select("key", inline(array(*events)))
    window_spec = Window.partitionBy("key").orderBy("at")
    return (
        deltas.groupBy("key", "at")
        .agg(F.sum("by").alias("by"))
        .filter(col("by") != 0)
        .withColumn("end", F.lead("at").over(window_spec) + length - 1)
        .filter(col("by") > 0)
        .select("key", col("at").alias("start"), "end")
    )


@stored
def _find_unique_windows(
    stretches: DataFrame, sources: DataFrame, length: int, width: int
) -> DataFrame:
    """Find runs of unique windows in stretches of up to ``width`` windows. Identical windows always share a ``group``.

    A stretch's bytes come from the ``text`` of the source with the same ``key`` and starting byte offset ``origin``.
    ``is_copied`` marks a stretch that represents a set of exact duplicates.
    """
    has_duplicates = (F.min("key") < F.max("key")) | (F.min("start") < F.max("start"))
    variants = stretches.groupBy("group", "digest", "windows", "lead").agg(
        (has_duplicates | bool_or("is_copied")).alias("is_copied"),
        F.min("key").alias("key"),
        *(min_by(name, "key").alias(name) for name in ("start", "origin")),
    )
    if width == 1:
        return variants.filter(~col("is_copied")).select(*_RUN_COLUMNS)

    variants = materialize(variants)
    groups = variants.groupBy("group").agg(
        count("*").alias("size"),
        bool_and("is_copied").alias("is_settled"),
        *(F.min(n).alias(n) for n in _RUN_COLUMNS),
    )
    groups = groups.filter(~col("is_settled"))
    is_singleton = col("size") == 1
    unresolved = lookup_join(
        variants, groups.filter(~is_singleton).select("group", "size"), ["group"]
    )
    unresolved = materialize(_with_bytes(unresolved, sources, length))
    is_oversized = col("size") > MAX_SORTED_STRETCHES
    unique_runs = (
        groups.filter(is_singleton)
        .select(*_RUN_COLUMNS)
        .union(_find_unique_by_suffix_sort(unresolved.filter(~is_oversized), length))
    )
    oversized = unresolved.filter(is_oversized).withColumnRenamed("start", "origin")
    if oversized.isEmpty():
        return unique_runs
    part_width = -(-width // DIVISOR)
    # Repartition first: these near-identical stretches compress into few files, but each explodes into many rows.
    parts = _split_and_regroup(
        oversized.repartition(get_shuffle_partitions(oversized)), length, part_width
    )
    return unique_runs.union(_find_unique_windows(parts, oversized, length, part_width))


def _with_bytes(stretches: DataFrame, sources: DataFrame, length: int) -> DataFrame:
    """Add each stretch's ``text``. Stretches are grouped by source before the join, so a long text is copied once."""

    def extract_substrings(batches: Batches) -> Batches:
        for batch in batches:
            texts, source_rows = (
                to_utf8_bytes(batch["text"]),
                batch["wanted"].value_parent_indices().to_numpy(),
            )
            start, windows, *other_fields = batch["wanted"].flatten().flatten()
            offsets = start.to_numpy() - batch["origin"].to_numpy()[source_rows]
            byte_ranges = zip(
                source_rows.tolist(),
                offsets.tolist(),
                (offsets + windows.to_numpy() + length - 1).tolist(),
            )
            substrings = pa.array(
                [texts[row][low:high] for row, low, high in byte_ranges], pa.binary()
            )
            yield make_record_batch(
                batch["key"].take(source_rows),
                start,
                windows,
                *other_fields,
                substrings,
            )

    stretch_list = collect_list(
        struct("start", "windows", "lead", "group", "size", "is_copied")
    ).alias("wanted")
    requests = stretches.groupBy("key", "origin").agg(stretch_list).hint("shuffle_hash")
    schema = "key bigint, start int, windows int, lead int, group bigint, size bigint, is_copied boolean, text binary"
    return (
        sources.select("key", "origin", "text")
        .join(requests, ["key", "origin"])
        .mapInArrow(extract_substrings, schema)
    )


def _split_and_regroup(stretches: DataFrame, length: int, width: int) -> DataFrame:
    """Split stretches into parts of up to ``width`` windows and regroup them by the substring their windows share.

    Splits are at fixed offsets from the tied suffix, so identical windows stay in the same group. An oversized group
    caused by a frequent line is broken up, because the substring shared by a part's windows is longer than that line.
    """
    lead, part = col("lead"), col("part")
    parts = sequence(
        floor_div(lead - col("windows") + 1, width), floor_div(lead, width)
    ).cast("array<int>")
    common_start = lead - part * width
    first = greatest(common_start - width + 1, lit(0))
    last = least(common_start, col("windows") - 1)
    common_bytes = substring("text", common_start + 1, length - width + 1)
    return stretches.withColumn("part", explode(parts)).select(
        xxhash64("group", part, common_bytes).alias("group"),
        "key",
        (col("origin") + first).alias("start"),
        (last - first + 1).alias("windows"),
        (lead - first).alias("lead"),
        xxhash64(substring("text", first + 1, last - first + length)).alias("digest"),
        "origin",
        "is_copied",
    )


def _find_unique_by_suffix_sort(stretches: DataFrame, length: int) -> DataFrame:
    """Find runs of unique windows by sorting each group's suffixes on their first ``length`` bytes."""

    def find_unique_runs(batches: Batches) -> Batches:
        for batch in batches:
            members = batch["members"].flatten()
            group_offsets = lengths_to_offsets(
                batch["members"].value_lengths().to_numpy()
            )
            window_offsets = lengths_to_offsets(members.field("windows").to_numpy())[
                group_offsets[:-1]
            ]
            chunk_starts = group_offsets[
                np.flatnonzero(np.diff(window_offsets // _WINDOWS_PER_SORT, prepend=-1))
            ]
            runs = [
                _find_unmatched_runs(members[low:high], length)
                for low, high in pairwise([*chunk_starts, len(members)])
            ]
            yield make_record_batch(*np.concatenate(runs, axis=1))

    groups = stretches.groupBy("group").agg(
        collect_list(struct(*_RUN_COLUMNS, "is_copied", "text")).alias("members")
    )
    return groups.select("members").mapInArrow(
        find_unique_runs, "key bigint, start bigint, windows bigint"
    )


def _find_unmatched_runs(members: pa.StructArray, length: int) -> np.ndarray:
    """Return keys, starts and lengths for the runs of windows that are unique among these stretches and their copies."""
    key, start, windows = (
        members.field(name).to_numpy() for name in ("key", "start", "windows")
    )
    data, offsets = concat_texts(members.field("text"))
    member_idx = np.repeat(np.arange(len(members)), windows)
    window_idx = concat_ranges(windows)
    suffixes = sliding_window_view(np.frombuffer(data, dtype=np.uint8), length)[
        offsets[member_idx] + window_idx
    ]
    suffixes = suffixes.view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    sorted_suffixes = suffixes[order]
    match_idx = np.flatnonzero(sorted_suffixes[1:] == sorted_suffixes[:-1])
    is_repeated = members.field("is_copied").to_numpy(zero_copy_only=False)[member_idx]
    is_repeated[order[match_idx]] = is_repeated[order[match_idx + 1]] = True
    unique_idx = np.flatnonzero(~is_repeated)
    positions = unique_idx + member_idx[unique_idx]
    run_starts = unique_idx[np.diff(positions, prepend=-2) > 1]
    run_ends = unique_idx[np.diff(positions, append=1 << 62) > 1]
    return np.stack(
        [
            key[member_idx[run_starts]],
            start[member_idx[run_starts]] + window_idx[run_starts],
            run_ends - run_starts + 1,
        ]
    )
