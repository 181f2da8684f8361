"""Group near-duplicate documents with an exact self-join on the Jaccard similarity of word shingles.

The join itself is the dual-tree traversal in `signature_trees`. Bitmaps over many unrelated sets saturate and stop
pruning, so a tree is built for each *block* of sets sharing a rare shingle rather than for the whole corpus. This
module builds the blocks, using filters with no false negatives:

1. Deduplicate identical sets.
2. Prefilter on a hash-based sample of a fifth of the shingles, dropping sets with too many unshared shingles.
3. Order the remaining sets' shingles by exact frequency. Similar sets must share one of their rarest few (the
   prefix filter of Chaudhuri et al., 2006). Each prefix shingle assigns the set to a block, identified by the first
   document containing that shingle.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    min_by,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tunelake.llm.corpus import Corpus, stored
from tunelake.llm.signature_trees import linked_sets
from tunelake.llm.tasks import Batches, make_record_batch, split_batches
from tunelake.llm.words import (
    to_list_array,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tunelake.operators.joins import lookup_join
from tunelake.operators.partitions import ensure_parallelism
from tunelake.storage.scratch import materialize

# The prefilter samples one extra shingle per this many in a set, so it can require correspondingly more shared ones.
PREFILTER_SURPLUS = 20


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``n_shingles``, the shingle set size, and ``component_id``, the minimum id in the connected component.

    Shingles are the distinct n-grams of ``words`` words, split on ASCII whitespace with A-Z lower-cased; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least ``percent`` percent.

    Null, empty or wordless text has an empty set and is never linked. ``component_id`` is null if all ids in the
    group are null. See `corpus` for the handling of duplicate ids, extra columns and empty tables.
    """
    corpus = Corpus(docs)
    return corpus.attach(
        _find_duplicate_groups(corpus.texts, words, percent).select(
            "key", "n_shingles", "component_id"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row with the minimum id from each of the `near_duplicate_groups`, leaving all columns unchanged."""
    corpus = Corpus(docs)
    return corpus.without(
        _find_duplicate_groups(corpus.texts, words, percent).filter(
            col("key") != col("keeper")
        ),
        once=True,
    )


@stored
def _find_duplicate_groups(texts: DataFrame, words: int, percent: int) -> DataFrame:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    profiles = _profile_shingle_sets(texts, words, percent)
    candidate_keys = profiles.filter(
        col("may_link") & (col("key") == col("original"))
    ).select("key")
    candidate_sets = _shared_shingles(
        texts.join(candidate_keys.hint("shuffle_hash"), "key"), words, percent
    )
    roots = linked_sets(candidate_sets, percent).toDF("original", "root")
    members = materialize(
        profiles.join(roots, "original", "left").withColumn(
            "root", coalesce("root", "original")
        )
    )
    canonical_key = min_by("key", struct(isnull("doc_id"), "doc_id", "key")).alias(
        "keeper"
    )
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), canonical_key
    )
    return lookup_join(members, components, ["root"]).select(
        "key", "n_shingles", "keeper", "component_id"
    )


@stored
def _profile_shingle_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Return each document's set size, the first document with an identical set, and whether it passes the prefilter.

    If two sorted sets share at least o shingles, the first c shared ones are within the first size - o + c of each.
    """

    def profile_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            shingles, offsets = shingle_sets(chunk["text"], words)
            sizes = np.diff(offsets)
            min_overlap = -(-sizes * percent // 100)
            sample_sizes = np.minimum(
                sizes - min_overlap + 1 + sizes // PREFILTER_SURPLUS, sizes
            )
            yield make_record_batch(
                chunk["key"],
                chunk["doc_id"],
                sizes,
                pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ]
                ),
                to_list_array(
                    shingles[
                        np.repeat(offsets[:-1], sample_sizes)
                        + concat_ranges(sample_sizes)
                    ],
                    lengths_to_offsets(sample_sizes),
                ),
                sample_sizes - 1 - min_overlap // PREFILTER_SURPLUS,
            )

    schema = "key bigint, doc_id bigint, n_shingles bigint, digest binary, sieved array<bigint>, max_own bigint"
    profiles = materialize(
        ensure_parallelism(texts.select("key", "doc_id", "text")).mapInArrow(
            profile_partition, schema
        )
    )
    unshared_counts = (
        profiles.select("key", explode("sieved").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("key").alias("key"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("key")
        .agg(count("*").alias("own"))
    )
    originals = (
        profiles.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("key").alias("original"))
    )
    return lookup_join(
        profiles.join(unshared_counts, "key", "left"), originals, ["digest"], "left"
    ).select(
        "key",
        "doc_id",
        "n_shingles",
        coalesce("original", "key").alias("original"),
        (zeroifnull("own") <= col("max_own")).alias("may_link"),
    )


@stored
def _shared_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Build the input to `linked_sets`: each set's shingles that also occur in another set, and its blocking keys."""

    def shingle_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            shingles, offsets = shingle_sets(chunk["text"], words)
            yield make_record_batch(
                chunk["key"], np.diff(offsets), to_list_array(shingles, offsets)
            )

    sets = materialize(
        texts.select("key", "text").mapInArrow(
            shingle_partition, "key bigint, size bigint, all array<bigint>"
        )
    )
    doc_shingles = ensure_parallelism(sets).select(
        "key", "size", explode("all").alias("shingle")
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("key").alias("block")
    )
    rarest_first = sort_array(
        collect_list(struct("holders", "shingle", "block"))
    ).alias("shared")
    prefix_length = size("shared") - ceil(col("size") * percent / 100) + 1
    return (
        doc_shingles.join(
            materialize(shingle_stats.filter(col("holders") > 1)).hint("shuffle_hash"),
            "shingle",
        )
        .groupBy("key", "size")
        .agg(rarest_first, (F.sum("holders") / col("size")).alias("centrality"))
        .filter(prefix_length > 0)
        .select(
            "key",
            "size",
            "centrality",
            col("shared.shingle").alias("tokens"),
            array_distinct(F.slice("shared.block", 1, prefix_length.cast("int"))).alias(
                "blocks"
            ),
        )
    )


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text offsets."""
    tokens = split_words(texts)
    lengths = np.diff(tokens.offsets)
    # Zero-pad between texts so that a short text fills a whole shingle and no shingle spans two texts.
    padded_hashes = np.insert(
        tokens.hashes(), np.repeat(tokens.offsets[1:], words - 1), 0
    )
    counts = np.maximum(lengths - words + 1, lengths > 0)
    text_starts = tokens.offsets[:-1] + np.arange(len(lengths)) * (words - 1)
    shingles = ngram_hashes(padded_hashes, words)[
        np.repeat(text_starts, counts) + concat_ranges(counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, dtype=bool)
    np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)
