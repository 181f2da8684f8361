"""Set similarity join: generate candidate pairs with MinHash LSH, then verify their exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tunelake.operators.joins import lookup_join, tiled_join
from tunelake.operators.kernels import matrix_to_list_array, band_buckets, min_hashes
from tunelake.storage.scratch import materialize

# Probability of missing a pair right at the similarity threshold. It drops steeply for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 0.02
PART_ELEMENTS = 100_000

# A threshold of 0.5 requires 124 bands, where sets with a Jaccard similarity of 0.05 collide 1 time in 26,000.
HASHES_PER_BAND = 5


def band_count(min_jaccard: float, band_size: int) -> int:
    """Return the minimum number of LSH bands that satisfies `MAX_FALSE_NEGATIVE_RATE`.

    Each band holds ``band_size`` hashes. The result is independent of the input size.
    """
    return (
        math.ceil(
            math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-(min_jaccard**band_size))
        )
        if min_jaccard < 1
        else 1
    )


def find_similar_sets(
    elements: DataFrame,
    min_jaccard: float,
    min_size: int,
    band_size: int = HASHES_PER_BAND,
) -> DataFrame:
    """Find owners with similar sets in ``(owner, element)`` rows.

    Returns the pairs ``a < b`` with their exact ``shared`` element count and ``jaccard`` similarity.

    Identical sets are deduplicated to one representative (``leader``) and expanded again at the end, so duplicates
    only cost their output rows, and pairs of identical sets are never missed.
    """
    elements = materialize(elements.distinct())
    members = materialize(_with_representatives(elements, min_size))
    set_sizes = members.filter(col("owner") == col("leader")).select("owner", "size")

    buckets = _find_lsh_collisions(
        lookup_join(elements, set_sizes, ["owner"]),
        band_size,
        band_count(min_jaccard, band_size),
    )
    candidate_pairs = (
        tiled_join(
            buckets.toDF("bucket", "a", "size_a"),
            buckets.toDF("bucket", "b", "size_b"),
            ["bucket"],
        )
        .filter(col("a") < col("b"))
        .filter(least("size_a", "size_b") / greatest("size_a", "size_b") >= min_jaccard)
        .select("a", "b", (col("size_a") + col("size_b")).alias("sizes"))
        .distinct()
    )
    verified_pairs = (
        candidate_pairs.join(elements.toDF("a", "element"), "a")
        .join(elements.toDF("b", "element"), ["b", "element"])
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("shared"))
        .select(
            "a",
            "b",
            "shared",
            (col("shared") / (col("sizes") - col("shared"))).alias("jaccard"),
        )
        .filter(col("jaccard") >= min_jaccard)
    )
    self_pairs = set_sizes.select("owner", "owner", "size", lit(1.0))
    return _expand_to_member_pairs(
        verified_pairs.union(self_pairs), members.select("leader", "owner")
    )


def _with_representatives(elements: DataFrame, min_size: int) -> DataFrame:
    """Return the owner, size and representative of each set with at least ``min_size`` elements.

    The representative (``leader``) is the minimum owner among sets with the same size and 128-bit fingerprint.
    """
    fingerprint = (
        bit_xor(xxhash64(lit(half), "element")).alias(half) for half in ("low", "high")
    )
    sets = (
        elements.groupBy("owner")
        .agg(count("*").alias("size"), *fingerprint)
        .filter(col("size") >= min_size)
    )
    dedup_keys = ["size", "low", "high"]
    return lookup_join(
        sets, sets.groupBy(*dedup_keys).agg(F.min("owner").alias("leader")), dedup_keys
    ).drop("low", "high")


def _find_lsh_collisions(
    elements: DataFrame, band_size: int, num_bands: int
) -> DataFrame:
    """Return ``(bucket, owner, size)`` rows for LSH buckets with multiple sets. Large sets are hashed in chunks."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                2,
                "minima",
                matrix_to_list_array(
                    min_hashes(batch["elements"], band_size * num_bands)
                ),
            )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                2,
                "buckets",
                matrix_to_list_array(band_buckets(batch["parts"], num_bands)),
            )

    chunk_id = pmod(xxhash64("element"), ceil(col("size") / PART_ELEMENTS)).alias(
        "part"
    )
    owner_buckets = materialize(
        elements.groupBy("owner", "size", chunk_id)
        .agg(collect_list(xxhash64("element")).alias("elements"))
        .drop("part")
        .mapInArrow(compute_signatures, "owner string, size bigint, minima array<int>")
        .groupBy("owner", "size")
        .agg(collect_list("minima").alias("parts"))
        .mapInArrow(assign_buckets, "owner string, size bigint, buckets array<bigint>")
    )
    buckets = owner_buckets.select(explode("buckets").alias("bucket"), "owner", "size")
    shared_buckets = (
        buckets.groupBy("bucket").count().filter(col("count") > 1).drop("count")
    )
    return materialize(buckets.join(materialize(shared_buckets), "bucket"))


def _expand_to_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    left_expanded = materialize(pairs.join(members.toDF("a", "first"), "a"))
    return (
        tiled_join(left_expanded, members.toDF("b", "second"), ["b"])
        .filter((col("a") != col("b")) | (col("first") < col("second")))
        .select(
            least("first", "second").alias("a"),
            greatest("first", "second").alias("b"),
            "shared",
            "jaccard",
        )
    )
