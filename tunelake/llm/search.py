"""Exact top-k search by integer inner product, with block-max pruning.

Follows Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024). Vectors are split into blocks
of consecutive rows. A term is a (dimension, sign) pair, and each block stores its maximum value per term. The
query-weighted sum of these maxima is an upper bound on a block's scores. Blocks are scored from their forward indexes
in descending order of that bound, until it falls below the k-th best score.

Each task searches one vector segment for one query group, both of bounded size, and emits up to k rows per query.
The first segment is searched before the rest, so its k-th best scores can be their initial pruning thresholds.
"""

from __future__ import annotations

from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tunelake.llm.corpus import stored
from tunelake.llm.tasks import Batches, make_record_batch
from tunelake.llm.words import concat_ranges
from tunelake.operators.partitions import get_shuffle_partitions
from tunelake.operators.ranking import top_per_group
from tunelake.storage.scratch import materialize

# Each segment is replicated to every query group and vice versa, so equal sizes minimise shuffle volume.
SEGMENT_ROWS = 8192
QUERY_GROUP_ROWS = 8192

# The first segment is searched on its own, so it needs smaller query groups to keep all executors busy.
FIRST_GROUP_ROWS = 512

# The sizes above apply up to this dimension and are halved each time it doubles, capping a batch at about 8 MB.
NARROW_WIDTH = 128

BLOCK_ROWS = 16

# Total query components processed per pass, chosen so that the blocks scored in one step fit in the CPU cache.
COMPONENTS_PER_PASS = 1 << 13

# Number of blocks each query scores, highest upper bound first, between pruning checks.
BLOCKS_PER_STEP = 4

NO_SCORE, MAX_SCORE = -(1 << 63), (1 << 63) - 1
_MAX_EXACT_FLOAT32_INT = 1 << 24


def quantise_vector(vector: Column, scale: int = 256) -> Column:
    """Quantise each component x to floor(scale * x), or null if x is null, non-finite or would overflow."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


@stored
def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return up to ``k`` top inner-product matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Self-matches by id are excluded
    and ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id, vector or component are
    dropped, and scores that overflow 64 bits are clamped. Rows are deduplicated by id, keeping the lexicographically
    smallest valid vector. The result is empty if either input is empty.
    """
    segments, segment_count = _batch_vectors(
        _clean_vectors(vectors), "segment", SEGMENT_ROWS
    )
    queries = _clean_vectors(queries)
    initial_matches = materialize(
        _search(
            segments,
            queries.withColumn("floor", lit(NO_SCORE)),
            FIRST_GROUP_ROWS,
            range(1),
            k,
        )
    )
    thresholds = initial_matches.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    seeded_queries = queries.join(
        thresholds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"
    )
    seeded_queries = seeded_queries.withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )
    remaining_segments = range(1, segment_count)
    candidates = (
        initial_matches.union(
            _search(segments, seeded_queries, QUERY_GROUP_ROWS, remaining_segments, k)
        )
        if remaining_segments
        else initial_matches
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid = typed.filter(isnotnull("vec_id") & forall("vector", lambda x: x > NO_SCORE))
    return materialize(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _batch_vectors(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Group rows into numbered batches in the array column ``<name>_rows``; return the batches and their count.

    A batch holds about ``size`` narrow vectors, or fewer wide ones. Batching by similar dimension limits padding.
    """
    width_bucket = ceil(log2(greatest(F.size("vector") / NARROW_WIDTH, lit(1))))
    batch_id, batch_count = lit(0).cast("bigint"), 0
    # Collects one row per power of two. The most common width goes first so that the first segment is representative.
    for bucket, row_count in sorted(
        rows.groupBy(width_bucket).count().collect(), key=itemgetter(1, 0), reverse=True
    ):
        batches_in_bucket = row_count // max(size >> bucket, 1) + 1
        batch_id = when(
            width_bucket == bucket,
            batch_count + pmod(xxhash64("vec_id"), lit(batches_in_bucket)),
        ).otherwise(batch_id)
        batch_count += batches_in_bucket
    batch_rows = collect_list(struct(*rows.columns)).alias(f"{name}_rows")
    return materialize(rows.groupBy(batch_id.alias(name)).agg(batch_rows)), max(
        batch_count, 1
    )


def _search(
    segments: DataFrame, queries: DataFrame, group_size: int, segment_ids: range, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches in each given segment, excluding scores below its ``floor`` threshold."""

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            for segment, group in zip(batch["segment_rows"], batch["group_rows"]):
                yield make_record_batch(
                    *BlockIndex(segment.values).search(group.values, k)
                )

    def explode_range(ids: range) -> Column:
        return explode(sequence(lit(ids[0]).cast("bigint"), lit(ids[-1])))

    groups, group_count = _batch_vectors(queries, "group", group_size)
    tiles = segments.filter(col("segment").between(segment_ids[0], segment_ids[-1]))
    tiles = tiles.withColumn("group", explode_range(range(group_count)))
    return (
        tiles.repartition(get_shuffle_partitions(tiles), "segment", "group")
        .join(
            groups.withColumn("segment", explode_range(segment_ids)).hint("merge"),
            ["segment", "group"],
        )
        .mapInArrow(search_partition, "query_id bigint, vec_id bigint, score bigint")
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    columns = concat_ranges(lengths)
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _order_by_similarity(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows by recursive bisection on the highest-variance dimension, which tightens the block upper bounds."""
    if len(rows) <= BLOCK_ROWS:
        return rows
    rows = rows[
        np.argsort(matrix[rows, matrix[rows].var(axis=0).argmax()], kind="stable")
    ]
    mid = -(-len(rows) // (2 * BLOCK_ROWS)) * BLOCK_ROWS
    return np.concatenate(
        [
            _order_by_similarity(matrix, rows[:mid]),
            _order_by_similarity(matrix, rows[mid:]),
        ]
    )


class BlockIndex:
    """Block-max index over one segment, storing each block's forward index and per-term maxima."""

    def __init__(self, rows: pa.StructArray) -> None:
        vectors = rows.field("vector")
        ids = rows.field("vec_id").to_numpy()
        matrix = _to_padded_matrix(
            vectors, max(vectors.value_lengths().to_numpy().max(), 1)
        )
        order = _order_by_similarity(matrix, np.argsort(ids))
        slots = np.arange(-(-len(order) // BLOCK_ROWS) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )
        row_idx = order[slots.clip(max=len(order) - 1)]
        self._is_filled = slots < len(order)
        self._ids = ids[row_idx]
        self._forward = matrix[row_idx]
        self._maxima = np.hstack(
            [self._forward.max(axis=1), (-self._forward).max(axis=1)]
        ).astype(np.float64)
        self._largest, self._compact = self._maxima.max(), self._forward.astype(
            np.float32
        )
        self.scored_blocks = 0

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query and block, with a margin for rounding errors on very large values."""
        weights = np.hstack([queries.clip(min=0), (-queries).clip(min=0)]).astype(
            np.float64
        )
        return (weights @ (self._maxima + np.abs(self._maxima) * 1e-9).T).clip(
            min=NO_SCORE
        )

    def _scores(self, queries: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Score each query against the vectors in its selected blocks.

        Small sums are exact in float32. Integer overflow wraps, so int64 sums are exact whenever the final result fits.
        """
        max_abs_score = (
            self._largest * np.abs(queries).sum(axis=1, dtype=np.float64).max()
        )
        if max_abs_score < _MAX_EXACT_FLOAT32_INT:
            scores = np.einsum(
                "qbrt,qt->qbr", self._compact[blocks], queries.astype(np.float32)
            ).astype(np.int64)
        else:
            scores = np.einsum("qbrt,qt->qbr", self._forward[blocks], queries)
        if max_abs_score >= MAX_SCORE:
            estimates = np.einsum(
                "qbrt,qt->qbr", self._forward[blocks], queries, dtype=np.float64
            )
            scores = np.select(
                [estimates >= MAX_SCORE, estimates <= -MAX_SCORE],
                [MAX_SCORE, -MAX_SCORE],
                scores,
            )
        return scores.reshape(len(queries), -1)

    def search(self, queries: pa.StructArray, k: int) -> np.ndarray:
        """Return each query's top ``k`` matches at or above its ``floor`` as three rows: query id, vector id, score."""
        size = max(COMPONENTS_PER_PASS // self._forward.shape[2], 1)
        return np.hstack(
            [
                self._search_together(queries[i : i + size], k)
                for i in range(0, len(queries), size)
            ]
        )

    def _search_together(self, queries: pa.StructArray, k: int) -> np.ndarray:
        query_ids = queries.field("vec_id").to_numpy()
        thresholds = queries.field("floor").to_numpy().copy()
        weights = _to_padded_matrix(queries.field("vector"), self._forward.shape[2])
        bounds = self._bounds(weights)
        block_order = np.argsort(-bounds, axis=1)
        top_scores = np.full((len(queries), k), NO_SCORE)
        top_ids = np.zeros((len(queries), k), dtype=np.int64)
        active = np.arange(len(queries))
        for step in range(0, block_order.shape[1], BLOCKS_PER_STEP):
            active = active[
                bounds[active, block_order[active, step]] >= thresholds[active]
            ]
            if not len(active):
                break
            blocks = block_order[active, step : step + BLOCKS_PER_STEP]
            self.scored_blocks += blocks.size
            scores = self._scores(weights[active], blocks)
            ids, is_filled = (
                table[blocks].reshape(scores.shape)
                for table in (self._ids, self._is_filled)
            )
            is_candidate = (
                is_filled
                & (ids != query_ids[active, None])
                & (scores >= thresholds[active, None])
            )
            has_candidates = is_candidate.any(axis=1)
            to_update = active[has_candidates]
            scores = np.hstack(
                [
                    top_scores[to_update],
                    np.where(is_candidate, scores, NO_SCORE)[has_candidates],
                ]
            )
            ids = np.hstack([top_ids[to_update], ids[has_candidates]])
            top_idx = np.lexsort((ids, ~scores))[:, :k]
            top_scores[to_update], top_ids[to_update] = np.take_along_axis(
                scores, top_idx, 1
            ), np.take_along_axis(ids, top_idx, 1)
            thresholds[to_update] = np.maximum(
                thresholds[to_update], top_scores[to_update, -1]
            )
        query_idx, rank = np.nonzero(top_scores != NO_SCORE)
        return np.stack(
            [
                query_ids[query_idx],
                top_ids[query_idx, rank],
                top_scores[query_idx, rank],
            ]
        )
