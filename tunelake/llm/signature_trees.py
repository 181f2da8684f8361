"""Find connected components of similar sets with a Jaccard self-join based on dual traversal of signature trees.

Each node summarises its sets with the OR of their token bitmaps and the range of their sizes. A node pair is expanded
only if the upper bound on its overlap could meet the threshold for sets of those sizes. The remaining leaf pairs are
verified against the actual tokens. Nodes whose sets are already connected are also pruned, so a cluster of
near-duplicates costs about one verification per set and its pairs are never enumerated.

A *tile* is a size-bounded partition of a block, and its subtree is traversed within one task. For larger blocks, the
levels above the tiles are DataFrames traversed with joins, and each unpruned tile pair is processed in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tunelake.functions.numbers import floor_div
from tunelake.llm.corpus import stored
from tunelake.llm.tasks import Batches, make_bigint_batch, with_computed_columns
from tunelake.llm.words import lengths_to_offsets
from tunelake.operators.graphs import connected_components
from tunelake.operators.joins import lookup_join
from tunelake.operators.partitions import get_shuffle_partitions
from tunelake.operators.timeline import Timeline
from tunelake.storage.scratch import materialize

# Target weight per tile. A set's weight is its token count plus a fixed overhead, which also bounds the sets per tile.
TILE_WEIGHT = 1 << 19
SET_WEIGHT = 1 << 10

FANOUT_WITHIN_TILES = 4
CHILDREN_ABOVE_TILES = 16
MAX_BITMAP_BITS = 1 << 16

# Node pairs are tested in chunks of about this many bitmap words.
_CHUNK_WORDS = 1 << 14


@stored
def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return a ``(node, root)`` row for each non-root set, where ``root`` is the smallest ``key`` in its component.

    ``sets`` has the columns ``key``, ``size``, ``tokens`` (only those shared with another set), ``blocks`` (blocking
    keys for candidate generation) and ``centrality``. A block's most central set is replicated to all of its tiles,
    which connects most of a duplicate cluster before any cross-tile comparison.
    """
    shared_token_count = size("tokens").alias("reach")
    members = materialize(
        sets.select(
            "key",
            "size",
            shared_token_count,
            "centrality",
            explode("blocks").alias("block"),
        )
    )
    block_stats = members.groupBy("block").agg(
        count("*").alias("sets"),
        ceil(F.sum(col("reach") + SET_WEIGHT) / TILE_WEIGHT).alias("tiles"),
        max_by("key", struct("centrality", "key")).alias("centre"),
    )
    candidates = materialize(
        lookup_join(members, block_stats.filter(col("sets") > 1), ["block"])
    )
    hashed_tile = array(pmod(xxhash64("block", "key"), "tiles"))
    tile_ids = when(
        col("key") == col("centre"), sequence(lit(0), col("tiles") - 1)
    ).otherwise(hashed_tile)
    assignments = candidates.select(
        "block", explode(tile_ids).alias("tile"), "key", col("key").alias("root")
    )
    roots = connected_components(
        materialize(_find_edges(_tiles(assignments, sets), percent))
    )

    unresolved_members = _filter_unconnected_blocks(
        candidates.filter(col("tiles") > 1), roots
    )
    if unresolved_members.isEmpty():
        return roots
    return connected_components(
        _find_cross_tile_edges(unresolved_members, sets, percent).union(roots)
    )


def _tiles(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    assigned_sets = assignments.select("block", "tile", "key", "root").join(
        sets.select("key", "size", "tokens"), "key"
    )
    return (
        assigned_sets.repartition(
            get_shuffle_partitions(assigned_sets), "block", "tile"
        )
        .groupBy("block", "tile")
        .agg(collect_list(struct("root", "size", "tokens")).alias("sets"))
    )


def _find_edges(tiles: DataFrame, percent: int) -> DataFrame:
    def traverse(batches: Batches) -> Batches:
        for batch in batches:
            yield make_bigint_batch(
                [
                    edge
                    for sets in batch["sets"]
                    for edge in SignatureTree(sets.values, percent).links()
                ],
                2,
            )

    return tiles.select("sets").mapInArrow(traverse, "a bigint, b bigint")


@stored
def _filter_unconnected_blocks(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of blocks that still span multiple components, with their ``root``."""
    with_roots = members.join(roots.toDF("key", "root"), "key", "left").withColumn(
        "root", coalesce("root", "key")
    )
    unconnected_blocks = (
        with_roots.groupBy("block")
        .agg((F.min("root") < F.max("root")).alias("is_divided"))
        .filter("is_divided")
    )
    return lookup_join(with_roots, unconnected_blocks, ["block"], "left_semi")


@stored
def _find_cross_tile_edges(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Repartition blocks into homogeneous tiles and find edges by traversing the trees above those tiles."""
    # The smaller set of a matching pair has enough shared tokens to match a set of its own size.
    # Two sets that both fail this check can never match.
    has_enough_shared_tokens = col("reach") * (100 + percent) >= col("size") * (
        2 * percent
    )
    with_sort_keys = members.withColumns(
        {
            "can_lead": has_enough_shared_tokens.cast("int"),
            "crowd": when(col("root") != col("key"), col("root")).otherwise(-1),
        }
    )
    ordered = Timeline.of(
        with_sort_keys, ["block"], ["can_lead", "crowd", "size", "key"]
    )
    with_cumulative_weight = ordered.running_sum(
        "weight", col("reach") + SET_WEIGHT
    ).rows
    assignments = materialize(
        with_cumulative_weight.withColumn("tile", floor_div("weight", TILE_WEIGHT))
    )
    tiles = materialize(
        with_computed_columns(
            _tiles(assignments, sets),
            "bitmap array<bigint>, slack bigint",
            _compute_tile_signatures,
        )
    )
    leaves = assignments.groupBy("block", "tile").agg(
        *(F.min(name).alias(f"min_{name}") for name in ("size", "root")),
        *(
            F.max(name).alias(f"max_{name}")
            for name in ("size", "root", "reach", "can_lead")
        ),
    )
    signatures = tiles.select(
        "block", "tile", "bitmap", col("slack").alias("max_slack")
    )
    pairs = find_candidate_tile_pairs(
        leaves.join(signatures, ["block", "tile"]).withColumnRenamed("tile", "node"),
        percent,
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            tiles.select("block", "tile", "sets").toDF("block", side, f"{side}_sets"),
            ["block", side],
        )
    combined_sets = when(col("left") == col("right"), col("left_sets")).otherwise(
        concat("left_sets", "right_sets")
    )
    return _find_edges(pairs.select(combined_sets.alias("sets")), percent).distinct()


def find_candidate_tile_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Build trees over the numbered tile nodes and return the ``(block, left, right)`` pairs that cannot be pruned."""
    levels = [materialize(tiles)]
    max_node_id = levels[0].agg(F.max("node")).first()[0]
    while max_node_id >= CHILDREN_ABOVE_TILES ** len(levels):
        levels.append(materialize(_build_parent_nodes(levels[-1])))

    pairs = (
        levels[-1]
        .select("block", lit(0).alias("left"), lit(0).alias("right"))
        .distinct()
    )
    for level in reversed(levels):
        children = level.select(
            "block", floor_div("node", CHILDREN_ABOVE_TILES), struct(*level.columns)
        )
        for side, name in (("left", "a"), ("right", "b")):
            pairs = pairs.join(children.toDF("block", side, name), ["block", side])
        candidates = pairs.filter(
            (col("a.node") <= col("b.node")) & _may_link(col("a"), col("b"), percent)
        )
        pairs = materialize(
            candidates.select(
                "block", col("a.node").alias("left"), col("b.node").alias("right")
            )
        )
    return pairs


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    empty_bitmap = array_repeat(lit(0).cast("bigint"), MAX_BITMAP_BITS // 64)
    bitmap = aggregate(
        collect_list("bitmap"),
        empty_bitmap,
        lambda a, b: zip_with(a, b, lambda x, y: x.bitwiseOR(y)),
    )
    return nodes.groupBy(
        "block", floor_div("node", CHILDREN_ABOVE_TILES).alias("node")
    ).agg(
        *(F.min(name).alias(name) for name in nodes.columns if name.startswith("min_")),
        *(F.max(name).alias(name) for name in nodes.columns if name.startswith("max_")),
        bitmap.alias("bitmap"),
    )


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Return the candidate filter of `SignatureTree` as a column expression, for nodes above the tile level."""
    common_bit_counts = zip_with(
        a["bitmap"], b["bitmap"], lambda x, y: bit_count(x.bitwiseAND(y))
    )
    bitmap_bound = aggregate(
        common_bit_counts, least(a["max_slack"], b["max_slack"]), lambda acc, x: acc + x
    )
    max_overlap = least(bitmap_bound, a["max_reach"], b["max_reach"])
    return (
        (least(a["min_root"], b["min_root"]) < greatest(a["max_root"], b["max_root"]))
        & (a["max_can_lead"] + b["max_can_lead"] > 0)
        & (max_overlap * (100 + percent) >= (a["min_size"] + b["min_size"]) * percent)
        & (
            least(a["max_size"], b["max_size"]) * 100
            >= greatest(a["min_size"], b["min_size"]) * percent
        )
    )


def _compute_tile_signatures(tiles: pa.RecordBatch) -> list[pa.Array]:
    bitmaps, slacks = [], []
    for sets in tiles["sets"]:
        tokens = sets.values.field("tokens")
        set_idx = np.repeat(np.arange(len(tokens)), tokens.value_lengths().to_numpy())
        leaves = _TreeLevel.of_sets(
            set_idx, tokens.flatten().to_numpy(), sets.values.field("size").to_numpy()
        )
        bitmaps.append(np.bitwise_or.reduce(leaves.bitmaps).view(np.int64))
        slacks.append(leaves.slack.max())
    return [pa.array(bitmaps, pa.list_(pa.int64())), pa.array(slacks, pa.int64())]


class _TreeLevel(NamedTuple):
    """One tree level. ``reach`` is the maximum token count per set and ``slack`` the maximum bit collisions per set."""

    bitmaps: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    reach: np.ndarray
    slack: np.ndarray

    @classmethod
    def of_sets(
        cls,
        set_idx: np.ndarray,
        tokens: np.ndarray,
        sizes: np.ndarray,
        num_bits: int = MAX_BITMAP_BITS,
    ) -> _TreeLevel:
        bitmaps = np.zeros((len(sizes), num_bits // 64), dtype=np.uint64)
        bit_idx = tokens % num_bits
        np.bitwise_or.at(
            bitmaps.ravel(),
            set_idx * (num_bits // 64) + (bit_idx >> 6),
            (1 << (bit_idx & 63)).view(np.uint64),
        )
        token_counts = np.bincount(set_idx, minlength=len(sizes))
        return cls(
            bitmaps,
            sizes,
            sizes,
            token_counts,
            token_counts - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64),
        )

    def parents(self) -> _TreeLevel:
        group_starts = np.arange(0, len(self.bitmaps), FANOUT_WITHIN_TILES)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return _TreeLevel(
            *(
                reducer.reduceat(values, group_starts)
                for reducer, values in zip(reducers, self)
            )
        )


class SignatureTree:
    """A signature tree over the sets of one or two tiles. Each set carries the ``root`` of its known component."""

    def __init__(self, sets: pa.StructArray, percent: int) -> None:
        sets = sets.take(
            np.lexsort((sets.field("root").to_numpy(), sets.field("size").to_numpy()))
        )
        self._percent = percent
        self._roots = sets.field("root").to_numpy().copy()
        lengths = sets.field("tokens").value_lengths().to_numpy()
        sizes = sets.field("size").to_numpy()
        # Tokens unique to one set in this tree cannot add to an overlap. The rest get dense IDs to keep bitmaps small.
        token_ids = (
            sets.field("tokens").flatten().dictionary_encode().indices.to_numpy()
        )
        is_shared = np.bincount(token_ids) > 1
        set_idx = np.repeat(np.arange(len(sets)), lengths)[is_shared[token_ids]]
        self._tokens = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
        num_bits = (
            min(is_shared.sum(), 16 * lengths.max(), MAX_BITMAP_BITS) // 64 * 64 + 64
        )
        self._levels = [_TreeLevel.of_sets(set_idx, self._tokens, sizes, num_bits)]
        self._offsets = lengths_to_offsets(self._levels[0].reach)
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())
        self.verified = 0

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield root pairs that form a spanning forest of the similarity graph, so there are fewer edges than sets."""
        chunk_size = max(
            _CHUNK_WORDS // self._levels[0].bitmaps.shape[1], FANOUT_WITHIN_TILES**2
        )
        stack = [(len(self._levels) - 1, np.zeros((1, 2), dtype=np.int64))]
        while stack:
            depth, pairs = stack.pop()
            pairs = self._may_link(depth, pairs)
            if depth:
                children = self._children(depth, pairs)
                stack += [
                    (depth - 1, children[start : start + chunk_size])
                    for start in range(0, len(children), chunk_size)
                ]
                continue
            for left, right in pairs.tolist():
                left_root = self._roots[left]
                right_root = self._roots[right]
                if left_root != right_root and self._is_similar(left, right):
                    self._roots[self._roots == right_root] = left_root
                    yield left_root, right_root

    def _may_link(self, depth: int, pairs: np.ndarray) -> np.ndarray:
        nodes = self._levels[depth]
        leaf_starts = np.arange(0, len(self._roots), FANOUT_WITHIN_TILES**depth)
        min_root = np.minimum.reduceat(self._roots, leaf_starts)
        max_root = np.maximum.reduceat(self._roots, leaf_starts)
        pairs = pairs[
            (min_root[pairs].min(axis=1) < max_root[pairs].max(axis=1))
            & (
                nodes.max_size[pairs].min(axis=1) * 100
                >= nodes.min_size[pairs].max(axis=1) * self._percent
            )
        ]
        common_bit_counts = np.bitwise_count(
            nodes.bitmaps[pairs[:, 0]] & nodes.bitmaps[pairs[:, 1]]
        ).sum(axis=1, dtype=np.int64)
        max_overlap = np.minimum(
            common_bit_counts + nodes.slack[pairs].min(axis=1),
            nodes.reach[pairs].min(axis=1),
        )
        return pairs[self._suffices(max_overlap, nodes.min_size[pairs].sum(axis=1))]

    def _children(self, depth: int, pairs: np.ndarray) -> np.ndarray:
        child_offsets = np.stack(
            np.divmod(np.arange(FANOUT_WITHIN_TILES**2), FANOUT_WITHIN_TILES), axis=1
        )
        children = (pairs[:, None] * FANOUT_WITHIN_TILES + child_offsets).reshape(-1, 2)
        return children[
            (children[:, 0] <= children[:, 1])
            & (children[:, 1] < len(self._levels[depth - 1].bitmaps))
        ]

    def _is_similar(self, left: int, right: int) -> bool:
        self.verified += 1
        tokens = (
            self._tokens[self._offsets[leaf] : self._offsets[leaf + 1]]
            for leaf in (left, right)
        )
        sizes = self._levels[0].min_size
        return self._suffices(
            len(np.intersect1d(*tokens, assume_unique=True)), sizes[left] + sizes[right]
        )

    def _suffices(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return overlap * (100 + self._percent) >= size_sum * self._percent
