"""Find each item's most frequently co-occurring items with an exact, tiled sparse matrix product.

A self-join on basket would emit a number of rows quadratic in the basket size. Instead, items are partitioned into
blocks by frequency, so that most of a basket falls into a few blocks, and each task counts one pair of blocks (a
tile) in a fixed-size array. Tasks emit only each item's top pairs. Tiles of two high-frequency blocks have too many
baskets for one task, so they are sharded by basket and their partial counts are summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    least,
    pmod,
    row_number,
    sqrt,
    struct,
    xxhash64,
)

from tunelake.functions.numbers import floor_div
from tunelake.operators.joins import lookup_join, tiled_join
from tunelake.operators.kernels import (
    accumulate_cooccurrences,
    top_k_per_row,
    poisson_z_score,
)
from tunelake.operators.ranking import with_row_number, top_per_group
from tunelake.storage.scratch import materialize

BLOCK_ITEMS = 2048
SHARD_ENTRIES = 2_000_000

# Pair generation is split across tasks for baskets that span more blocks than this.
BLOCKS_PER_TASK = 4

# Maximum number of tile keys (16 bytes each) to broadcast.
MAX_BROADCAST_TILES = 4_000_000

# Maximum number of items to broadcast when joining to the pairs, which can be a thousand times as numerous.
MAX_BROADCAST_ITEMS = 1_000_000


def top_cooccurring_items(
    basket_items: DataFrame,
    k: int | None,
    min_support: int,
    block_size: int = BLOCK_ITEMS,
    entries_per_shard: int = SHARD_ENTRIES,
    chance_rate: float | None = None,
) -> DataFrame:
    """Return each item's top ``k`` co-occurring items, given distinct ``(basket, item)`` rows.

    The output has ``item``, ``position``, ``other``, ``shared``, both items' basket counts as ``baskets`` and
    ``other_baskets``, and ``strength``. Pairs are ranked by strength, with ties going to the smaller item. Strength
    is the co-occurrence count or, if ``chance_rate`` is set, its Poisson z-score scaled by 1000, where the expected
    count is ``chance_rate`` times the product of the two basket counts.

    If ``k`` is None, all pairs with positive strength are returned, without ``position``.
    """
    items = _assign_item_blocks(basket_items, min_support, block_size)
    shard_counts = items.groupBy("block").agg(
        ceil(F.sum("baskets") / entries_per_shard).alias("shards")
    )
    array_fields = (
        {"slots": "slot", "totals": "baskets"} if chance_rate else {"slots": "slot"}
    )
    basket_blocks = (
        basket_items.join(items, "item")
        .groupBy("basket", "block")
        .agg(collect_list(struct(*array_fields.values())).alias("items"))
        .select(
            "basket",
            "block",
            *(col("items")[field].alias(name) for name, field in array_fields.items()),
        )
    )
    pairs = build_pruned_block_pairs(
        materialize(lookup_join(basket_blocks, shard_counts, ["block"])), min_support
    )
    counts = materialize(
        _count_pairs_by_tile(pairs, k, min_support, block_size, chance_rate)
    )
    merged_counts = (
        counts.filter(~col("is_total"))
        .groupBy("code", "other_code")
        .agg(F.sum("shared").alias("shared"))
    )
    pairs = merged_counts.filter(col("shared") >= min_support).union(
        counts.filter("is_total").drop("is_total")
    )
    if k is None:
        pairs = pairs.union(pairs.select("other_code", "code", "shared"))

    item_lookup = items.select(
        (col("block") * block_size + col("slot")).alias("code"), "item", "baskets"
    )
    if items.count() <= MAX_BROADCAST_ITEMS:
        item_lookup = broadcast(item_lookup)
    decoded_pairs = pairs.join(
        item_lookup.toDF("other_code", "other", "other_baskets"), "other_code"
    )
    strength = col("shared")
    if chance_rate:
        strength = ceil(
            poisson_z_score(
                strength,
                sqrt(col("baskets") * 1.0 * col("other_baskets") * chance_rate),
            )
        )
    scored_pairs = lookup_join(decoded_pairs, item_lookup, ["code"]).withColumn(
        "strength", strength
    )
    output_cols = ("other", "shared", "baskets", "other_baskets", "strength")
    if k is None:
        return scored_pairs.filter(col("strength") > 0).select("item", *output_cols)
    top_pairs = top_per_group(scored_pairs, ["code"], [desc("strength"), "other"], k)
    return top_pairs.select("item", "position", *output_cols)


def build_block_pairs(basket_blocks: DataFrame) -> DataFrame:
    """Generate all block pairs within each basket. The join is salted because one account's plays may span every block."""
    other_blocks = basket_blocks.withColumnsRenamed(
        {name: f"other_{name}" for name in basket_blocks.columns if name != "basket"}
    )
    return tiled_join(basket_blocks, other_blocks, ["basket"], BLOCKS_PER_TASK).filter(
        col("block") <= col("other_block")
    )


def build_pruned_block_pairs(basket_blocks: DataFrame, min_support: int) -> DataFrame:
    """Run `build_block_pairs`, pruning tiles with too few baskets for any item pair to reach ``min_support``.

    Baskets are counted without their slot arrays, so the arrays of pruned tiles are never shuffled. If too many
    tiles remain to broadcast, the filter would itself shuffle the arrays, so all pairs are returned unpruned.
    """
    tile_keys = ["block", "other_block"]
    tile_sizes = (
        build_block_pairs(basket_blocks.select("basket", "block"))
        .groupBy(tile_keys)
        .count()
    )
    frequent_tiles = materialize(
        tile_sizes.filter(col("count") >= min_support).select(tile_keys)
    )
    pairs = build_block_pairs(basket_blocks)
    return (
        pairs.join(broadcast(frequent_tiles), tile_keys, "left_semi")
        if frequent_tiles.count() <= MAX_BROADCAST_TILES
        else pairs
    )


def _assign_item_blocks(
    basket_items: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Assign each item that meets ``min_support`` a block by frequency rank, and a slot in that block by item order."""
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    ranked = with_row_number(
        frequent_items.withColumn("rarity", -col("baskets")), ["rarity", "item"], "rank"
    )
    blocks = ranked.select(
        "item", "baskets", floor_div(col("rank") - 1, block_size).alias("block")
    )
    slot = row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    return blocks.withColumn("slot", slot.cast("smallint"))


def _count_pairs_by_tile(
    block_pairs: DataFrame,
    k: int | None,
    min_support: int,
    block_size: int,
    chance_rate: float | None,
) -> DataFrame:
    """Count co-occurrences per pair of item codes.

    Counts are partial for sharded tiles and final otherwise. If ``k`` is None, pairs are emitted in one direction only.
    """

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, other_block, num_shards, _ = (scalar.as_py() for scalar in key)
        counts = np.zeros((block_size, block_size), dtype=np.int32)
        totals = {
            prefix: np.zeros(block_size) for prefix in ("", "other_") if chance_rate
        }
        for batch in batches:
            accumulate_cooccurrences(counts, batch["slots"], batch["other_slots"])
            for prefix, slot_totals in totals.items():
                slot_totals[batch[f"{prefix}slots"].flatten()] = batch[
                    f"{prefix}totals"
                ].flatten()
        if block == other_block:
            counts = np.triu(counts) if k is None else counts
            np.fill_diagonal(counts, 0)
        slots, other_slots = np.divmod(
            np.flatnonzero(counts >= (min_support if num_shards == 1 else 1)),
            block_size,
        )
        pair_counts = strength = counts[slots, other_slots]
        if chance_rate:
            expected_counts = (
                totals[""][slots] * totals["other_"][other_slots] * chance_rate
            )
            strength = np.ceil(poisson_z_score(pair_counts, np.sqrt(expected_counts)))
        codes = (block * block_size + slots, other_block * block_size + other_slots)
        for code, other_code in (
            [codes] if block == other_block or k is None else [codes, codes[::-1]]
        ):
            selection = slice(None)
            if num_shards == 1:
                selection = (
                    strength > 0
                    if k is None
                    else top_k_per_row(code, other_code, strength, k)
                )
            columns = {
                "code": code[selection],
                "other_code": other_code[selection],
                "shared": pair_counts[selection],
            }
            yield pa.record_batch(
                columns | {"is_total": np.full(len(columns["code"]), num_shards == 1)}
            )

    return (
        block_pairs.withColumn("shards", least("shards", "other_shards"))
        .withColumn("shard", pmod(xxhash64("basket"), "shards"))
        .drop("basket", "other_shards")
        .groupBy("block", "other_block", "shards", "shard")
        .applyInArrow(
            count_tile, "code bigint, other_code bigint, shared int, is_total boolean"
        )
    )
