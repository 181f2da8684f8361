"""Join and union helpers that Spark does not provide out of the box."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tunelake.functions.numbers import total
from tunelake.operators.partitions import get_shuffle_partitions
from tunelake.operators.timeline import Timeline
from tunelake.storage.scratch import materialize

# Spark's broadcast threshold applies to compressed file size. The in-memory size may be this many times larger.
BROADCAST_EXPANSION = 12
MAX_BROADCAST_BYTES = 128 << 20

# All of a query's broadcasts are built concurrently on the driver heap.
BROADCASTS_PER_HEAP = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_counts(count_dfs: Iterable[DataFrame], key_col: str) -> DataFrame:
    """Merge DataFrames of counts by summing per key. Null keys form their own group, and missing counts are 0."""
    unioned = union_all(count_dfs)
    return unioned.groupBy(key_col).agg(
        *(total(name).alias(name) for name in unioned.columns if name != key_col)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a per-key lookup table. Join key types must match on both sides.

    Spark broadcasts the lookup table if its runtime size is small, and otherwise splits hot keys across tasks.
    However, it skips skew handling when a join shares its partitioning with an upstream or downstream aggregation.
    Adding the key hash as an extra join key gives the join its own partitioning without changing the result.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def can_broadcast(*dfs: DataFrame) -> list[bool]:
    """Return whether each materialized DataFrame is small enough to broadcast, based on its size as a hash table.

    Spark uses file size, which overestimates tables of hashed keys because they do not compress, and would shuffle
    the much larger side of the join as a result. All results are False if the session has broadcasts disabled.
    """
    get_conf = dfs[0].sparkSession.conf.get
    threshold = get_conf("spark.sql.autoBroadcastJoinThreshold")
    driver_memory = get_conf("spark.driver.memory", "1g")
    memory_budget = min(
        _parse_byte_size(driver_memory, "m") // BROADCASTS_PER_HEAP, MAX_BROADCAST_BYTES
    )
    max_bytes = min(
        BROADCAST_EXPANSION * _parse_byte_size(threshold, "b"), memory_budget
    )
    if max_bytes <= 0:
        return [False] * len(dfs)
    sizes = (
        df.select(lit(index).alias("place"), _estimate_size_bytes(df))
        for index, df in enumerate(dfs)
    )
    return [size <= max_bytes for _, size in sorted(union_all(sizes).collect())]


def _parse_byte_size(size: str, default_unit: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtpb]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)


def _estimate_size_bytes(df: DataFrame) -> Column:
    string_sizes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    return zeroifnull(F.sum(sum(string_sizes, lit(48 + 16 * len(df.columns))))).alias(
        "bytes"
    )


def broadcast_if_small(*dfs: DataFrame) -> list[DataFrame]:
    """Return the DataFrames, adding a broadcast hint to those that pass `can_broadcast`."""
    return [
        broadcast(df) if is_small else df
        for df, is_small in zip(dfs, can_broadcast(*dfs))
    ]


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Perform a salted many-to-many inner join, with about ``tile_rows`` left rows per salted key.

    Spark detects skew by input size, so it misses keys with few input rows but a large join fan-out.
    The left rows of such keys are salted into tiles, and the right rows are replicated to every tile.
    """
    tile_counts = left.groupBy(*keys).agg(ceil(count("*") / tile_rows).alias("_tiles"))
    salted = lookup_join(left, tile_counts, keys).withColumn(
        "_tile", pmod(xxhash64(*left.columns), "_tiles")
    )
    replicated = lookup_join(right, tile_counts, keys).withColumn(
        "_tile", explode(sequence(lit(0), col("_tiles") - 1))
    )
    join_keys = [*keys, "_tiles", "_tile"]
    # An explicit partition count stops AQE from coalescing the tiles because of their small input size.
    return (
        salted.repartition(get_shuffle_partitions(left), *join_keys)
        .join(replicated, join_keys)
        .drop("_tiles", "_tile")
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left anti join that treats null keys as equal."""
    right_keys = right.select(*(col(key).alias(f"_{key}") for key in keys))
    return left.join(
        right_keys, [col(key).eqNullSafe(col(f"_{key}")) for key in keys], "left_anti"
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the nearest right row with the same keys, added as the struct ``match`` (null if none).

    ``order_by`` lists the time column followed by tie-breakers, all present in both inputs. The match is the last
    right row at or before the left row's time or, with ``forward``, the first at or after it; ``strict`` excludes
    equal times. The struct contains the time column and ``value_cols``. Null keys match each other.

    Both inputs are unioned into one timeline, so the cost is a sort instead of a range join's per-key cross product.
    """
    time_col, *tie_breakers = order_by
    right_first = forward == strict
    candidates = right.select(
        *keys,
        *order_by,
        struct(time_col, *value_cols).alias("match"),
        lit(0).alias("_side"),
    )
    unioned = union_all(
        [left.withColumn("_side", lit(1 if right_first else -1)), candidates]
    )
    filled = Timeline.of(
        unioned, keys, [time_col, "_side", *tie_breakers]
    ).nearest_known("match", "match", ahead=forward)
    return filled.rows.filter(col("_side") != 0).drop("_side")


def period_join(
    df: DataFrame,
    periods: DataFrame,
    key_col: str,
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Left-join each row to its key's period where ``start_col <= date_col < end_col``. Periods must not overlap.

    Empty periods are dropped first, leaving at most one period per key and date. The range condition is evaluated
    once per distinct key and date. Rows are then equi-joined on both, which distributes a hot key across its dates.
    """
    active_periods = (
        df.select(key_col, date_col)
        .distinct()
        .join(periods.filter(col(start_col) < col(end_col)), key_col)
        .filter((col(start_col) <= col(date_col)) & (col(date_col) < col(end_col)))
    )
    return df.join(
        *broadcast_if_small(materialize(active_periods.drop(start_col, end_col))),
        [key_col, date_col],
        "left",
    )
