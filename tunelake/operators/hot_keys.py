"""Detect hot keys with too many rows for one task and compute range boundaries for splitting them."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tunelake.functions.numbers import is_in_integers
from tunelake.operators.partitions import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.tunelake.minSliceRows"
MIN_SLICE_ROWS = 20_000
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 32

SLICE, IS_CUT = "_slice", "_is_cut"


@dataclass(frozen=True)
class SliceBoundaries:
    """Sampled boundaries that range-partition each hot key's rows into slices. A boundary is its slice's last row.

    ``is_hot`` is true for the rows of hot keys, and ``is_witness`` for at least one row in each of their slices.
    """

    is_hot: Column
    is_witness: Column
    _point: Column
    _sorted: Column
    _count: int

    def slice_up(self, df: DataFrame) -> DataFrame:
        """Add `SLICE` (the number of boundaries before the row) and `IS_CUT`. Both are null for non-hot keys."""
        slice_index = col(SLICE)
        sort_key = col("_point")
        df = df.withColumns(
            {SLICE: when(self.is_hot, 0), "_point": when(self.is_hot, self._point)}
        )
        # Unroll the binary search into one projection per step to use codegen; `aggregate` would be interpreted.
        for bit in reversed(range(self._count.bit_length())):
            probe_index = slice_index + (1 << bit)
            is_past_boundary = try_element_at(self._sorted, probe_index) < sort_key
            df = df.withColumn(
                SLICE, when(is_past_boundary, probe_index).otherwise(slice_index)
            )
        return df.withColumn(IS_CUT, get(self._sorted, slice_index) == sort_key).drop(
            "_point"
        )


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SliceBoundaries | None:
    """Compute slice boundaries for keys with more rows than an average shuffle partition, or None if there are none.

    Scans the input once and collects at most `SAMPLES_PER_SLICE` times `MAX_SLICES` rows, regardless of input size.
    """
    min_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
    )
    key_expr = f"xxhash64({', '.join(keys)})" if keys else "0"
    sort_keys_df = df.select(expr(key_expr).alias("_key"), *order_by)
    stride = min(SAMPLES_PER_SLICE, min_rows)
    sampled_df = sort_keys_df.sample(stride / min_rows, seed=0).withColumn(
        "_id", xxhash64(*sort_keys_df.columns)
    )
    sample_rows = sorted(
        _downsample(
            sampled_df, min(get_shuffle_partitions(df), MAX_SLICES), stride
        ).collect()
    )
    boundaries, representatives = [], []
    for _, group in groupby(sample_rows, itemgetter("_key")):
        *preceding_rows, last_row = group
        key_boundaries = sorted(set(preceding_rows[stride - 1 :: stride]) - {last_row})
        if key_boundaries:
            boundaries += key_boundaries
            representatives += [*key_boundaries, last_row]
    if not boundaries:
        return None

    return SliceBoundaries(
        is_hot=is_in_integers(key_expr, {row["_key"] for row in boundaries}),
        is_witness=is_in_integers(
            f"xxhash64({key_expr}, {', '.join(order_by)})",
            (row["_id"] for row in representatives),
        ),
        _point=struct(expr(key_expr).alias("_key"), *order_by),
        _sorted=from_json(
            lit(json.dumps([row.asDict() for row in boundaries])),
            ArrayType(sort_keys_df.schema),
        ),
        _count=len(boundaries),
    )


def _downsample(df: DataFrame, num_buckets: int, bucket_size: int) -> DataFrame:
    """Bucket rows by their ``_id`` hash and keep up to ``bucket_size`` of each, capping the sample without a count."""
    row_number = F.row_number().over(
        Window.partitionBy(pmod("_id", lit(num_buckets))).orderBy("_id")
    )
    return (
        df.withColumn("_turn", row_number)
        .filter(col("_turn") <= bucket_size)
        .drop("_turn")
    )
