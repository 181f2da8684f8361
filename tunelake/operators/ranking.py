"""Top-N rankings and exact medians that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from tunelake.operators.joins import lookup_join
from tunelake.operators.timeline import Timeline
from tunelake.storage.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``position`` column.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so each task emits at most ``limit``
    rows per group. Another window over the same rows disables this optimization; join group totals afterwards.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number and materialize the result.

    ``order_by`` must list non-null integer or string columns that define a total order.
    """
    return materialize(
        Timeline.of(materialize(df), [], order_by).running_sum(output_col, lit(1)).rows
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact lower median of an integer column per group. Keys must be non-null.

    The lower median is the value at position ceiling(n / 2) among the n sorted non-null values.
    """
    histogram = materialize(
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("_size"))
    cumulative = (
        Timeline.of(histogram, keys, [value_col]).running_sum("_up_to", "count").rows
    )
    upper_half = lookup_join(cumulative, group_sizes, keys).filter(
        2 * col("_up_to") >= col("_size")
    )
    return upper_half.groupBy(*keys).agg(F.min(value_col).alias(output_col))
