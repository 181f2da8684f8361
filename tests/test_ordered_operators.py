"""Tests comparing skew-aware operators with standard window functions and brute-force implementations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from tests.support.compare import assert_results_equal, to_sorted_rows
from tests.support.exports import make_df
from tunelake.operators.hot_keys import (
    MIN_SLICE_ROWS_SETTING,
    SLICE,
    find_slice_boundaries,
)
from tunelake.operators.joins import asof_join, period_join, tiled_join
from tunelake.operators.ranking import lower_median, with_row_number
from tunelake.operators.timeline import Timeline

COLUMNS = {"key": "string", "time": "bigint", "id": "bigint", "value": "bigint"}


def make_skewed_rows(num_rows, seed, non_null_fraction=0.5):
    """Generate rows with two hot keys (one null), several low-frequency keys and many duplicate timestamps."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot"] * 6 + [None] * 5 + list("abcd")),
            rng.choice([5, 5, rng.randrange(-20, 20)]),
            row_id,
            rng.randrange(-9, 99) if rng.random() < non_null_fraction else None,
        )
        for row_id in range(num_rows)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("known_share", [0.5, 0.005])
def test_timeline_matches_standard_window_functions(slicing_spark, keys, known_share):
    df = make_df(slicing_spark, make_skewed_rows(1500, 1, known_share), **COLUMNS)
    assert find_slice_boundaries(df, keys, ["time", "id"])
    timeline = Timeline.of(df, keys, ["time", "id"])
    window = Window.partitionBy(*keys).orderBy("time", "id")
    cases = [
        (
            timeline.previous("x", "id", "value"),
            lag(struct("id", "value")).over(window),
        ),
        (timeline.following("x", "id"), lead(struct("id")).over(window)),
        (timeline.running_sum("x", "id"), F.sum("id").over(window)),
        (
            timeline.max_before("x", "value"),
            F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        (timeline.nearest_known("x", "value"), last("value", True).over(window)),
        (
            timeline.nearest_known("x", "value", ahead=True),
            first("value", True).over(window.rowsBetween(0, Window.unboundedFollowing)),
        ),
    ]
    for actual, expected_expr in cases:
        assert to_sorted_rows(actual.rows) == to_sorted_rows(
            df.withColumn("x", expected_expr)
        )


def test_timeline_operations_can_be_chained_in_any_order(slicing_spark):
    df = make_df(slicing_spark, make_skewed_rows(600, 2, 0.01), **COLUMNS)
    window = Window.partitionBy("key").orderBy("id")
    chained = (
        Timeline.of(df, ["key"], ["id"])
        .following("a", "id")
        .previous("b", "id")
        .nearest_known("c", "value")
    )
    expected_exprs = {
        "a": lead(struct("id")),
        "b": lag(struct("id")),
        "c": last("value", True),
    }
    assert to_sorted_rows(chained.rows) == to_sorted_rows(
        df.withColumns(
            {name: expr.over(window) for name, expr in expected_exprs.items()}
        )
    )


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    is_hot_key = col("id") % 3 == 0
    df = spark.range(600_000).select(
        when(is_hot_key, -1).otherwise(col("id") % 500).alias("key"), "id"
    )
    df = df.withColumn("time", lit(7))
    slice_counts_df = (
        find_slice_boundaries(df, ["key"], ["time", "id"])
        .slice_up(df)
        .groupBy("key", SLICE)
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 600_000 / 8 * 1.6
    assert slice_counts_df.filter((col("key") >= 0) & isnotnull(SLICE)).isEmpty()


def test_timeline_is_correct_with_thousands_of_slices(spark):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "10")
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    df = session.range(60_000).withColumn("key", col("id") % 3)
    timeline = Timeline.of(df, ["key"], ["id"]).previous("before", "id")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    running_sum_df = timeline.running_sum(
        "steps", col("id") - coalesce("before.id", "key")
    ).rows
    assert to_sorted_rows(
        running_sum_df.groupBy(col("id") - col("key") - col("steps")).count()
    ) == [(0, 60_000)]


def test_find_slice_boundaries_scans_once_and_caps_slices_at_task_count(slicing_spark):
    rows_read = slicing_spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = slicing_spark.range(50_000)
    boundaries = find_slice_boundaries(
        df.mapInArrow(count_rows_read, df.schema), [], ["id"]
    )
    assert rows_read.value == 50_000
    assert boundaries.slice_up(df).select(SLICE).distinct().count() == 8


def test_uniformly_distributed_keys_are_not_sliced(spark):
    assert (
        find_slice_boundaries(
            spark.range(600_000).withColumn("key", col("id") % 500), ["key"], ["id"]
        )
        is None
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force(slicing_spark, forward, strict):
    left_rows = make_skewed_rows(400, 3)
    right_rows = make_skewed_rows(40, 4)

    def find_match(key, time):
        direction = 1 if forward else -1
        candidates = [
            (right_time, row_id)
            for right_key, right_time, row_id, _ in right_rows
            if right_key == key and direction * (right_time - time) >= strict
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    input_dfs = (
        make_df(slicing_spark, rows, **COLUMNS) for rows in (left_rows, right_rows)
    )
    joined_df = asof_join(
        *input_dfs, ["key"], ["time", "id"], ["id"], forward=forward, strict=strict
    )
    assert sorted(joined_df.select("id", "match.id").collect()) == [
        (row[2], find_match(*row[:2])) for row in left_rows
    ]


def test_period_join_skips_empty_periods(spark):
    periods = [("a", 1, 3, "first"), ("a", 3, 3, "empty"), ("a", 3, 9, "last")]
    joined_df = period_join(
        make_df(
            spark,
            [("a", 0), ("a", 2), ("a", 3), ("a", 3), ("a", None), ("b", 2)],
            key="string",
            day="int",
        ),
        make_df(spark, periods, key="string", start="int", end="int", name="string"),
        *("key", "day", "start", "end"),
    )
    assert [name for *_, name in to_sorted_rows(joined_df)] == [
        None,
        "first",
        "last",
        "last",
        None,
        None,
    ]


def test_tiled_join_matches_standard_join(spark):
    left_df = make_df(spark, make_skewed_rows(100, 5) * 2, **COLUMNS)
    right_df = make_df(spark, make_skewed_rows(30, 6), **COLUMNS).select(
        "key", col("id").alias("other")
    )
    assert_results_equal(
        tiled_join(left_df, right_df, ["key"], tile_rows=7),
        left_df.join(right_df, "key"),
    )


def test_lower_median_matches_brute_force(slicing_spark):
    rows = [row for row in make_skewed_rows(900, 7) if row[0]] + [
        ("unknown", 0, 0, None),
        ("single", 0, 0, 4),
    ]
    values_by_key = {
        key: sorted(row[3] for row in rows if row[0] == key and row[3] is not None)
        for key, *_ in rows
    }
    medians_df = lower_median(
        make_df(slicing_spark, rows, **COLUMNS), ["key"], "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: values[(len(values) - 1) // 2]
        for key, values in values_by_key.items()
        if values
    }


def test_row_numbers_follow_unicode_code_point_order(slicing_spark):
    names = sorted(
        f"{prefix}{number}"
        for prefix in ("", "Z", "a", '"', "\\", "é", "ﬁ", "😀")
        for number in range(30)
    )
    numbered_df = with_row_number(
        make_df(slicing_spark, [(name,) for name in reversed(names)], name="string"),
        ["name"],
        "number",
    )
    assert dict(numbered_df.collect()) == {
        name: number for number, name in enumerate(names, 1)
    }
