"""Skew-resistant window functions that stay parallel when one key holds a large share of the rows.

A window partitioned by user sorts all of a shared account's events in one task. A `Timeline` splits each hot key's
rows into consecutive slices and evaluates the window per slice. For lag and lead, each boundary row is duplicated
into the next slice. For running aggregates, each slice is combined with a prefix aggregate of the preceding slices.
Slice boundaries are chosen by sampling, but results are exact for any boundaries. Without hot keys, the plan is a
regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode_outer,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tunelake.functions.numbers import column
from tunelake.operators.hot_keys import (
    IS_CUT,
    SLICE,
    SliceBoundaries,
    find_slice_boundaries,
)
from tunelake.storage.scratch import materialize

_Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Window methods add a column; running aggregates reuse the preceding shuffle.

    The ordering columns must be non-null integers or strings that uniquely identify a row within its key. A null
    key is treated like any other key. Without keys, the rows are ordered globally.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _cuts: SliceBoundaries | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Create a timeline, eagerly detecting hot keys.

        ``df`` is read more than once, so materialize it first if it is expensive to compute.
        """
        boundaries = find_slice_boundaries(df, keys, order_by)
        return cls(
            boundaries.slice_up(df) if boundaries else df,
            tuple(keys),
            tuple(order_by),
            boundaries,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(SLICE, IS_CUT)

    def reduced_to(self, df: DataFrame) -> Timeline:
        """Return a timeline over ``df``, a filtered or aggregated version of these rows.

        Hot key detection is skipped if no key was hot before, since reducing the rows cannot create one.
        """
        return (
            Timeline.of(materialize(df), self._keys, self._order)
            if self._cuts
            else replace(self, _rows=df)
        )

    def with_column(self, name: str, value: Column) -> Timeline:
        return replace(self, _rows=self._rows.withColumn(name, value))

    def previous(self, name: str, *columns: str) -> Timeline:
        """Add a struct of ``columns`` from the previous row (lag); null for a key's first row."""
        return self._neighbour(name, lag(struct(*columns)), from_copy=False)

    def following(self, name: str, *columns: str) -> Timeline:
        """Add a struct of ``columns`` from the next row (lead); null for a key's last row."""
        return self._neighbour(name, lead(struct(*columns)), from_copy=True)

    def nearest_known(
        self, name: str, value: Column | str, ahead: bool = False
    ) -> Timeline:
        """Add ``value`` with its nulls forward-filled, or backward-filled if ``ahead`` is set."""
        slice_agg = partial(
            min_by if ahead else max_by,
            ord=when(isnotnull(value), struct(*self._order)),
        )
        return self._scan(
            name,
            column(value),
            partial(last, ignorenulls=True),
            slice_agg,
            coalesce,
            descending=ahead,
        )

    def running_sum(self, name: str, value: Column | str) -> Timeline:
        """Add the cumulative sum of a non-null value, including the current row."""
        return self._scan(
            name,
            column(value),
            F.sum,
            F.sum,
            lambda local, prefix: local + zeroifnull(prefix),
        )

    def max_before(self, name: str, value: Column | str) -> Timeline:
        """Add the running maximum, excluding the current row; null if there is no preceding value."""
        return self._scan(name, column(value), F.max, F.max, greatest, last_row=-1)

    @property
    def _group(self) -> tuple[str, ...]:
        return (*self._keys, SLICE) if self._cuts else self._keys

    def _neighbour(self, name: str, offset_expr: Column, from_copy: bool) -> Timeline:
        """Evaluate a lag or lead expression across slice boundaries.

        Each boundary row is duplicated into the next slice. Lag keeps the original and lead keeps the copy, since
        that is the row whose slice contains the required neighbour.
        """
        neighbour = offset_expr.over(
            Window.partitionBy(*self._group).orderBy(*self._order)
        )
        if not self._cuts:
            return self.with_column(name, neighbour)
        copy_index = col("_copy")
        df = (
            self._rows.withColumn(
                "_copy", explode_outer(when(col(IS_CUT), lit([0, 1])))
            )
            .withColumn(SLICE, col(SLICE) + zeroifnull(copy_index))
            .withColumn(name, neighbour)
            .filter(copy_index.isNull() | (copy_index == int(from_copy)))
        )
        if from_copy:
            df = df.withColumn(SLICE, col(SLICE) - zeroifnull(copy_index))
        return replace(self, _rows=df.drop("_copy"))

    def _scan(
        self,
        name: str,
        value: Column,
        window_agg: _Aggregate,
        slice_agg: _Aggregate,
        combine: Callable[[Column, Column], Column],
        last_row: int = 0,
        descending: bool = False,
    ) -> Timeline:
        def build_window(
            frame_end: int, keys: Sequence[str], order_by: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*keys).orderBy(
                *map(desc if descending else asc, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, frame_end)

        local_result = window_agg(value).over(
            build_window(last_row, self._group, self._order)
        )
        if not self._cuts:
            return self.with_column(name, local_result)

        # Small enough to broadcast: one row per hot key slice, so at most about 2 * `hot_keys.MAX_SLICES` rows.
        prefix_aggregates = (
            self._rows.filter(
                self._cuts.is_hot & (value.isNotNull() | self._cuts.is_witness)
            )
            .groupBy(*self._group)
            .agg(slice_agg(value).alias("_total"))
            .select(
                struct(*self._group).alias("_receiver"),
                window_agg(col("_total"))
                .over(build_window(-1, self._keys, [SLICE]))
                .alias("_carried"),
            )
        )
        df = (
            self._rows.withColumn(name, local_result)
            .join(
                broadcast(prefix_aggregates),
                struct(*self._group) == col("_receiver"),
                "left",
            )
            .withColumn(name, combine(col(name), col("_carried")))
        )
        return replace(self, _rows=df.drop("_receiver", "_carried"))
