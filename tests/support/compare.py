"""Helpers for comparing results with each other and with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return conn.sql(sql).to_arrow_table()


def _normalize_timestamps(result: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with all timestamp columns cast to timezone-naive UTC microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def _non_float_sort_key(row: tuple) -> tuple:
    return tuple(repr(value) for value in row if not isinstance(value, float))


def _float_sort_key(row: tuple) -> tuple:
    return tuple(
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    )


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted deterministically by value."""
    rows = zip(
        *(column.to_pylist() for column in _normalize_timestamps(result).columns)
    )
    return sorted(
        rows,
        key=lambda row: (
            _non_float_sort_key(row),
            [value is None for value in row],
            _float_sort_key(row),
        ),
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _normalize_timestamps(actual)
    expected = _normalize_timestamps(expected)
    assert (
        actual.schema == expected.schema
    ), f"columns are\n{actual.schema}\nand not\n{expected.schema}"
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        all(map(_values_match, *pair)) for pair in zip(actual_rows, expected_rows)
    ):
        actual_counts = Counter(map(repr, actual_rows))
        expected_counts = Counter(map(repr, expected_rows))
        extra = list(actual_counts - expected_counts)[:3]
        missing = list(expected_counts - actual_counts)[:3]
        raise AssertionError(
            f"{len(actual_rows)} rows, expected {len(expected_rows)}; extra: {extra}; missing: {missing}"
        )
