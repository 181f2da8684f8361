"""Integer arithmetic and numeric string parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, pmod, when

# A decimal with optional sign, exponent and surrounding spaces. A plain cast would also accept 'nan', 'inf' and '1d'.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return column(value) - pmod(value, lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def truncate_to_integer(value: Column, data_type: str) -> Column:
    """Truncate a double to an ``int`` or ``bigint``, returning null on overflow."""
    # The cast alone would clamp exactly 2**63 to the maximum bigint.
    return when(value < 2.0**63, value.try_cast(data_type))


def parse_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse a decimal string as ``double``, ``int`` or ``bigint``, returning null on invalid input or overflow."""
    text = column(text)
    value = text.try_cast("double")
    is_number = text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf"))
    return when(
        is_number,
        value if data_type == "double" else truncate_to_integer(value, data_type),
    )


def is_in_integers(sql_expr: str, values: Iterable[int]) -> Column:
    """Build an IN predicate for a large list of integers. Unlike ``isin``, this needs only one JVM call."""
    in_list = ", ".join(map(str, values))
    return expr(f"{sql_expr} IN ({in_list})" if in_list else "false")


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
