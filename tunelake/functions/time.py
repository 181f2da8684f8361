"""Convert epoch milliseconds to UTC dates and times arithmetically, independent of time zone settings."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    timestamp_add,
    timestamp_millis,
    trunc,
    when,
)

from tunelake.functions.numbers import column, floor_div, floor_to

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_day(day: date) -> int:
    """Return the number of days from 1970-01-01 to the given date."""
    return (day - date(1970, 1, 1)).days


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return epoch_day(day) * DAY_MS


def midnight_timestamp(day: date) -> Column:
    """Return the start of a UTC date as a timestamp literal."""
    return timestamp_millis(lit(midnight_ms(day)))


def is_valid_epoch_ms(millis: Column | str) -> Column:
    """Check whether a timestamp is in 1970-9998; null for null input. Year 9999 is reserved for open-ended periods."""
    return column(millis).between(0, midnight_ms(date(9999, 1, 1)) - 1)


def null_if_invalid_ms(millis: Column | str) -> Column:
    """Replace out-of-range epoch milliseconds with null."""
    return when(is_valid_epoch_ms(millis), column(millis))


def to_second(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to whole seconds."""
    return timestamp_millis(floor_to(millis, SECOND_MS))


def to_epoch_day(millis: Column | str) -> Column:
    """Convert epoch milliseconds to days since 1970-01-01."""
    return floor_div(millis, DAY_MS).cast("int")


def to_utc_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(to_epoch_day(millis))


def is_on_dates(millis: Column | str, dates: Collection[date | None]) -> Column:
    """Check whether a timestamp falls on one of the dates. A None entry matches null and invalid timestamps.

    Uses range predicates on the source column so that Parquet can skip row groups for other dates.
    """

    def build_range_predicate(epoch_days: list[int]) -> Column:
        if epoch_days[-1] - epoch_days[0] < len(epoch_days):
            return column(millis).between(
                epoch_days[0] * DAY_MS, (epoch_days[-1] + 1) * DAY_MS - 1
            )
        return build_range_predicate(
            epoch_days[: len(epoch_days) // 2]
        ) | build_range_predicate(epoch_days[len(epoch_days) // 2 :])

    epoch_days = sorted({epoch_day(day) for day in dates if day})
    matches_date = build_range_predicate(epoch_days) if epoch_days else lit(False)
    return (
        matches_date | column(millis).isNull() | ~is_valid_epoch_ms(millis)
        if None in dates
        else matches_date
    )


def to_week_start(millis: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(to_utc_date(millis), "week")


def format_timestamp(millis: Column | str) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", floor_div(millis, SECOND_MS), epoch).cast("string")
