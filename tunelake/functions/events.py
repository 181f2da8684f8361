"""Event predicates and column expressions shared across jobs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tunelake.functions.time import DAY_MS, is_valid_epoch_ms

SONG_COLUMNS = ("artist", "song")
SESSION_COLUMNS = ("user_id", "session_id")


def known(*columns: str) -> Column:
    """Return whether all given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def has_valid_time_and_fields(*columns: str) -> Column:
    """Return whether the event has a valid timestamp and all given columns are non-null."""
    return (
        is_valid_epoch_ms("ts") & known(*columns)
        if columns
        else is_valid_epoch_ms("ts")
    )


def play_ms() -> Column:
    """Return the listen duration, or null if it is outside the plausible range of 1 ms to one day."""
    return when(col("duration").between(1, DAY_MS), col("duration"))


def is_paid() -> Column:
    """Return whether the subscription level is exactly 'paid'; false for null."""
    return col("level").eqNullSafe("paid")


def is_login() -> Column:
    """Return whether an auth event is a successful login, as opposed to a failure or a logout."""
    return col("success") & (col("auth") == "Logged In")


def is_subscription_change() -> Column:
    """Return whether a status change event is a subscription level change."""
    return col("status_change_type") == "subscription_change"


def is_level_transition(from_level: str, to_level: str) -> Column:
    """Return whether a status change moves the subscription from ``from_level`` to ``to_level``."""
    return (
        is_subscription_change()
        & (col("prev_level") == from_level)
        & (col("level") == to_level)
    )
