"""Fault injection helpers for testing crash recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from tunelake.storage.paths import SharedPath

SIMULATED_CRASH_MESSAGE = "crash made up for the test"


@contextmanager
def crash_after_each_table() -> Iterator[set[str]]:
    """Simulate one crash per table, right after a write commits. Yield the set of tables affected so far."""
    original_rename = SharedPath.rename
    crashed_tables = set()

    def rename_then_fail(source: SharedPath, target: SharedPath) -> None:
        original_rename(source, target)
        table, is_load, _ = str(target).partition("/load=")
        if is_load and table not in crashed_tables:
            crashed_tables.add(table)
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)

    with patch.object(SharedPath, "rename", rename_then_fail):
        yield crashed_tables


def retry_until_done(run_job: Callable[[], object]) -> None:
    """Retry the job after each simulated crash, as a scheduler would."""
    while True:
        try:
            run_job()
            return
        except (RuntimeError, StreamingQueryException) as exc:
            if SIMULATED_CRASH_MESSAGE not in str(exc):
                raise
