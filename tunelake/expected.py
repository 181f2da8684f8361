"""Reference SQL that defines each job's expected output, for validating results against a second engine.

Each package's ``sql`` directory contains one DuckDB query per result. The queries read views named after the tables
in an export directory and favor obvious correctness over scalability. An ``{other}`` placeholder expands to the
query with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load the named query as a single statement, recursively expanding placeholders into subqueries."""
    return re.sub(
        r"\{(\w+)\}",
        lambda match: f"(\n{load_expected_sql(match[1])})",
        _SQL_FILES[name].read_text(),
    )
