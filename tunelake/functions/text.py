"""Column functions for string cleaning and surrogate key generation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

from tunelake.functions.numbers import column

UNKNOWN = "Unknown"


def unknown_if_null(text: Column | str) -> Column:
    """Replace nulls with 'Unknown'."""
    return coalesce(text, lit(UNKNOWN))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return when(column(text) != "", column(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or contains only spaces."""
    return coalesce(trim(text) == "", lit(True))


def clean_artist(name: Column | str) -> Column:
    """Strip CSV escaping artifacts from artist names: double quotes first, then double backslashes."""
    return replace(replace(name, lit('"')), lit("\\\\"))


def normalize_text(text: Column | str) -> Column:
    """Normalize text for matching: strip double quotes and backslashes, lowercase A-Z, collapse and trim spaces."""
    cleaned = translate(text, string.ascii_uppercase + '"\\', string.ascii_lowercase)
    return trim(regexp_replace(cleaned, " +", " "))


def surrogate_key(*columns: Column | str) -> Column:
    """Return the MD5 hex digest of the columns joined by '|'. Nulls are skipped along with their separator."""
    return md5(concat_ws("|", *columns))
