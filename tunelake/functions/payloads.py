"""Strict parsing of JSON message payloads using only built-in functions.

`from_json` with a typed schema is too lenient in some cases and too strict in others, so payloads are preprocessed:

* All fields are parsed as strings, which accept any value, so a type mismatch cannot affect other fields. To
  distinguish "7" from 7 afterwards, a space is inserted after every quote that delimits a string. This does not
  change whether the payload is well-formed, and a parsed value starts with a space if and only if it was a string.
* The parser stops after the first value and ignores trailing content. To detect this, the payload is wrapped in an
  array and followed by a sentinel object, which is the second element only if the payload is exactly one value.

Select the parsed document as a separate column before accessing its fields so that it is parsed only once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    replace,
    size,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from tunelake.schemas import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# By default, the parser treats a valid payload as malformed if it is deeply nested or has a very long value.
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

# Convert escaped backslashes and quotes to Unicode escapes first, so that all remaining quotes are delimiters.
_STRING_MARKER_REPLACEMENTS = ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" '))
# SQL pattern and replacement arguments that strip the marker space from each string inside a nested value.
_STRING_UNMARK_ARGS = r"""r'" ((?:[^"\\]++|\\.)*+")', '"$1' """

# The sentinel object's only field. It cannot collide with payload fields, whose marked names start with a space.
_END_SENTINEL = "end"


def _parse(payload: Column | str, object_type: str) -> Column:
    text = try_validate_utf8(payload)
    for old, new in _STRING_MARKER_REPLACEMENTS:
        text = replace(text, lit(old), lit(new))
    wrapped_json = concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}'))
    return from_json(
        wrapped_json,
        f"items array<{object_type}>, error string",
        _STRICT_JSON_OPTIONS | _UNLIMITED_JSON_OPTIONS,
    )


def parse_fields(payload: Column | str, names: Iterable[str]) -> Column:
    """Parse the named top-level fields into a document for `field_value`. Duplicate keys keep the last value."""
    marked_schema = {f" {name}": "string" for name in names}
    return _parse(payload, f"struct<{to_ddl(marked_schema)}, `{_END_SENTINEL}` string>")


def parse_any_fields(payload: Column | str) -> Column:
    """Parse all top-level fields into a document for `field_names` and `field_types`."""
    return _parse(payload, "map<string, string>")


def extract_single_object(document: Column) -> Column:
    """Return the parsed object, or null unless the payload was exactly one well-formed UTF-8 JSON object."""
    items = document["items"]
    is_valid = (
        document["error"].isNull()
        & (size(items) == 2)
        & get(items, 1)[_END_SENTINEL].isNotNull()
    )
    return when(is_valid, get(items, 0))


def has_field(object_column: str, name: str) -> str:
    """Build a SQL predicate that checks the field exists in ``object_column`` and is not JSON null."""
    return f"{object_column}.` {name}` IS NOT NULL"


def field_value(object_column: str, name: str, data_type: str) -> str:
    """Build SQL that casts a field to ``data_type``, or null on mismatch. String fields keep other types as JSON text."""
    field_expr = f"{object_column}.` {name}`"
    if data_type == "string":
        return f"if(startswith({field_expr}, ' '), substr({field_expr}, 2), regexp_replace({field_expr}, {_STRING_UNMARK_ARGS}))"
    if data_type == "boolean":
        return f"CASE {field_expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
    # The parser returns a number that overflows a double as a quoted "Infinity".
    return f"""if(startswith({field_expr}, ' '), NULL, try_cast(btrim({field_expr}, '"') AS {data_type}))"""


def field_names(fields: Column) -> Column:
    """Return an object's field names in order, including duplicates."""
    return transform(map_keys(fields), lambda name: substr(name, lit(2)))


def field_types(fields: Column) -> Column:
    """Return the JSON type of each field, in the same order as `field_names`."""
    return transform(
        map_values(fields),
        lambda value: when(value.startswith(" "), "string")
        .when(value.isNull(), "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number"),
    )
