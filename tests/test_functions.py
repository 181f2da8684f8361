from __future__ import annotations

import hashlib
import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, unix_millis

from tests.support.exports import NEW_YEAR_MS, make_df
from tunelake.functions.geo import distance_km, is_valid_coordinate
from tunelake.functions.numbers import floor_div, parse_number
from tunelake.functions.text import clean_artist, normalize_text, surrogate_key
from tunelake.functions.time import (
    DAY_MS,
    format_timestamp,
    to_utc_date,
    null_if_invalid_ms,
    to_week_start,
    is_on_dates,
    to_second,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on column ``x`` maps each input to its expected value."""

    def assert_expression_results(expression, data_type, cases):
        input_df = make_df(spark, [(value,) for value in cases], x=data_type)
        assert dict(input_df.select("x", expression).collect()) == cases

    return assert_expression_results


def test_parse_number_accepts_only_finite_decimals(check):
    invalid_cases = dict.fromkeys(
        [
            "nan",
            "inf",
            "Infinity",
            "n/a",
            "1,5",
            "1d",
            "0x1p3",
            "\t1",
            "1\n",
            ".",
            "",
            "1e999",
            None,
        ]
    )
    check(
        parse_number("x"),
        "string",
        {"7": 7.0, " -.5 ": -0.5, "+1.2e+02": 120.0, **invalid_cases},
    )


def test_parse_number_truncates_to_integer_and_returns_null_on_overflow(check):
    check(
        parse_number("x", "int"),
        "string",
        {"3.9": 3, "-3.9": -3, "2147483647.5": 2**31 - 1, "2147483648": None},
    )
    check(
        parse_number("x", "bigint"),
        "string",
        {"3e9": 3 * 10**9, str(2**63): None, "-1e19": None},
    )


def test_floor_division_is_exact(check):
    check(
        floor_div("x", 1000),
        "bigint",
        {value: value // 1000 for value in (-1, 0, 999, 2**63 - 1)},
    )


def test_clean_artist_removes_quotes_before_double_backslashes(check):
    cases = {
        'A "B"': "A B",
        "a\\b": "a\\b",
        "a\\\\b": "ab",
        "a\\\\\\b": "a\\b",
        'a\\"\\b': "ab",
        None: None,
    }
    check(clean_artist("x"), "string", cases)


def test_normalize_text_changes_only_ascii_characters(check):
    check(
        normalize_text("x"),
        "string",
        {'  The  "B\\" ÉX ': "the b Éx", 'a " b': "a b", "a\t\tb": "a\t\tb"},
    )


def test_surrogate_key_skips_null_values(check):
    key = surrogate_key(lit("a"), "x", lit("c"))
    check(
        key,
        "string",
        {"b": hashlib.md5(b"a|b|c").hexdigest(), None: hashlib.md5(b"a|c").hexdigest()},
    )


def test_valid_timestamps_span_1970_to_9998(check):
    max_valid_ms = 253_370_764_799_999
    cases = {
        -1: None,
        0: date(1970, 1, 1),
        max_valid_ms: date(9998, 12, 31),
        max_valid_ms + 1: None,
    }
    check(to_utc_date(null_if_invalid_ms("x")), "bigint", cases)


def test_timestamps_use_utc_across_dst_transitions(check):
    cases = {
        1_730_611_800_999: "2024-11-03 05:30:00",
        1_730_615_400_000: "2024-11-03 06:30:00",
        1_741_487_400_000: "2025-03-09 02:30:00",
    }
    check(format_timestamp("x"), "bigint", cases)
    check(
        unix_millis(to_second("x")),
        "bigint",
        {millis: millis // 1000 * 1000 for millis in cases},
    )


def test_weeks_start_on_monday(check):
    monday_ms = NEW_YEAR_MS + 5 * DAY_MS
    check(
        to_week_start("x"),
        "bigint",
        {
            monday_ms - 1: date(2024, 12, 30),
            monday_ms: date(2025, 1, 6),
            0: date(1969, 12, 29),
        },
    )


def test_date_filter_matches_only_listed_dates(check):
    days = [date(2025, 1, day) for day in (1, 2, 4, 7, 8)]
    cases = {
        NEW_YEAR_MS + half_days * DAY_MS // 2: half_days // 2 + 1 in (1, 2, 4, 7, 8)
        for half_days in range(-2, 20)
    }
    check(is_on_dates("x", [*days, None]), "bigint", {**cases, None: True, -5: True})
    check(is_on_dates("x", days), "bigint", {**cases, -5: False})


def test_distance_km_returns_great_circle_distance(spark):
    coordinate_pairs = [
        (40.5, -75.25, 40.5, -75.25),
        (0.0, 0.0, 0.0, 90.0),
        (40.5, -75.25, -40.5, 104.75),
    ]
    pairs_df = make_df(
        spark, coordinate_pairs, a="double", b="double", c="double", d="double"
    )
    actual = [
        row[0] for row in pairs_df.select(distance_km("a", "b", "c", "d")).collect()
    ]
    assert actual == [
        0,
        pytest.approx(6371 * math.pi / 2),
        pytest.approx(6371 * math.pi),
    ]


def test_nan_and_out_of_range_coordinates_are_invalid(check):
    check(
        is_valid_coordinate(col("x").cast("double"), lit(0)),
        "string",
        {"90": True, "90.1": False, "NaN": False},
    )
