"""Checks of HTTP methods, status codes and page transitions against the site specification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tunelake.functions.events import SESSION_COLUMNS, has_valid_time_and_fields
from tunelake.jobs import job
from tunelake.operators.timeline import Timeline
from tunelake.schemas import AUTHS, PAGE_VIEWS, POSITION_COLUMNS, STATUS_CHANGES
from tunelake.sources.export import read_events, read_table

# Expected HTTP method and status codes for each request type.
PAGE_REQUESTS = {
    "NextSong": ("PUT", [200]),
    "Login": ("PUT", [307, 401]),
    "Logout": ("PUT", [307, 401]),
    "Error": ("GET", [404]),
}
DEFAULT_PAGE_REQUEST = ("GET", [200])
AUTH_REQUESTS = {True: ("PUT", [307]), False: ("PUT", [401]), None: ("PUT", [307, 401])}
STATUS_CHANGE_REQUEST = ("PUT", [200])

# Expected page transition frequencies, as relative weights. Unlisted pages use the weights for Home.
NEXT_PAGE_WEIGHTS = {
    "Home": {
        "NextSong": 700,
        "Home": 100,
        "Logout": 50,
        "About": 50,
        "Settings": 50,
        "Error": 1,
    },
    "NextSong": {
        "NextSong": 800,
        "Home": 100,
        "Logout": 50,
        "Settings": 30,
        "Error": 1,
    },
    "Settings": {
        "NextSong": 400,
        "Home": 400,
        "Logout": 100,
        "Settings": 80,
        "Error": 1,
    },
    "Error": {"Home": 500, "NextSong": 300, "Settings": 100, "Error": 1},
    "Logout": {"Login": 999, "Error": 1},
    "Login": {"Home": 900, "Settings": 90, "Error": 1},
}


def _expected_request() -> Column:
    def build_request_struct(method: str, statuses: list[int]) -> Column:
        return struct(lit(method).alias("method"), lit(statuses).alias("statuses"))

    expected = when(
        col("topic") == STATUS_CHANGES, build_request_struct(*STATUS_CHANGE_REQUEST)
    )
    for success, rule in AUTH_REQUESTS.items():
        expected = expected.when(
            (col("topic") == AUTHS) & col("success").eqNullSafe(success),
            build_request_struct(*rule),
        )
    for page, rule in PAGE_REQUESTS.items():
        expected = expected.when(col("page") == page, build_request_struct(*rule))
    return expected.otherwise(build_request_struct(*DEFAULT_PAGE_REQUEST))


def count_violations(events: DataFrame) -> DataFrame:
    """Count events with an invalid or missing HTTP method or status per topic and page."""
    expected = _expected_request()
    bad_method = ~col("method").eqNullSafe(expected["method"])
    bad_status = isnull("status") | ~array_contains(expected["statuses"], col("status"))
    return events.groupBy("topic", "page").agg(
        count("*").alias("events"),
        count_if(bad_method).alias("bad_method"),
        count_if(bad_status).alias("bad_status"),
        count_if(bad_method | bad_status).alias("violations"),
    )


@job
def request_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events whose HTTP method or status violates the rule for their page or topic."""
    return count_violations(
        read_events(spark, data_dir, (PAGE_VIEWS, AUTHS, STATUS_CHANGES))
    )


def _expected_share() -> Column:
    def get_transition_share(page: str) -> Column:
        weights = NEXT_PAGE_WEIGHTS[page]
        weight = create_map(
            *(lit(part) for entry in weights.items() for part in entry)
        )[col("next_page")]
        return zeroifnull(weight) / sum(weights.values())

    page_cases = (
        when(col("page") == page, get_transition_share(page))
        for page in NEXT_PAGE_WEIGHTS
    )
    return coalesce(*page_cases, get_transition_share("Home"))


def count_transitions(page_views: DataFrame) -> DataFrame:
    """Count page transitions within sessions. Views with the same page and timestamp are deduplicated."""
    timeline = Timeline.of(
        page_views.filter(has_valid_time_and_fields(*SESSION_COLUMNS, "page")),
        SESSION_COLUMNS,
        ["ts", "page", *POSITION_COLUMNS],
    )
    transitions = timeline.previous("before", "ts", "page").rows.filter(
        col("before") != struct("ts", "page")
    )
    page_pairs = transitions.select("before.page", col("page").alias("next_page"))
    counts = page_pairs.groupBy("page", "next_page").agg(
        count("*").alias("transitions")
    )
    share = col("transitions") / F.sum("transitions").over(Window.partitionBy("page"))
    return counts.withColumns({"share": share, "expected_share": _expected_share()})


@job
def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed and expected share of each page transition."""
    return count_transitions(read_table(spark, data_dir, PAGE_VIEWS))
