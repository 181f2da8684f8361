"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.support.exports import NEW_YEAR_MS
from tunelake.functions.time import is_on_dates
from tunelake.layers.calendar import Calendar
from tunelake.layers.fact import Dimensions, join_dimensions, plays
from tunelake.layers.users import build_user_dimension
from tunelake.operators.joins import lookup_join
from tunelake.reports.charts import weekly_charts
from tunelake.reports.sessions import summarize_sessions
from tunelake.reports.songs import successors
from tunelake.sources.export import read_events, read_listens
from tunelake.storage.scratch import materialize
from tunelake.storage.table import TableSpec


def get_final_plan(df) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering skew thresholds."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def listens(cluster, data_root):
    return read_listens(cluster, str(data_root / "sf0.01"))


def test_user_dimension_uses_one_shuffle_with_pushdown_and_column_pruning(listens):
    plan = get_final_plan(build_user_dimension(listens))
    assert plan.count("Exchange") == 1
    assert "IsNotNull(user_id)" in plan and "GreaterThanOrEqual(ts,0)" in plan
    assert "user_agent" not in plan


def test_session_summary_uses_one_shuffle(cluster, data_root):
    assert (
        get_final_plan(
            summarize_sessions(read_events(cluster, str(data_root / "sf0.01")))
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("chart", [weekly_charts, successors])
def test_charts_apply_window_group_limit_before_shuffle(listens, chart, monkeypatch):
    # Disable materialization so that all steps appear in a single plan.
    monkeypatch.setattr(f"{chart.__module__}.materialize", lambda df: df)
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_final_plan(chart(listens)).splitlines()
    )


def test_date_filter_is_pushed_down_to_scan(listens):
    assert f"GreaterThanOrEqual(ts,{NEW_YEAR_MS})" in get_final_plan(
        listens.filter(is_on_dates("ts", [date(2025, 1, 1), None]))
    )


def test_published_table_supports_partition_pruning(lake):
    spec = TableSpec("gold", "numbers", partition_by="digit")
    lake.store(spec, lake.spark.range(30).withColumn("digit", col("id") % 10))
    lake.publish(spec)
    assert "(1 paths)" in get_final_plan(
        lake.spark.table(lake.sql_name(spec)).filter("digit = 3")
    )


def make_skewed_names(session):
    """Return a DataFrame with a skewed ``name`` column in which a third of the values are '0'."""
    name_col = when(col("id") % 3 == 0, 0).otherwise(col("id") % 3000).cast("string")
    return session.range(90_000, numPartitions=8).withColumn("name", name_col)


def test_lookup_join_handles_skew_between_aggregations_on_join_key(cluster):
    df = make_skewed_names(cluster)
    joined_df = lookup_join(df, df.groupBy("name").count(), ["name"])
    assert "skew=true" in get_final_plan(joined_df)
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("name").agg(F.sum(col("id") * col("count")))
    )


def test_all_fact_joins_handle_skew_when_no_dimension_is_broadcast(cluster):
    def materialize_with_columns(df, *string_cols, **extra_cols):
        return materialize(
            df.withColumns({**dict.fromkeys(string_cols, col("name")), **extra_cols})
        )

    names_df = make_skewed_names(cluster).select("name").distinct()
    coordinate = col("name").cast("double")
    validity_cols = {
        "row_activation_date": lit(date(2025, 1, 1)),
        "row_expiration_date": lit(date(9999, 12, 31)),
    }
    dimensions = Dimensions(
        users=materialize_with_columns(
            names_df, "user_id", "user_key", **validity_cols
        ),
        locations=materialize_with_columns(
            names_df,
            "city",
            "state_code",
            "location_key",
            latitude=coordinate,
            longitude=coordinate,
        ),
        songs=materialize_with_columns(names_df, "title", "artist_name", "song_key"),
        artists=materialize_with_columns(names_df, "artist_key"),
        calendar=Calendar().rows(cluster),
    )
    ts = (
        NEW_YEAR_MS
        + 3_600_000 * col("name").cast("bigint")
        + pmod(xxhash64("id"), lit(3_600_000))
    )
    string_cols = ("user_id", "artist", "song", "city", "state")
    listens_df = materialize_with_columns(
        make_skewed_names(cluster), *string_cols, lat=coordinate, lon=coordinate, ts=ts
    )

    plan = get_final_plan(join_dimensions(plays(listens_df), dimensions))
    assert plan.count("Join(skew=true)") == 5
    assert "Broadcast" not in plan and "Cartesian" not in plan
