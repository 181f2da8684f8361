"""Check the shuffle and storage volumes of table loads using synthetic data."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, unix_millis

from tests.support.exports import NEW_YEAR_MS
from tunelake.layers.calendar import Calendar
from tunelake.layers.fact import Dimensions, create_wide_view, join_dimensions, plays
from tunelake.layers.tables import DIMENSIONS, FACT
from tunelake.operators.joins import can_broadcast
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import TableSpec
from tunelake.storage.upserts import append_unseen


@pytest.fixture
def tight_lake(spark):
    """Return a lakehouse whose session has a 32 KB auto-broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    return Lakehouse.scratch(session)


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return the total shuffle bytes written by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    assert stage_ids
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("held", [2000, 19_990])
def test_replayed_events_are_skipped_without_shuffling_payloads(tight_lake, held):
    payload = concat(*(md5(concat("id", lit(f" {part}"))) for part in range(10)))
    events = tight_lake.spark.range(20_000).select(
        lit(0).alias("kafka_partition"),
        col("id").alias("kafka_offset"),
        payload.alias("content"),
    )
    table = tight_lake.table(TableSpec("raw", "events", append_only=True))
    append_unseen(table, events.filter(col("kafka_offset") < held), None)
    assert (
        measure_shuffle_bytes(
            tight_lake.spark, lambda: append_unseen(table, events, None)
        )
        < 40 * 20_000
    )
    assert sorted(table.read().collect()) == events.collect()


def test_broadcast_size_is_limited_to_fraction_of_heap(spark, monkeypatch):
    dfs = spark.range(0), spark.range(10), spark.range(10_000)
    assert can_broadcast(*dfs) == [True, True, True]
    monkeypatch.setattr("tunelake.operators.joins.BROADCASTS_PER_HEAP", 1 << 20)
    assert can_broadcast(*dfs) == [True, True, False]


def make_star_schema(lake, num_plays):
    """Return plays and matching stored dimensions whose hashed keys push their files over the broadcast threshold."""

    def populate_columns(df, *string_columns, **extra_columns):
        entity_id = col("id") % 2000
        return df.withColumns(
            dict.fromkeys(string_columns, entity_id.cast("string")) | extra_columns
        ).drop("id")

    ids_df = lake.spark.range(2000)
    surrogate_key = md5(col("id").cast("string"))
    zero = lit(0.0)
    validity = {
        "row_activation_date": lit(date(2025, 1, 1)),
        "row_expiration_date": lit(date(9999, 12, 31)),
    }
    profile_columns = ("user_id", "first_name", "last_name", "gender", "level")
    dimensions = (
        populate_columns(
            ids_df.filter("id < 1800"),
            *profile_columns,
            user_key=surrogate_key,
            user_bucket=lit(0),
            **validity,
        ),
        populate_columns(
            ids_df,
            "city",
            "state_code",
            location_key=surrogate_key,
            latitude=zero,
            longitude=zero,
        ),
        populate_columns(
            ids_df, "title", "artist_name", song_key=surrogate_key, duration=zero
        ),
        populate_columns(ids_df, "name", artist_key=surrogate_key),
        Calendar().rows(lake.spark).filter(unix_millis("datetime") == NEW_YEAR_MS),
    )
    listen_columns = ("user_id", "artist", "song", "city", "state")
    listens = populate_columns(
        lake.spark.range(num_plays),
        *listen_columns,
        lat=zero,
        lon=zero,
        ts=lit(NEW_YEAR_MS),
    )
    return plays(listens), Dimensions(*map(lake.store, DIMENSIONS, dimensions))


def test_wide_view_avoids_shuffle_when_dimensions_fit_in_memory(tight_lake):
    tight_lake.store(FACT, join_dimensions(*make_star_schema(tight_lake, 20_000)))
    tight_lake.publish(FACT, *DIMENSIONS)
    view = create_wide_view(tight_lake)
    assert measure_shuffle_bytes(tight_lake.spark, view.collect) == 0
    assert view.filter("song_name = user_id AND artist_name = city").count() == 18_000


def test_join_dimensions_avoids_shuffle_when_dimensions_fit_in_memory(tight_lake):
    facts = join_dimensions(*make_star_schema(tight_lake, 20_000))
    assert measure_shuffle_bytes(tight_lake.spark, facts.collect) == 0
    assert (facts.count(), facts.dropna().count()) == (20_000, 18_000)


def test_stored_md5_digest_compresses_to_near_sixteen_bytes(lake):
    table = lake.table(TableSpec("bronze", "ids"))
    table.append(
        lake.spark.range(50_000).select(
            md5(col("id").cast("string")).alias("bronze_id")
        )
    )
    assert table.files().agg(F.sum("length")).first()[0] < 22 * 50_000
