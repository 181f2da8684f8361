"""Streaming migrations: additive schema evolution and reloading after checkpoint loss."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tunelake.jobs import job
from tunelake.layers.bronze import start_bronze
from tunelake.layers.raw import ingest
from tunelake.layers.tables import BRONZE, RAW
from tunelake.schemas import EVENT_FIELDS, LISTENS, POSITION_COLUMNS
from tunelake.sources.broker import FileBroker
from tunelake.sources.export import (
    FIRST_LOAD_END,
    read_table,
    split_by_load_date,
    stream_table,
)
from tunelake.sources.replay import LandingDirectory
from tunelake.storage.lakehouse import Lakehouse
from tunelake.streaming.runner import await_streams_or_raise

LISTEN_FIELDS_WITH_DEVICE = {**EVENT_FIELDS[LISTENS], "device_type": "string"}


@job
def raw_schema_evolution(
    spark: SparkSession, data_dir: str, rollout: date = date(2025, 3, 29)
) -> DataFrame:
    """Add ``deviceType`` to the listen schema from the ``rollout`` date onwards.

    The raw table gains the column without rewriting any existing files.
    """
    lake = Lakehouse.scratch(spark)
    messages = read_table(spark, data_dir, "topic_messages")
    landing_dir = LandingDirectory(messages)
    pre_rollout, post_rollout = split_by_load_date(
        messages.filter(col("topic") == LISTENS), rollout, "msg_timestamp"
    )
    for batch, fields in (
        (pre_rollout, EVENT_FIELDS[LISTENS]),
        (post_rollout, LISTEN_FIELDS_WITH_DEVICE),
    ):
        landing_dir.deliver(batch)
        ingest(lake, FileBroker(landing_dir.pattern), {LISTENS: fields})
    return lake.read(RAW[LISTENS]).select(
        *POSITION_COLUMNS, "ts", "user_id", "artist", "song", "device_type"
    )


def reload_bronze(lake: Lakehouse, topic: str, raw_df: DataFrame, load_no: int) -> None:
    """Stream raw rows into bronze with a separate checkpoint, inserting only new ids, tagged with ``load_no``."""
    reload_lake = replace(
        lake, checkpoints=f"{lake.checkpoint(BRONZE[topic])}_load_{load_no}"
    )
    await_streams_or_raise(
        start_bronze(
            reload_lake,
            topic,
            raw_df.withColumn("load_no", lit(load_no)),
            keep_millis=True,
        )
    )


@job
def bronze_reload_upsert(
    spark: SparkSession,
    data_dir: str,
    lost_on: date = date(2025, 3, 1),
    reload_from: date = FIRST_LOAD_END,
) -> DataFrame:
    """Load bronze listens, simulate checkpoint loss and reload from an earlier date without creating duplicates."""
    lake = Lakehouse.scratch(spark)
    listens = stream_table(spark, data_dir, LISTENS)
    initial_listens, _ = split_by_load_date(listens, lost_on)
    _, replayed_listens = split_by_load_date(listens, reload_from)
    reload_bronze(lake, LISTENS, initial_listens, load_no=1)
    reload_bronze(lake, LISTENS, replayed_listens, load_no=2)
    return lake.read(BRONZE[LISTENS]).select(
        "bronze_id", *POSITION_COLUMNS, "user_id", "timestamp", "load_no"
    )
