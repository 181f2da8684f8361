"""The scheduled pipeline: incrementally load broker messages through the raw, bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tunelake.jobs import job
from tunelake.layers.bronze import load_bronze
from tunelake.layers.calendar import Calendar, extend_calendar, load_calendar
from tunelake.layers.catalog import load_artists, load_songs
from tunelake.layers.fact import create_wide_view, start_fact_stream
from tunelake.layers.locations import start_location_stream
from tunelake.layers.raw import (
    ensure_raw_tables,
    create_export_broker,
    ingest,
    log_progress,
    quarantine_failures,
)
from tunelake.layers.tables import (
    BRONZE,
    DIM_DATETIME,
    DIM_USERS,
    DIMENSIONS,
    FACT,
    RAW,
    WIDE_FACT,
)
from tunelake.layers.user_stream import start_user_stream
from tunelake.layers.users import load_users
from tunelake.operators.joins import union_all
from tunelake.schemas import LISTENS
from tunelake.session import run_concurrently
from tunelake.sources.broker import Broker
from tunelake.sources.delimited import read_catalog, read_state_codes
from tunelake.sources.export import read_table, table_path
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import cached
from tunelake.storage.upserts import append_unseen
from tunelake.streaming.runner import await_streams_or_raise

PUBLISHED_TABLES = (*RAW.values(), *BRONZE.values(), *DIMENSIONS, FACT)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a pipeline run. Without a broker, only data already in the raw tables is processed.

    ``grow_calendar`` extends the calendar to the latest listen, so every listen has a matching hour.
    ``clean_song_artists`` also matches songs whose artist names contain quotes. ``gate`` is a quality check called
    after the dimensions are updated; it can raise an error to abort the run before any facts are written.
    """

    catalog_path: str
    state_codes_path: str
    broker: Broker | None = None
    calendar: Calendar = Calendar()
    grow_calendar: bool = False
    clean_song_artists: bool = False
    gate: Callable[[Lakehouse], None] | None = None


def run_medallion(lake: Lakehouse, settings: RunSettings) -> None:
    """Bring every layer up to date. Handles both the initial load and incremental runs.

    Stages run sequentially, so facts are joined to dimensions that already reflect their listens.
    Rerunning after a failure at any point completes the load without duplicating rows.
    """
    lake.create_layers()
    if settings.broker:
        ingest(lake, settings.broker, follow_ups=[quarantine_failures, log_progress])
    ensure_raw_tables(lake)
    load_bronze(
        lake, {topic: lake.table(spec).read_stream() for topic, spec in RAW.items()}
    )
    listens = lake.table(BRONZE[LISTENS]).read_stream()
    _update_dimensions(lake, listens, settings)
    if settings.gate:
        settings.gate(lake)
    await_streams_or_raise(start_fact_stream(lake, listens))
    publish_layers(lake)


def publish_layers(lake: Lakehouse) -> None:
    """Register the current snapshot of each table, and the wide view, in the session catalog."""
    lake.publish(*PUBLISHED_TABLES)
    create_wide_view(lake)


def _update_dimensions(
    lake: Lakehouse, listens: DataFrame, settings: RunSettings
) -> None:
    state_codes = read_state_codes(lake.spark, settings.state_codes_path)
    with cached(read_catalog(lake.spark, settings.catalog_path)) as catalog:
        run_concurrently(
            lake.spark,
            partial(_update_users, lake, listens),
            lambda: await_streams_or_raise(
                start_location_stream(lake, listens, state_codes)
            ),
            partial(load_songs, lake, catalog, settings.clean_song_artists),
            partial(load_artists, lake, catalog),
            partial(_update_calendar, lake, settings),
        )


def _update_users(lake: Lakehouse, listens: DataFrame) -> None:
    """Update the user dimension, creating an empty table if necessary.

    The stream only creates the table on its first valid listen, but the fact load needs it for lookups.
    """
    await_streams_or_raise(start_user_stream(lake, listens))
    if not lake.table(DIM_USERS).exists():
        load_users(lake, lake.read(BRONZE[LISTENS]).limit(0))


def _update_calendar(lake: Lakehouse, settings: RunSettings) -> None:
    if not (settings.grow_calendar and lake.table(DIM_DATETIME).exists()):
        load_calendar(lake, settings.calendar)
    if settings.grow_calendar:
        extend_calendar(lake, lake.read(BRONZE[LISTENS]), settings.calendar)


def import_history(lake: Lakehouse, data_dir: str) -> None:
    """Append the raw tables in an export directory to the raw layer, skipping rows that already exist."""
    import_tasks = (
        partial(
            append_unseen,
            lake.table(spec),
            read_table(lake.spark, data_dir, topic),
            None,
        )
        for topic, spec in RAW.items()
    )
    run_concurrently(lake.spark, *import_tasks)


def count_rows(lake: Lakehouse) -> DataFrame:
    """Return the row count of each published table and the wide view, as seen through the session catalog."""
    return union_all(
        lake.spark.table(lake.sql_name(spec)).select(
            lit(spec.layer).alias("layer"),
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for spec in (*PUBLISHED_TABLES, WIDE_FACT)
    )


def run_on_history(spark: SparkSession, data_dir: str) -> tuple[Lakehouse, RunSettings]:
    """Run the initial load on exported raw tables and return the scratch lakehouse and the run settings."""
    lake = Lakehouse.scratch(spark)
    settings = RunSettings(
        table_path(data_dir, "song_catalog"), table_path(data_dir, "state_codes")
    )
    import_history(lake, data_dir)
    run_medallion(lake, settings)
    return lake, settings


@job
def medallion_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical data, run an incremental load for newer messages and return the full fact table."""
    lake, settings = run_on_history(spark, data_dir)
    run_medallion(lake, replace(settings, broker=create_export_broker(data_dir)))
    return lake.read(FACT)


@job
def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers from the historical data and return row counts for every table and the wide view."""
    lake, _ = run_on_history(spark, data_dir)
    return count_rows(lake)
