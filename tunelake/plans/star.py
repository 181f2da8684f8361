"""Build the star schema from a table of listens: dimensions first, then the fact table, then the wide view."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tunelake.jobs import job
from tunelake.layers.calendar import Calendar, load_calendar
from tunelake.layers.catalog import read_exported_catalog, load_artists, load_songs
from tunelake.layers.fact import (
    Dimensions,
    create_wide_view,
    join_dimensions,
    plays,
    start_fact_stream,
    wide_fact,
)
from tunelake.layers.locations import location_dimension
from tunelake.layers.tables import DIM_LOCATION, DIMENSIONS, FACT
from tunelake.layers.users import load_users
from tunelake.schemas import LISTENS
from tunelake.session import run_concurrently
from tunelake.sources.delimited import read_state_codes
from tunelake.sources.export import read_listens, stream_table, table_path
from tunelake.storage.lakehouse import Lakehouse
from tunelake.streaming.runner import await_streams_or_raise


class StarInputs(NamedTuple):
    """Source DataFrames for the star schema."""

    listens: DataFrame
    catalog: DataFrame
    state_codes: DataFrame

    @classmethod
    def exported(cls, spark: SparkSession, data_dir: str) -> StarInputs:
        state_codes = read_state_codes(spark, table_path(data_dir, "state_codes"))
        return cls(
            read_listens(spark, data_dir),
            read_exported_catalog(spark, data_dir),
            state_codes,
        )


def load_dimensions(
    lake: Lakehouse, inputs: StarInputs, calendar: Calendar = Calendar()
) -> Dimensions:
    """Overwrite all five dimension tables concurrently."""
    dimensions = run_concurrently(
        lake.spark,
        partial(load_users, lake, inputs.listens, for_stream=False),
        partial(
            lake.store,
            DIM_LOCATION,
            location_dimension(inputs.listens, inputs.state_codes),
        ),
        partial(load_songs, lake, inputs.catalog),
        partial(load_artists, lake, inputs.catalog),
        partial(load_calendar, lake, calendar),
    )
    return Dimensions(*dimensions)


def build_star(lake: Lakehouse, inputs: StarInputs) -> tuple[DataFrame, Dimensions]:
    """Return the fact DataFrame and its dimensions. The dimensions are stored; the facts are evaluated lazily."""
    dimensions = load_dimensions(lake, inputs)
    return join_dimensions(plays(inputs.listens), dimensions), dimensions


def load_star_from_export(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Dimensions]:
    """Build the facts and dimensions from an export directory, for ad hoc reports."""
    return build_star(Lakehouse.scratch(spark), StarInputs.exported(spark, data_dir))


def load_wide_fact_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide view from an export directory, for ad hoc reports."""
    return wide_fact(*load_star_from_export(spark, data_dir))


def _materialize_star(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    load_dimensions(lake, StarInputs.exported(spark, data_dir))
    await_streams_or_raise(
        start_fact_stream(lake, stream_table(spark, data_dir, LISTENS))
    )
    return lake


@job
def fact_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions, stream the listens into the date-partitioned fact table and return it."""
    return _materialize_star(spark, data_dir).read(FACT)


@job
def wide_fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema, publish the wide reporting view over it and return the view's rows."""
    lake = _materialize_star(spark, data_dir)
    lake.publish(FACT, *DIMENSIONS)
    return create_wide_view(lake)
