"""Gold layer: a fact table at listen grain with foreign keys to five dimensions, and a denormalized wide view."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.events import known
from tunelake.functions.numbers import floor_to
from tunelake.functions.text import clean_artist
from tunelake.functions.time import HOUR_MS, to_utc_date, null_if_invalid_ms, to_second
from tunelake.layers.tables import DIMENSIONS, FACT, WIDE_FACT
from tunelake.operators.joins import broadcast_if_small, can_broadcast, period_join
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import BatchId
from tunelake.streaming.runner import start_stream

DIMENSION_KEYS = ("user_key", "artist_key", "song_key", "date_key", "location_key")

# Each dimension's join key, followed by the columns it contributes to the wide view.
_WIDE_VIEW_COLUMNS = {
    "artists": ("artist_key", "name"),
    "songs": ("song_key", "duration", "title"),
    "locations": ("location_key", "city", "state_code", "latitude", "longitude"),
    "users": ("user_key", "first_name", "last_name", "gender", "level", "user_id"),
    "calendar": ("date_key", "datetime", "day_of_month", "day_of_week"),
}

_WIDE_VIEW_SQL = """
    SELECT {hint} user_key, artist_key, song_key, date_key, location_key, fact.timestamp,
           users.first_name, users.last_name, users.gender, users.level, users.user_id,
           songs.duration AS song_duration, songs.title AS song_name,
           locations.city, locations.state_code AS state, locations.latitude, locations.longitude,
           calendar.datetime AS date_hour, calendar.day_of_month, calendar.day_of_week,
           artists.name AS artist_name
    FROM {{fact}} AS fact {joins}
"""


class Dimensions(NamedTuple):
    """The five dimension DataFrames, in the same order as `tables.DIMENSIONS`."""

    users: DataFrame
    locations: DataFrame
    songs: DataFrame
    artists: DataFrame
    calendar: DataFrame

    @classmethod
    def stored_in(cls, lake: Lakehouse) -> Dimensions:
        return cls(*map(lake.read, DIMENSIONS))


def plays(listens: DataFrame) -> DataFrame:
    """Filter raw or bronze listens to signed-in users and select the dimension join keys and event timestamp."""
    ts = null_if_invalid_ms("ts")
    return listens.filter(known("user_id")).select(
        "user_id",
        clean_artist("artist").alias("artist_name"),
        col("song").alias("title"),
        "city",
        col("state").alias("state_code"),
        col("lat").alias("latitude"),
        col("lon").alias("longitude"),
        timestamp_millis(floor_to(ts, HOUR_MS)).alias("datetime"),
        to_second(ts).alias("timestamp"),
        to_utc_date(ts).alias("date_part"),
    )


def join_user_version(
    df: DataFrame, users: DataFrame, date_column: str, *columns: str
) -> DataFrame:
    """Add columns from the user version valid on each row's date, using the latest if that day has several."""
    validity_columns = ("row_activation_date", "row_expiration_date")
    return period_join(
        df,
        users.select("user_id", *validity_columns, *columns),
        "user_id",
        date_column,
        *validity_columns,
    )


def join_dimensions(plays_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build facts from `plays`. Unmatched lookups yield null keys; multiple song or location matches fan out the row.

    All dimensions except the calendar grow with the data, so each is size-checked. It is broadcast if small enough,
    and otherwise uses a shuffle join that splits partitions skewed by popular songs or large cities.
    """
    song_join_keys = ["title", "artist_name"]
    location_join_keys = ["city", "state_code", "latitude", "longitude"]
    calendar, locations, songs, artists = broadcast_if_small(
        dimensions.calendar.select("datetime", "date_key"),
        dimensions.locations.select(*location_join_keys, "location_key"),
        dimensions.songs.select(*song_join_keys, "song_key"),
        dimensions.artists.select(col("name").alias("artist_name"), "artist_key"),
    )
    return (
        join_user_version(plays_df, dimensions.users, "date_part", "user_key")
        .join(calendar, "datetime", "left")
        .join(locations, location_join_keys, "left")
        .join(songs, song_join_keys, "left")
        .join(artists, "artist_name", "left")
        .select(*DIMENSION_KEYS, "timestamp", "date_part")
    )


def start_fact_stream(lake: Lakehouse, listens: DataFrame) -> StreamingQuery:
    """Stream listens into the fact table, joining each micro-batch to the current snapshot of the dimensions."""

    def write_batch(plays_df: DataFrame, batch_id: BatchId) -> None:
        lake.table(FACT).append(
            join_dimensions(plays_df, Dimensions.stored_in(lake)), batch_id
        )

    return start_stream(lake, FACT, plays(listens), write_batch)


def _build_wide_query(dimensions: Dimensions) -> str:
    """Build the view's SQL with a placeholder per table. Shuffle joins come first, while rows are still narrow."""
    projections = (
        getattr(dimensions, name).select(*columns)
        for name, columns in _WIDE_VIEW_COLUMNS.items()
    )
    broadcastable = dict(zip(_WIDE_VIEW_COLUMNS, can_broadcast(*projections)))
    broadcast_tables = ", ".join(filter(broadcastable.get, broadcastable))
    joins = (
        f"JOIN {{{name}}} AS {name} USING ({_WIDE_VIEW_COLUMNS[name][0]})"
        for name in sorted(broadcastable, key=broadcastable.get)
    )
    return _WIDE_VIEW_SQL.format(
        hint=f"/*+ BROADCAST({broadcast_tables}) */" if broadcast_tables else "",
        joins=" ".join(joins),
    )


def wide_fact(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join facts to their dimension attributes. Facts with a null key are dropped; duplicate dimension keys fan out."""
    return fact.sparkSession.sql(
        _build_wide_query(dimensions), fact=fact, **dimensions._asdict()
    )


def create_wide_view(lake: Lakehouse) -> DataFrame:
    """Create or replace `wide_fact` as a catalog view over the published fact and dimension tables."""
    table_names = dict(zip(Dimensions._fields, map(lake.sql_name, DIMENSIONS)))
    view_name = lake.sql_name(WIDE_FACT)
    query = _build_wide_query(Dimensions(*map(lake.spark.table, table_names.values())))
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS {query.format(fact=lake.sql_name(FACT), **table_names)}"
    )
    return lake.spark.table(view_name)
