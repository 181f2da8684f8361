"""Song and artist dimensions, fully refreshed from the catalog file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import md5

from tunelake.functions.events import known
from tunelake.functions.numbers import parse_number
from tunelake.functions.text import clean_artist, surrogate_key
from tunelake.layers.tables import DIM_ARTISTS, DIM_SONGS
from tunelake.sources.delimited import read_catalog
from tunelake.sources.export import table_path
from tunelake.storage.lakehouse import Lakehouse


def song_dimension(catalog: DataFrame) -> DataFrame:
    """Return typed catalog rows that have a title and an artist, adding a surrogate key. Duplicates are retained."""
    return catalog.filter(known("title", "artist_name")).select(
        "song_id",
        "title",
        "artist_name",
        parse_number("duration").alias("duration"),
        parse_number("key", "int").alias("key"),
        parse_number("key_confidence").alias("key_confidence"),
        parse_number("loudness").alias("loudness"),
        parse_number("song_hotttnesss").alias("song_hotness"),
        parse_number("tempo").alias("tempo"),
        parse_number("year", "int").alias("year"),
        surrogate_key("song_id").alias("song_key"),
    )


def artist_dimension(catalog: DataFrame) -> DataFrame:
    """Return one row per cleaned artist name, resolving conflicts by taking the maximum of each column."""
    return (
        catalog.filter(known("artist_name"))
        .groupBy(clean_artist("artist_name").alias("name"))
        .agg(
            F.max("artist_id").alias("artist_id"),
            F.max(parse_number("artist_latitude")).alias("latitude"),
            F.max(parse_number("artist_longitude")).alias("longitude"),
            F.max("artist_location").alias("location"),
        )
        .withColumn("artist_key", md5("artist_id"))
    )


def load_songs(
    lake: Lakehouse, catalog: DataFrame, clean_artists: bool = False
) -> DataFrame:
    """Overwrite the song dimension table.

    Facts join to songs on the cleaned artist name, so names containing quotes match only if ``clean_artists`` is set.
    """
    if clean_artists:
        catalog = catalog.withColumn("artist_name", clean_artist("artist_name"))
    return lake.store(DIM_SONGS, song_dimension(catalog))


def load_artists(lake: Lakehouse, catalog: DataFrame) -> DataFrame:
    """Overwrite the artist dimension table."""
    return lake.store(DIM_ARTISTS, artist_dimension(catalog))


def read_exported_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song catalog from an export directory."""
    return read_catalog(spark, table_path(data_dir, "song_catalog"))
