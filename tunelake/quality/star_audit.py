"""Referential integrity checks between the fact table and its dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from tunelake.functions.events import known
from tunelake.functions.numbers import total
from tunelake.functions.text import clean_artist
from tunelake.jobs import job
from tunelake.layers.calendar import Calendar
from tunelake.layers.catalog import artist_dimension, song_dimension
from tunelake.layers.fact import DIMENSION_KEYS, Dimensions, plays
from tunelake.layers.tables import DIMENSIONS
from tunelake.layers.users import build_user_dimension
from tunelake.operators.joins import lookup_join, merge_counts, union_all
from tunelake.plans.star import StarInputs, build_star, load_star_from_export
from tunelake.sources.export import FIRST_LOAD_END, read_listens, split_by_load_date
from tunelake.storage.lakehouse import Lakehouse

_KEY_STATES = ("current", "outdated", "orphaned")


def compute_match_rates(fact: DataFrame, listens: DataFrame) -> DataFrame:
    """Compute daily unmatched fact row counts for each dimension and the join fan-out (fact rows per listen)."""
    fact_counts = fact.groupBy("date_part").agg(
        count("*").alias("fact_rows"),
        *(
            count_if(isnull(key)).alias(f"no_{key.removesuffix('_key')}")
            for key in DIMENSION_KEYS
        ),
        count_if(known(*DIMENSION_KEYS)).alias("complete_rows"),
    )
    listen_counts = plays(listens).groupBy("date_part").agg(count("*").alias("listens"))
    return merge_counts([listen_counts, fact_counts], "date_part").withColumn(
        "fan_out", try_divide("fact_rows", "listens")
    )


@job
def fact_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's unmatched keys and join fan-out per date."""
    fact, _ = load_star_from_export(spark, data_dir)
    return compute_match_rates(fact, read_listens(spark, data_dir))


def find_invalid_keys(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return null or duplicate surrogate keys in the dimensions, with the number of fact rows referencing each."""
    audited_dims = {
        "dim_users": (dimensions.users, "user_key"),
        "dim_songs": (dimensions.songs, "song_key"),
        "dim_artists": (dimensions.artists, "artist_key"),
        "dim_location": (dimensions.locations, "location_key"),
    }
    key_cols = ["dimension", "key_value"]
    dim_keys = union_all(
        df.select(lit(name), column).toDF(*key_cols)
        for name, (df, column) in audited_dims.items()
    )
    fact_keys = fact.select(
        *(col(column).alias(name) for name, (_, column) in audited_dims.items())
    ).unpivot([], None, *key_cols)
    return (
        dim_keys.groupBy(*key_cols)
        .agg(count("*").alias("dimension_rows"))
        .filter((col("dimension_rows") > 1) | isnull("key_value"))
        .join(
            fact_keys.groupBy(*key_cols).agg(count("*").alias("fact_rows")),
            key_cols,
            "left",
        )
        .fillna({"fact_rows": 0})
    )


@job
def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate surrogate keys, which cause dropped and duplicated rows in the wide view."""
    return find_invalid_keys(*load_star_from_export(spark, data_dir))


def count_unmatched_by_reason(
    listens: DataFrame, catalog: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count unmatched listens by dimension and reason.

    The reason 'escaped_artist' marks songs that are in the catalog under an artist name with quotes or backslashes.
    """
    day = col("date_part")
    time_reason = when(day.isNull(), "no_time")
    grouped_plays = plays(listens).groupBy(
        "artist_name",
        "title",
        time_reason.alias("dim_users"),
        time_reason.when(day < calendar.first_day, "before_calendar")
        .when(day > calendar.last_day, "after_calendar")
        .alias("dim_datetime"),
        when(~known("city", "state_code"), "no_place")
        .when(~known("latitude", "longitude"), "no_coordinates")
        .alias("dim_location"),
    )
    cleaned_artist = clean_artist("artist_name")
    titles = (
        song_dimension(catalog)
        .groupBy(cleaned_artist.alias("artist_name"), "title")
        .agg(bool_and(cleaned_artist != col("artist_name")).alias("is_escaped"))
    )
    artists = artist_dimension(catalog).select(
        col("name").alias("artist_name"), known("artist_key").alias("has_id")
    )
    artist_reason = when(isnull("artist_name"), "no_artist").when(
        isnull("has_id"), "unknown_artist"
    )
    song_reason = artist_reason.when(isnull("title"), "no_title").when(
        isnull("is_escaped"), "unknown_title"
    )
    return (
        lookup_join(
            lookup_join(
                grouped_plays.count(), titles, ["artist_name", "title"], "left"
            ),
            artists,
            ["artist_name"],
            "left",
        )
        .withColumn(
            "dim_artists", artist_reason.when(~col("has_id"), "artist_without_id")
        )
        .withColumn("dim_songs", song_reason.when(col("is_escaped"), "escaped_artist"))
        .unpivot("count", [spec.name for spec in DIMENSIONS], "dimension", "reason")
        .filter(known("reason"))
        .groupBy("dimension", "reason")
        .agg(F.sum("count").alias("listens"))
    )


@job
def fact_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down null fact keys by cause to show which fix would add the most listens to the wide view."""
    inputs = StarInputs.exported(spark, data_dir)
    return count_unmatched_by_reason(inputs.listens, inputs.catalog)


def count_stale_user_keys(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Count fact rows per date by user key state: current, outdated or orphaned.

    A key is outdated if its version is not effective on that date, and orphaned if it is no longer in the dimension.
    """
    day = col("date_part")
    is_nonempty_period = col("row_activation_date") < col("row_expiration_date")
    validity_periods = users.groupBy("user_key").agg(
        *(
            F.max(when(is_nonempty_period, col(name))).alias(name)
            for name in ("row_activation_date", "row_expiration_date")
        ),
        count("*").alias("versions"),
    )
    is_effective = (col("row_activation_date") <= day) & (
        day < col("row_expiration_date")
    )
    key_state = (
        when(is_effective, "current")
        .when(known("versions"), "outdated")
        .otherwise("orphaned")
    )
    return (
        lookup_join(
            fact.filter(known("user_key")).groupBy("date_part", "user_key").count(),
            validity_periods,
            ["user_key"],
            "left",
        )
        .groupBy("date_part")
        .agg(
            *(
                total(when(key_state == name, col("count"))).alias(f"{name}_rows")
                for name in _KEY_STATES
            )
        )
    )


@job
def fact_stale_keys(
    spark: SparkSession, data_dir: str, stored_until: date = FIRST_LOAD_END
) -> DataFrame:
    """Find dates that need a backfill because later listens changed the user history that stored facts reference."""
    inputs = StarInputs.exported(spark, data_dir)
    stored_listens, _ = split_by_load_date(inputs.listens, stored_until)
    fact, _ = build_star(
        Lakehouse.scratch(spark), inputs._replace(listens=stored_listens)
    )
    return count_stale_user_keys(fact, build_user_dimension(inputs.listens))
