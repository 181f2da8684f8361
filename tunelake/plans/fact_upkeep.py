"""Fact table maintenance: compact small files, backfill late listens and resolve keys from a late-arriving catalog."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnull, lit

from tunelake.functions.events import known
from tunelake.functions.text import clean_artist
from tunelake.functions.time import to_utc_date, null_if_invalid_ms, is_on_dates
from tunelake.jobs import job
from tunelake.layers.catalog import read_exported_catalog, load_artists, load_songs
from tunelake.layers.fact import Dimensions, join_dimensions, plays
from tunelake.layers.tables import FACT
from tunelake.operators.joins import lookup_join, merge_counts
from tunelake.plans.star import StarInputs, build_star, load_dimensions
from tunelake.schemas import POSITION_COLUMNS
from tunelake.sources.export import FIRST_LOAD_END, read_listens, split_by_load_date
from tunelake.storage.compaction import compact, file_stats
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import TableSpec, in_partitions

LISTEN_FACT = TableSpec("gold", "fact_listen", partition_by="date_part")


def compact_fact(lake: Lakehouse) -> DataFrame:
    """Compact each date partition and return its row and distinct key counts, plus file counts before and after."""
    fact = lake.table(FACT)
    files_before = (
        compact(fact).select("partition", "files").toDF("date_part", "files_before")
    )
    files_after = (
        file_stats(fact).select("partition", "files").toDF("date_part", "files_after")
    )
    partition_stats = (
        fact.read()
        .groupBy("date_part")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("user_key").alias("user_keys"),
            count_distinct("song_key").alias("song_keys"),
        )
    )
    return merge_counts([partition_stats, files_before, files_after], "date_part")


def rebuild_dates(
    lake: Lakehouse, listens: DataFrame, dates: Collection[date | None]
) -> None:
    """Overwrite the fact partitions for ``dates`` by joining their listens to the stored dimensions.

    This is idempotent and leaves other partitions untouched. Do not pass listens that the fact stream has not
    processed yet, or it will append them again as duplicates.
    """
    plays_df = plays(listens.filter(is_on_dates("ts", dates)))
    lake.table(FACT).replace(
        dates, join_dimensions(plays_df, Dimensions.stored_in(lake))
    )


def backfill_fact(
    lake: Lakehouse, listens: DataFrame, late_listens: DataFrame
) -> set[date | None]:
    """Rebuild the partitions affected by ``late_listens`` from the full set of listens and return their dates."""
    affected_dates = lake.table(FACT).partitions_of(plays(late_listens))
    rebuild_dates(lake, listens, affected_dates)
    return affected_dates


@job
def fact_date_backfill(
    spark: SparkSession, data_dir: str, stored_until: date = FIRST_LOAD_END
) -> DataFrame:
    """Load the fact table up to ``stored_until``, backfill listens loaded later and compare row counts per date."""
    lake = Lakehouse.scratch(spark)
    inputs = StarInputs.exported(spark, data_dir)
    initial_listens, late_listens = split_by_load_date(inputs.listens, stored_until)
    initial_fact, _ = build_star(lake, inputs._replace(listens=initial_listens))
    fact_before = lake.store(FACT, initial_fact)

    load_dimensions(lake, inputs)
    rewritten_dates = backfill_fact(lake, inputs.listens, late_listens)

    counts_before = fact_before.groupBy("date_part").agg(
        count("*").alias("rows_before")
    )
    counts_after = (
        lake.read(FACT)
        .groupBy("date_part")
        .agg(
            count("*").alias("rows_after"),
            count_distinct("user_key").alias("user_keys"),
        )
    )
    comparison = merge_counts([counts_before, counts_after], "date_part")
    return comparison.withColumn(
        "rewritten", in_partitions("date_part", rewritten_dates)
    )


def _fill_catalog_keys(
    facts: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Fill in missing artist and song keys from the catalog dimensions.

    Artist names are cleaned on both sides of the join. If several songs match, the minimum key is used.
    """
    artist_keys = artists.select(
        col("name").alias("artist_name"), col("artist_key").alias("found_artist")
    )
    song_keys = songs.groupBy(
        clean_artist("artist_name").alias("artist_name"), "title"
    ).agg(F.min("song_key").alias("found_song"))
    joined = lookup_join(facts, song_keys, ["artist_name", "title"], "left").join(
        artist_keys, "artist_name", "left"
    )
    has_new_key = (isnull("artist_key") & known("found_artist")) | (
        isnull("song_key") & known("found_song")
    )
    return joined.withColumns(
        {
            "repaired": col("repaired") | (col("was_stored") & has_new_key),
            "artist_key": coalesce("artist_key", "found_artist"),
            "song_key": coalesce("song_key", "found_song"),
        }
    )


def upsert_listens(
    lake: Lakehouse, listens: DataFrame, catalog: DataFrame | None
) -> None:
    """Upsert exactly one fact row per listen: insert new Kafka positions and, given a catalog, fill in missing keys.

    Only the date partitions of these listens are rewritten. Existing rows that gain a key are marked ``repaired``.
    """
    null_key = lit(None).cast("string")
    incoming = listens.filter(known("user_id")).select(
        *POSITION_COLUMNS,
        "user_id",
        to_utc_date(null_if_invalid_ms("ts")).alias("date_part"),
        null_key.alias("artist_key"),
        null_key.alias("song_key"),
        lit(False).alias("repaired"),
        clean_artist("artist").alias("artist_name"),
        col("song").alias("title"),
    )
    dimensions = (
        None
        if catalog is None
        else (load_songs(lake, catalog), load_artists(lake, catalog))
    )

    def merge_facts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        inserts = updates.join(
            existing, list(POSITION_COLUMNS), "left_anti"
        ).withColumn("was_stored", lit(False))
        merged = existing.withColumn("was_stored", lit(True)).unionByName(inserts)
        return (
            _fill_catalog_keys(merged, *dimensions) if dimensions else merged
        ).select(updates.columns)

    lake.table(LISTEN_FACT).merge(incoming, merge_facts)


@job
def fact_listen_upsert(
    spark: SparkSession, data_dir: str, catalog_arrives: date = FIRST_LOAD_END
) -> DataFrame:
    """Load the initial listens without a catalog, then upsert all listens once the catalog is available."""
    lake = Lakehouse.scratch(spark)
    listens = read_listens(spark, data_dir)
    initial_listens, _ = split_by_load_date(listens, catalog_arrives)
    upsert_listens(lake, initial_listens, catalog=None)
    upsert_listens(lake, listens, read_exported_catalog(spark, data_dir))
    return lake.read(LISTEN_FACT).drop("artist_name", "title")
