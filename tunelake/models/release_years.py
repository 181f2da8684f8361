"""Estimate release years from audio features such as loudness, which has increased over the decades."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    when,
)

from tunelake.jobs import job
from tunelake.layers.catalog import read_exported_catalog, song_dimension
from tunelake.storage.scratch import materialize

FIRST_YEAR, LAST_YEAR = 1900, 2025
FEATURES = ("duration", "key", "key_confidence", "loudness", "song_hotness", "tempo")


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _scale_feature(feature: str, quantiles: list[float]) -> Column:
    """Scale a feature to [-1, 1], clipping outliers and imputing missing values with the median."""
    if not quantiles or quantiles[0] == quantiles[-1]:
        return lit(0.0)
    low, median, high = quantiles
    # Halve before subtracting to avoid overflow, even for the largest doubles.
    return (_clamp(coalesce(feature, lit(median)), low, high) / 2 - median / 2) / (
        high / 2 - low / 2
    )


def estimate_years(songs: DataFrame) -> DataFrame:
    """Predict an ``estimated_year`` for each song id using ridge regression on the features and their squares.

    A hash split on song id marks about 3/16 of the songs as ``held_out`` from training, for evaluation.
    """
    known_year = F.max(when(col("year").between(FIRST_YEAR, LAST_YEAR), col("year")))
    songs = materialize(
        songs.filter(isnotnull("song_id"))
        .groupBy("song_id")
        .agg(
            known_year.alias("known_year"),
            *(F.max(name).alias(name) for name in FEATURES),
        )
        .withColumn("held_out", md5("song_id") < "3")
    )
    is_training_row = isnotnull("known_year") & ~col("held_out")
    year_quantiles, *feature_quantiles = songs.filter(is_training_row).approxQuantile(
        ["known_year", *FEATURES], [0.01, 0.5, 0.99], 0.0001
    )
    estimate = lit(None).cast("double")
    if year_quantiles:
        scaled = list(map(_scale_feature, FEATURES, feature_quantiles))
        songs = songs.withColumn(
            "features", array_to_vector(array(*scaled, *(x * x for x in scaled)))
        )
        songs = (
            LinearRegression(labelCol="known_year", regParam=0.05)
            .fit(songs.filter(is_training_row))
            .transform(songs)
        )
        estimate = _clamp(col("prediction"), FIRST_YEAR, LAST_YEAR)
    return songs.select(
        "song_id", "known_year", "held_out", estimate.alias("estimated_year")
    )


@job
def release_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the catalog's missing release years from the songs' audio features."""
    return estimate_years(song_dimension(read_exported_catalog(spark, data_dir)))
