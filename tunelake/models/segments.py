"""Segment listeners by play volume, listening frequency, artist diversity and share of paid plays."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tunelake.functions.events import is_paid, has_valid_time_and_fields
from tunelake.functions.time import to_epoch_day
from tunelake.jobs import job
from tunelake.sources.export import read_listens
from tunelake.storage.scratch import materialize

# In rare cases k-means produces an empty cluster. Training is then retried with the next seed.
SEEDS = range(5)


def _standardize_features(users: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    stats = users.agg(
        *(struct(F.mean(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    scaled = (
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(features, stats)
    )
    return array(*scaled)


def segment_listeners(listens: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each listener's activity metrics and k-means ``segment``."""
    users = materialize(
        listens.filter(has_valid_time_and_fields("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("plays"),
            count_distinct(to_epoch_day("ts")).alias("active_days"),
            count_distinct("artist").alias("artists"),
            (count_if(is_paid()) / count("*")).alias("paid_share"),
        )
    )
    num_clusters = min(users.drop("user_id").distinct().count(), num_segments)
    if num_clusters < 2:
        return users.withColumn("segment", lit(0))

    features = [
        log1p("plays"),
        log1p("active_days"),
        col("artists") / col("plays"),
        col("paid_share"),
    ]
    user_features = users.withColumn(
        "features", array_to_vector(_standardize_features(users, features))
    )
    for seed in SEEDS:
        model = KMeans(
            k=num_clusters, predictionCol="segment", maxIter=100, tol=0.005, seed=seed
        ).fit(user_features)
        if all(model.summary.clusterSizes):
            break
    return model.transform(user_features).drop("features")


@job
def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listeners into five segments."""
    return segment_listeners(read_listens(spark, data_dir))
