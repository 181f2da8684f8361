"""Churn prediction: the probability that a recently active listener has no listens in the next two weeks.

The model is a logistic regression trained on listener snapshots from several earlier dates whose labels are known by
the cutoff. The strongest predictor is the current inactivity period relative to the user's usual listening frequency.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tunelake.functions.events import is_paid, has_valid_time_and_fields
from tunelake.functions.time import DAY_MS, to_epoch_day, epoch_day
from tunelake.jobs import job
from tunelake.sources.export import read_listens
from tunelake.storage.scratch import materialize

RECENT_DAYS = 28
CHURN_DAYS = 14


def build_listener_snapshots(
    listens: DataFrame, snapshot_days: Sequence[int]
) -> DataFrame:
    """Build point-in-time features and a churn label for each ``as_of`` epoch day and recently active user."""
    before_label_end = col("ts") < (max(snapshot_days) + CHURN_DAYS) * DAY_MS
    days_ago = col("as_of") - col("day")
    is_past = days_ago >= 1
    snapshots = (
        listens.filter(has_valid_time_and_fields("user_id") & before_label_end)
        .groupBy("user_id", to_epoch_day("ts").alias("day"))
        .agg(count("*").alias("plays"), count_if(is_paid()).alias("paid_plays"))
        .withColumn("as_of", explode(lit(list(snapshot_days))))
        .groupBy("as_of", "user_id")
        .agg(
            F.min(when(is_past, days_ago)).alias("idle_days"),
            F.max(when(is_past, days_ago)).alias("known_days"),
            count_if(is_past).alias("active_days"),
            count_if(days_ago.between(1, RECENT_DAYS)).alias("recent_days"),
            *(
                F.sum(when(is_past, col(name))).alias(name)
                for name in ("plays", "paid_plays")
            ),
            (count_if(days_ago.between(1 - CHURN_DAYS, 0)) == 0).alias("churned"),
        )
        .filter(col("idle_days") <= RECENT_DAYS)
    )
    # Fraction of days active from first to last listen, smoothed by a week so a single visit doesn't give a high rate.
    activity_rate = col("active_days") / (col("known_days") - col("idle_days") + 1 + 7)
    features = array(
        log("idle_days"),
        log("known_days"),
        log(activity_rate),
        log1p(activity_rate * (col("idle_days") - 1)),
        log1p("recent_days"),
        log1p("plays"),
        col("paid_plays") / col("plays"),
    )
    return snapshots.select(
        "as_of", "user_id", "idle_days", "churned", features.alias("features")
    )


def score_churn(listens: DataFrame, cutoff: date, training_weeks: int = 4) -> DataFrame:
    """Return each recent listener's churn ``score`` and actual outcome, training only on listens before the cutoff.

    Features use a listener's full history. ``training_weeks`` limits the training set to that many of the latest
    weekly snapshots with known labels, each with at most one row per listener.
    """
    cutoff_day = epoch_day(cutoff)
    training_days = [
        cutoff_day - CHURN_DAYS - 7 * week for week in range(training_weeks)
    ]
    snapshots = materialize(
        build_listener_snapshots(listens, [cutoff_day, *training_days])
    ).withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("churned").cast("double"),
        }
    )
    training_set = snapshots.filter(col("as_of") < cutoff_day)
    scoring_set = snapshots.filter(col("as_of") == cutoff_day)

    num_examples, num_churned = training_set.agg(
        count("*"), count_if("churned")
    ).first()
    if 0 < num_churned < num_examples:
        scoring_set = (
            LogisticRegression(regParam=0.001, maxIter=30)
            .fit(training_set)
            .transform(scoring_set)
        )
        score = vector_to_array("probability")[1]
    else:
        score = lit((num_churned + 1) / (num_examples + 2))
    # Round for reproducibility: further digits depend on the order in which partitions are summed.
    return scoring_set.select(
        "user_id", "idle_days", "churned", F.round(score, 6).alias("score")
    )


@job
def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 10)
) -> DataFrame:
    """Predict each recent listener's churn probability for the two weeks starting at the cutoff date."""
    return score_churn(read_listens(spark, data_dir), cutoff)
