"""Forecast hourly play counts from daily and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    least,
    lit,
    percentile,
    timestamp_millis,
    try_divide,
    when,
    zeroifnull,
)

from tunelake.functions.numbers import floor_div
from tunelake.functions.time import HOUR_MS, midnight_ms
from tunelake.jobs import job
from tunelake.sources.export import read_listens

HOURS_PER_WEEK = 7 * 24
HALF_LIFE_DAYS = 14


def forecast_week(listens: DataFrame, first_day: date, week_start: date) -> DataFrame:
    """Return the ``actual``, ``last_week`` and ``forecast`` play counts for the 168 hours from ``week_start``.

    The forecast is the mean volume for the hour of day, multiplied by day-of-week and recent-level factors, all fitted
    on data from ``first_day`` up to ``week_start``. Spikes are capped at the 90th percentile for their hour of day.
    """
    start_hour = midnight_ms(first_day) // HOUR_MS
    split_hour = midnight_ms(week_start) // HOUR_MS
    end_hour = split_hour + HOURS_PER_WEEK
    hour = col("hour")
    hourly_counts = (
        listens.filter(col("ts").between(start_hour * HOUR_MS, end_hour * HOUR_MS - 1))
        .groupBy(floor_div("ts", HOUR_MS).alias("hour"))
        .agg(count("*").alias("actual"))
    )
    # From here on there is one row per hour of the period, regardless of the number of listens.
    hours = listens.sparkSession.range(start_hour, end_hour, numPartitions=1).toDF(
        "hour"
    )
    series = hours.join(hourly_counts, "hour", "left").fillna(0)

    def training_mean(*partition_cols: Column, weight: Column | None = None) -> Column:
        training_weight = when(
            hour < split_hour, lit(1.0) if weight is None else weight
        )
        window = Window.partitionBy(*partition_cols)
        return F.sum(training_weight * col("calm")).over(window) / F.sum(
            training_weight
        ).over(window)

    outlier_cap = percentile(when(hour < split_hour, col("actual")), 0.9).over(
        Window.partitionBy(hour % 24)
    )
    weekday_factor = try_divide(training_mean(floor_div(hour, 24) % 7), training_mean())
    level_factor = try_divide(
        training_mean(
            weight=F.pow(0.5, floor_div(split_hour - 1 - hour, 24) / HALF_LIFE_DAYS)
        ),
        training_mean(),
    )
    return (
        series.withColumn("calm", least("actual", outlier_cap))
        .withColumn(
            "forecast",
            zeroifnull(training_mean(hour % 24) * weekday_factor * level_factor),
        )
        .withColumn(
            "last_week",
            lag("actual").over(Window.partitionBy(hour % HOURS_PER_WEEK).orderBy(hour)),
        )
        .filter(hour >= split_hour)
        .select(
            timestamp_millis(hour * HOUR_MS).alias("hour_start"),
            "actual",
            "last_week",
            "forecast",
        )
    )


@job
def listen_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    week_start: date = date(2025, 3, 17),
) -> DataFrame:
    """Forecast one week of hourly play counts from the preceding weeks."""
    return forecast_week(read_listens(spark, data_dir), first_day, week_start)
