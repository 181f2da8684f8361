"""Calendar dimension: one row per UTC hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    dayofyear,
    month,
    timestamp_seconds,
    year,
)

from tunelake.functions.time import DAY_MS, SECOND_MS, to_utc_date, midnight_ms
from tunelake.jobs import job
from tunelake.layers.tables import DIM_DATETIME
from tunelake.sources.export import read_listens
from tunelake.storage.lakehouse import Lakehouse

HOUR_SECONDS = 3600

# Timestamps on or after this date are treated as invalid and do not extend the calendar.
HORIZON = date(2100, 1, 1)


@dataclass(frozen=True)
class Calendar:
    """Calendar configuration: an inclusive date range and the days of the week (1 = Sunday) flagged as weekend.

    The default weekend is Friday and Saturday; use ``(7, 1)`` for Saturday and Sunday.
    """

    first_day: date = date(2018, 10, 1)
    last_day: date = date(2025, 3, 31)
    weekend: Sequence[int] = (6, 7)

    @property
    def end_key(self) -> int:
        """The exclusive upper bound of ``date_key``: the first hour after ``last_day``."""
        return _end_of_day_seconds(midnight_ms(self.last_day))

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.hours(spark, midnight_ms(self.first_day) // SECOND_MS, self.end_key)

    def hours(self, spark: SparkSession, start_key: int, end_key: int) -> DataFrame:
        """Generate hourly rows from ``start_key`` (inclusive) to ``end_key`` (exclusive), both in epoch seconds."""
        day = to_utc_date(col("id") * SECOND_MS)
        return spark.range(start_key, end_key, HOUR_SECONDS, numPartitions=1).select(
            col("id").alias("date_key"),
            timestamp_seconds("id").alias("datetime"),
            dayofweek(day).alias("day_of_week"),
            dayofmonth(day).alias("day_of_month"),
            dayofyear(day).alias("day_of_year"),
            month(day).alias("month"),
            year(day).alias("year"),
            dayofweek(day).isin(*self.weekend).alias("weekend_flag"),
        )


def _end_of_day_seconds(millis: int) -> int:
    return (millis // DAY_MS + 1) * DAY_MS // SECOND_MS


def load_calendar(lake: Lakehouse, calendar: Calendar = Calendar()) -> DataFrame:
    """Overwrite the calendar dimension table."""
    return lake.store(DIM_DATETIME, calendar.rows(lake.spark))


def extend_calendar(
    lake: Lakehouse, listens: DataFrame, calendar: Calendar = Calendar()
) -> None:
    """Append hourly rows to extend the calendar table through the end of the latest listen's day."""
    table = lake.table(DIM_DATETIME)
    next_key = table.read().agg(F.max("date_key")).first()[0] + HOUR_SECONDS
    uncovered_listens = listens.filter(
        col("ts").between(next_key * SECOND_MS, midnight_ms(HORIZON) - 1)
    )
    max_ts = uncovered_listens.agg(F.max("ts")).first()[0]
    if max_ts is not None:
        table.append(calendar.hours(lake.spark, next_key, _end_of_day_seconds(max_ts)))


@job
def calendar_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar extended to the latest listen, so that the wide view does not drop recent listens."""
    lake = Lakehouse.scratch(spark)
    calendar = Calendar()
    load_calendar(lake, calendar)
    extend_calendar(lake, read_listens(spark, data_dir), calendar)
    return lake.read(DIM_DATETIME).withColumn(
        "added", col("date_key") >= calendar.end_key
    )
