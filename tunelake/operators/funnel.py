"""Ordered conversion funnels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lit

from tunelake.operators.joins import lookup_join, union_all
from tunelake.operators.ranking import lower_median
from tunelake.storage.scratch import materialize


def compute_funnel(
    steps: Mapping[str, DataFrame], key_col: str, time_col: str
) -> DataFrame:
    """Return one row per step with its ``users`` count, and the conversion rate and median wait from the previous step.

    A key reaches a step at its earliest event for that step that is strictly after it reached the previous step.
    ``time_col`` is in milliseconds. Each step is a join and a min aggregation, so a key's events are never sorted.
    """
    step_dfs: list[DataFrame] = []
    for step_no, events in enumerate(steps.values(), start=1):
        if step_dfs:
            previous_step = step_dfs[-1].select(key_col, col("at").alias("since"))
            events = lookup_join(events, previous_step, [key_col]).filter(
                col(time_col) > col("since")
            )
        else:
            events = events.withColumn("since", lit(None).cast("bigint"))
        first_events = events.groupBy(key_col, "since").agg(
            F.min(time_col).alias("at"), lit(step_no).alias("step_no")
        )
        step_dfs.append(materialize(first_events))

    wait_times = union_all(step_dfs).withColumn("wait", col("at") - col("since"))
    user_counts = wait_times.groupBy("step_no").agg(count("*").alias("users"))
    previous_counts = user_counts.select(
        (col("step_no") + 1).alias("step_no"), col("users").alias("entering")
    )
    step_no = col("id").cast("int")
    return (
        wait_times.sparkSession.range(1, len(steps) + 1, numPartitions=1)
        .select(
            step_no.alias("step_no"),
            element_at(lit(list(steps)), step_no).alias("step"),
        )
        .join(user_counts, "step_no", "left")
        .fillna({"users": 0})
        .join(previous_counts, "step_no", "left")
        .join(
            lower_median(wait_times, ["step_no"], "wait", "median_wait_ms"),
            "step_no",
            "left",
        )
        .select(
            "step_no",
            "step",
            "users",
            (col("users") / col("entering")).alias("conversion"),
            "median_wait_ms",
        )
    )
