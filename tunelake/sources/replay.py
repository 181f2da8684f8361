"""Replay historical data to a streaming job in batches, in the original arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tunelake.session import run_concurrently
from tunelake.storage.scratch import create_scratch_folder

NUM_REPLAY_BATCHES = 3


class LandingDirectory:
    """A scratch directory used as a streaming file source.

    Each batch may contain any number of files but is published atomically. A run with the ``availableNow``
    trigger therefore processes it as a single micro-batch and never sees a later row before an earlier one.
    """

    def __init__(self, template_df: DataFrame) -> None:
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._folder = create_scratch_folder(self._spark)
        self._deliveries = 0
        self.pattern = f"{self._folder}/delivery-*"

    def deliver(self, rows: DataFrame) -> None:
        self._deliveries += 1
        staging_dir = self._folder / f"_delivery-{self._deliveries}"
        rows.write.parquet(str(staging_dir))
        staging_dir.rename(self._folder / f"delivery-{self._deliveries}")

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(self.pattern)


def instalments(
    rows: DataFrame, order: str = "kafka_timestamp", count: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into consecutive batches of roughly equal size by a non-null integer or timestamp column."""
    order_column = col(order)
    data_type = rows.schema[order].dataType
    probabilities = [i / count for i in range(1, count)]
    quantiles = rows.select(order_column.cast("double")).approxQuantile(
        order, probabilities, 0.01
    ) or [0.0] * len(probabilities)
    cutoff_filters = [
        lit(False),
        *(order_column <= lit(cutoff).try_cast(data_type) for cutoff in quantiles),
        lit(True),
    ]
    return [
        rows.filter(current & ~previous)
        for previous, current in pairwise(cutoff_filters)
    ]


def replay_tables(
    tables: Mapping[str, DataFrame],
    order: str = "kafka_timestamp",
    count: int = NUM_REPLAY_BATCHES,
) -> Iterator[dict[str, DataFrame]]:
    """Yield one stream per table after each batch lands. Run the job each time; it resumes from its checkpoint."""
    spark = next(iter(tables.values())).sparkSession
    landing_dirs = {name: LandingDirectory(rows) for name, rows in tables.items()}
    batches_per_table = run_concurrently(
        spark, *(partial(instalments, rows, order, count) for rows in tables.values())
    )
    for batches in zip(*batches_per_table):
        run_concurrently(
            spark,
            *(
                partial(landing_dir.deliver, rows)
                for landing_dir, rows in zip(landing_dirs.values(), batches)
            ),
        )
        yield {name: landing_dir.stream() for name, landing_dir in landing_dirs.items()}


def replay(
    rows: DataFrame, order: str = "kafka_timestamp", count: int = NUM_REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Replay a single table. See `replay_tables`."""
    return (streams["rows"] for streams in replay_tables({"rows": rows}, order, count))
