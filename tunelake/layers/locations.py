"""Location dimension: distinct listen locations, enriched with state names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.events import known
from tunelake.functions.text import unknown_if_null, surrogate_key
from tunelake.layers.tables import DIM_LOCATION
from tunelake.operators.joins import null_safe_anti_join
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import BatchId
from tunelake.streaming.runner import start_stream

LOCATION_COLUMNS = ("state_code", "city", "zip", "latitude", "longitude")


def _places(listens: DataFrame) -> DataFrame:
    return (
        listens.filter(known("city", "state"))
        .select("state", "city", "zip", "lat", "lon")
        .toDF(*LOCATION_COLUMNS)
    )


def _enrich_locations(locations: DataFrame, state_codes: DataFrame) -> DataFrame:
    return locations.join(state_codes, "state_code", "left").select(
        *LOCATION_COLUMNS,
        coalesce("state_name", lit("NA")).alias("state_name"),
        surrogate_key("city", "state_code", unknown_if_null("zip")).alias(
            "location_key"
        ),
    )


def location_dimension(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return one row per distinct location and state code match. Rows differing only in coordinates share a key."""
    return _enrich_locations(_places(listens).distinct(), state_codes)


def start_location_stream(
    lake: Lakehouse,
    listens: DataFrame,
    state_codes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append new locations from a listen stream to the dimension table.

    Each micro-batch is deduplicated against the target table. Unlike streaming ``dropDuplicates``, this deduplicates
    high-traffic cities before the shuffle and remains correct if the checkpoint is lost.
    """
    table = lake.table(DIM_LOCATION)

    def write_batch(locations: DataFrame, batch_id: BatchId) -> None:
        new_locations = (
            null_safe_anti_join(locations.distinct(), table.read(), LOCATION_COLUMNS)
            if table.exists()
            else locations.distinct()
        )
        table.append(_enrich_locations(new_locations, state_codes), batch_id)

    return start_stream(lake, DIM_LOCATION, _places(listens), write_batch, every=every)
