"""Row-level event validation rules and routing to accepted and quarantine tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, unix_millis, when

from tunelake.functions.events import play_ms
from tunelake.functions.geo import is_valid_coordinate
from tunelake.functions.text import is_blank
from tunelake.functions.time import HOUR_MS, null_if_invalid_ms
from tunelake.jobs import job
from tunelake.layers.bronze import to_bronze
from tunelake.schemas import LISTENS, POSITION_COLUMNS, TOPICS
from tunelake.sources.export import stream_table, union_topics
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.table import BatchId, TableSpec
from tunelake.streaming.runner import await_streams_or_raise, start_stream

ACCEPTED = {topic: TableSpec("bronze", f"{topic}_accepted") for topic in TOPICS}
REJECTED = {topic: TableSpec("bronze", f"{topic}_quarantine") for topic in TOPICS}


def get_validation_rules(topic: str) -> dict[str, Column]:
    """Return a topic's validation rules by name. Each condition is true when the rule is violated."""
    ts = null_if_invalid_ms("ts")
    common_rules = {
        "bad_ts": ts.isNull(),
        "future_ts": ts - unix_millis("kafka_timestamp") > HOUR_MS,
        "no_user": is_blank("user_id"),
        "no_session": is_blank("session_id"),
        "bad_level": isnull("level") | ~col("level").isin("free", "paid"),
        "bad_coordinates": ~is_valid_coordinate("lat", "lon"),
    }
    return (
        {**common_rules, "bad_duration": play_ms().isNull()}
        if topic == LISTENS
        else common_rules
    )


def reasons(topic: str) -> Column:
    """Return the comma-separated names of the rules an event violates, or an empty string if it is valid."""
    return concat_ws(
        ",",
        *(
            when(is_violated, name)
            for name, is_violated in get_validation_rules(topic).items()
        ),
    )


def validate(lake: Lakehouse, raw_streams: Mapping[str, DataFrame]) -> None:
    """Stream valid raw events to the accepted bronze tables and quarantine invalid ones with all their columns."""

    def route_batch(topic: str, batch_df: DataFrame, batch_id: BatchId) -> None:
        is_valid = col("reasons") == ""
        lake.table(ACCEPTED[topic]).append(
            to_bronze(batch_df.filter(is_valid).drop("reasons")), batch_id
        )
        lake.table(REJECTED[topic]).append(batch_df.filter(~is_valid), batch_id)

    streams = [
        start_stream(
            lake,
            ACCEPTED[topic],
            raw.withColumn("reasons", reasons(topic)),
            partial(route_batch, topic),
        )
        for topic, raw in raw_streams.items()
    ]
    await_streams_or_raise(*streams)


@job
def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all events during bronze ingestion and return the rejected ones with every rule they violate."""
    lake = Lakehouse.scratch(spark)
    validate(lake, {topic: stream_table(spark, data_dir, topic) for topic in TOPICS})
    rejected = union_topics(
        {topic: lake.read(spec) for topic, spec in REJECTED.items()}
    )
    return rejected.select("topic", *POSITION_COLUMNS, "reasons")
