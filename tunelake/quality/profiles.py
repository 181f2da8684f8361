"""Schema drift detection for messages and column profiling for raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    reverse,
    size,
    struct,
    trim,
    when,
)

from tunelake.functions.numbers import total
from tunelake.functions.payloads import (
    field_names,
    field_types,
    extract_single_object,
    parse_any_fields,
)
from tunelake.jobs import job
from tunelake.operators.joins import lookup_join, union_all
from tunelake.operators.partitions import ensure_parallelism
from tunelake.schemas import COMMON_FIELDS, EVENT_FIELDS, TOPICS, Columns, json_name
from tunelake.sources.export import read_events, read_table
from tunelake.storage.scratch import materialize

TEXT_COLUMNS = tuple(
    name for name, data_type in COMMON_FIELDS.items() if data_type == "string"
)


def _message_aggregates(
    message_count: Column | str, first_col: str, last_col: str
) -> list[Column]:
    return [
        F.sum(message_count).alias("messages"),
        F.min(first_col).alias("first_seen"),
        F.max(last_col).alias("last_seen"),
    ]


def count_message_schemas(messages: DataFrame) -> DataFrame:
    """Count messages by topic, field ``names`` and JSON ``types``. Both arrays are null for malformed messages."""
    fields = col("fields")
    return (
        ensure_parallelism(messages)
        .withColumn("document", parse_any_fields("msg_value"))
        .withColumn("fields", extract_single_object(col("document")))
        .groupBy(
            "topic",
            field_names(fields).alias("names"),
            field_types(fields).alias("types"),
        )
        .agg(*_message_aggregates(lit(1), "msg_timestamp", "msg_timestamp"))
    )


def profile_fields(
    messages: DataFrame, declared_schemas: Mapping[str, Columns] = EVENT_FIELDS
) -> DataFrame:
    """Compute the share and time range of each top-level field and JSON type in each topic's well-formed messages.

    There are few distinct schemas, so messages are pre-aggregated by schema before the fields are exploded.
    """
    schema_counts = materialize(count_message_schemas(messages)).filter(
        isnotnull("names")
    )
    topic_totals = schema_counts.groupBy("topic").agg(
        F.sum("messages").alias("objects")
    )
    is_last_occurrence = array_position(reverse("names"), col("field")) == size(
        "names"
    ) - col("index")
    field_counts = (
        schema_counts.select("*", posexplode("names").alias("index", "field"))
        .filter(is_last_occurrence)
        .groupBy("topic", "field", get("types", "index").alias("json_type"))
        .agg(*_message_aggregates("messages", "first_seen", "last_seen"))
    )
    in_schema_cases = (
        when(col("topic") == topic, col("field").isin(*map(json_name, fields)))
        for topic, fields in declared_schemas.items()
    )
    return lookup_join(field_counts, topic_totals, ["topic"]).select(
        "topic",
        "field",
        "json_type",
        "messages",
        (col("messages") / col("objects")).alias("share"),
        "first_seen",
        "last_seen",
        coalesce(*in_schema_cases, lit(False)).alias("declared"),
    )


@job
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each topic to detect drift from the declared schemas."""
    return profile_fields(read_table(spark, data_dir, "topic_messages"))


def profile_text_columns(
    events: DataFrame,
    topics: Sequence[str] = TOPICS,
    columns: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Compute exact statistics per topic and column from one table of value counts. Empty topics are included."""
    value, frequency = col("value"), col("count")
    unpivoted = events.unpivot("topic", list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("topic", "column_name", "value").count()
    topic_column_pairs = (
        events.sparkSession.range(1)
        .select(explode(lit(list(topics))).alias("topic"))
        .withColumn("column_name", explode(lit(list(columns))))
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("negated"), value))
    )
    return (
        union_all([value_counts, topic_column_pairs])
        .groupBy("topic", "column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(when(value.isNull(), frequency)).alias("null_count"),
            total(when(trim(value) == "", frequency)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["negated"]).alias("top_count"),
        )
    )


@job
def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table's common text columns: null, blank and distinct counts, max length and mode."""
    return profile_text_columns(read_events(spark, data_dir))
