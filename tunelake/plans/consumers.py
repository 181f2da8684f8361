"""Downstream streaming consumers of the raw and bronze tables, which need only Spark and the published names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tunelake.jobs import job
from tunelake.layers.bronze import load_bronze
from tunelake.layers.raw import create_export_broker, ingest
from tunelake.layers.tables import BRONZE, RAW
from tunelake.operators.joins import union_all
from tunelake.plans.medallion import import_history
from tunelake.schemas import to_ddl
from tunelake.storage.lakehouse import Lakehouse
from tunelake.storage.scratch import create_scratch_folder
from tunelake.storage.table import BATCH_BYTES

RECEIVED_COLUMNS = {
    "layer": "string",
    "topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "ts": "bigint",
    "user_id": "string",
    "timestamp": "timestamp",
    "delivery": "int",
}


def stream_published_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a published raw or bronze table as a stream."""
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES).table(table_name)


def consume(
    spark: SparkSession,
    table_names: Mapping[tuple[str, str], str],
    output_dir: str,
    delivery: int,
) -> DataFrame:
    """Append new rows from the table for each layer and topic to ``<output_dir>/rows`` and return all rows there.

    This is a plain Spark job that checkpoints to ``<output_dir>/progress`` and writes to an exactly-once file sink.
    """
    events = union_all(
        stream_published_table(spark, table_name).withColumns(
            {"layer": lit(layer), "topic": lit(topic)}
        )
        for (layer, topic), table_name in sorted(table_names.items())
    )
    writer = (
        events.withColumn("delivery", lit(delivery))
        .select(*RECEIVED_COLUMNS)
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        f"{output_dir}/rows",
        format="parquet",
        checkpointLocation=f"{output_dir}/progress",
    ).awaitTermination()
    return spark.read.schema(to_ddl(RECEIVED_COLUMNS)).parquet(f"{output_dir}/rows")


def publish_events(lake: Lakehouse) -> dict[tuple[str, str], str]:
    """Publish the raw tables, load bronze from them and publish it. Return the table names by layer and topic."""
    lake.publish(*RAW.values())
    load_bronze(
        lake,
        {
            topic: stream_published_table(lake.spark, lake.sql_name(spec))
            for topic, spec in RAW.items()
        },
    )
    lake.publish(*BRONZE.values())
    return {
        (spec.layer, spec.name): lake.sql_name(spec)
        for spec in (*RAW.values(), *BRONZE.values())
    }


@job
def layer_stream_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw and bronze twice and return the rows a consumer of the published tables received after each load."""
    lake = Lakehouse.scratch(spark)
    output_dir = str(create_scratch_folder(spark))
    import_history(lake, data_dir)
    consume(spark, publish_events(lake), output_dir, delivery=1)
    ingest(lake, create_export_broker(data_dir))
    return consume(spark, publish_events(lake), output_dir, delivery=2)
