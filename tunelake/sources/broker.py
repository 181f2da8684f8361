"""Message sources backed by a Kafka cluster or by Parquet files of Kafka messages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunelake.schemas import ENVELOPE_FIELDS, MESSAGE_FIELDS, to_ddl
from tunelake.storage.table import BATCH_BYTES


class Broker(Protocol):
    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream the topic's messages with the `schemas.ENVELOPE_FIELDS` columns and a binary ``payload`` column."""

    def retained(self, spark: SparkSession, topic: str) -> DataFrame:
        """Batch-read the topic's currently retained messages, with the same schema as `subscribe`."""


@dataclass(frozen=True)
class KafkaBroker:
    """A live Kafka cluster. Requires Spark's Kafka connector on the classpath; ``options`` are passed through to it."""

    servers: str
    messages_per_batch: int = 500_000_000
    messages_per_task: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            # Applies to the first run only; later runs resume from the checkpoint.
            "startingOffsets": "earliest",
            # Continue if retention has deleted unread messages. The offset audit reports the data loss.
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Without this, read parallelism is limited to one task per Kafka partition.
            "maxRecordsPerPartition": str(self.messages_per_task),
            **self.options,
        }

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._messages(
            spark.readStream.format("kafka")
            .options(**self.reader_options(topic))
            .load()
        )

    def retained(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._messages(
            spark.read.format("kafka").options(**self.reader_options(topic)).load()
        )

    @staticmethod
    def _messages(records: DataFrame) -> DataFrame:
        return records.select(
            "topic", "partition", "offset", "timestamp", "value"
        ).toDF(*ENVELOPE_FIELDS, "payload")


@dataclass(frozen=True)
class FileBroker:
    """A broker backed by a directory or glob of incoming Parquet files with the `schemas.MESSAGE_FIELDS` schema.

    A file deleted before it is read causes an error, unless ``expires`` is set to indicate a retention policy.
    """

    path: str
    files_per_batch: int | None = None
    expires: bool = False

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(MESSAGE_FIELDS)).option(
            "ignoreMissingFiles", self.expires
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        return self._messages(reader.parquet(self.path), topic)

    def retained(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = spark.read.schema(to_ddl(MESSAGE_FIELDS)).option(
            "ignoreMissingFiles", self.expires
        )
        return self._messages(reader.parquet(self.path), topic)

    @staticmethod
    def _messages(records: DataFrame, topic: str) -> DataFrame:
        return (
            records.filter(col("topic") == topic)
            .select(
                "topic", "msg_partition", "msg_offset", "msg_timestamp", "msg_value"
            )
            .toDF(*ENVELOPE_FIELDS, "payload")
        )
