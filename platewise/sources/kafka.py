"""Kafka source for the message log and sink for published messages.

Reading and writing require the ``spark-sql-kafka-0-10`` package on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, try_validate_utf8
from pyspark.sql.streaming import DataStreamWriter

PARTITION_BITS = 16


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster. ``options``, such as security settings or rate limits, are passed to Spark's connector."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Batch-read all retained records from the topics as a message log, for backfills."""
        return records_to_log(
            spark.read.format("kafka").options(**self.source_options(topics)).load()
        )

    def stream(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read the topics as a streaming message log. Each consumer resumes from its own checkpoint."""
        return records_to_log(
            spark.readStream.format("kafka")
            .options(**self.source_options(topics))
            .load()
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each message to its topic."""
        return (
            messages_to_records(messages_df)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )

    def source_options(self, topics: Sequence[str]) -> dict[str, str]:
        subscription = {"subscribe": ",".join(topics), "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": "snappy",
            **self.options,
        }


def records_to_log(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to message log rows. Keys and values that are not valid UTF-8 become null.

    ``seq`` is unique within a topic and follows offset order within a partition, which holds all
    messages for a key. Kafka does not guarantee order across partitions, so if two unkeyed ``bill.generated``
    events for the same bill conflict, the one with the lower offset takes precedence on every run.
    """
    return records_df.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("seq"),
        col("timestamp").alias("received_at"),
        "topic",
        try_validate_utf8(col("key").cast("string")).alias("msg_key"),
        try_validate_utf8(col("value").cast("string")).alias("payload"),
    )


def messages_to_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages_df.selectExpr(
        "topic", "cast(msg_key AS binary) AS key", "cast(payload AS binary) AS value"
    )
