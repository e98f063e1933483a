"""An archive of all messages, partitioned by topic and day, that any consumer can replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from platewise.functions.times import utc_date
from platewise.schemas import LOGS
from platewise.sources.warehouse import Warehouse
from platewise.streaming.consumer import CATCH_UP_TRIGGER, Pace


class EventArchive:
    """Archives messages unchanged, relying on the commit log of Spark's file sink for exactly-once writes."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.path = warehouse.path("archive/messages")
        self.position = warehouse.path("archive/_position")

    def start(
        self, log_df: DataFrame, trigger_config: Pace = CATCH_UP_TRIGGER
    ) -> StreamingQuery:
        """Start archiving a streaming log, resuming from the last checkpoint."""
        # Rebalancing avoids small files while still spreading a skewed day across many tasks.
        rebalanced_df = log_df.withColumn("day", utc_date("received_at")).hint(
            "rebalance", "topic", "day"
        )
        writer = rebalanced_df.writeStream.format("parquet").partitionBy("topic", "day")
        return trigger_config.start(
            writer.options(path=self.path, compression="snappy"), self.position
        )

    def read(self) -> DataFrame:
        """Read the archived log. Filters on ``topic`` and ``day`` benefit from partition pruning."""
        return self._load(self.spark.read)

    def replay(self) -> DataFrame:
        """Read the archived log as a stream."""
        return self._load(self.spark.readStream)

    def inventory(self) -> DataFrame:
        """Return message counts, payload size and ``seq`` range per topic and day."""
        return (
            self.read()
            .groupBy("topic", "day")
            .agg(
                count("*").alias("message_count"),
                count("msg_key").alias("keyed_count"),
                coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
            )
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Spark reads an empty-string partition value back as null.
        return (
            reader.schema(f"{LOGS['event_log'].ddl}, day date")
            .parquet(self.path)
            .fillna({"topic": ""})
        )
