"""Base class and helpers for stream consumers: output directory, checkpointing and micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platewise.operators.keyed import BatchKeyFilter, union_by_name
from platewise.session import PARQUET_CODEC
from platewise.sources.changes import ChangelogTable
from platewise.sources.folders import scratch_folder
from platewise.sources.tables import Layout
from platewise.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Micro-batch trigger settings. Without an ``interval``, the query processes all available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None

    def start(self, writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
        """Start a streaming query from its checkpoint."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )


CATCH_UP_TRIGGER = Pace()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


class Consumer(ABC):
    """Maintains the tables under ``live/NAME`` from the log rows that match the ``subscription`` predicate."""

    name: str
    subscription: str
    # A consumer that reads back its own commits needs a second pass to catch up with them.
    catch_up_passes = 1

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def prepare(self, log_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``process``."""
        return log_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Retrying the latest ``batch_id`` is idempotent, even after a partial run."""

    def start(
        self, log_df: DataFrame, trigger_config: Pace = CATCH_UP_TRIGGER
    ) -> StreamingQuery:
        """Start consuming a streaming log, resuming from this consumer's checkpoint."""
        writer = self.prepare(log_df.filter(self.subscription)).writeStream.outputMode(
            "update"
        )
        return trigger_config.start(
            writer.foreachBatch(self.process),
            self.warehouse.path(self.own("_position")),
        )

    @contextmanager
    def filed(self, batch_df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
        """Stage a batch as Parquet so that it is computed only once. The files are removed when the context exits."""
        with scratch_folder(self.spark) as staging_path:
            batch_df.write.partitionBy(list(partition_by)).parquet(
                staging_path, compression=PARQUET_CODEC
            )
            # Read with the main session: stateful streams disable adaptive query execution in the batch's session.
            yield self.spark.read.schema(batch_df.schema).parquet(staging_path)

    def own(self, name: str) -> str:
        """Qualify ``name`` with this consumer's warehouse prefix."""
        return f"live/{self.name}/{name}"

    def table(
        self,
        name: str,
        schema: str,
        key_columns: Sequence[str],
        layout: Layout | None = None,
    ) -> ChangelogTable:
        return self.warehouse.keyed(self.own(name), schema, key_columns, layout)


def get_affected_keys(
    batch_id: int, key_column: str, *change_dfs: DataFrame
) -> BatchKeyFilter | None:
    """Return a filter for the keys in a batch's changes, or None (all keys) for the first batch."""
    return (
        BatchKeyFilter(
            union_by_name(df.select(key_column) for df in change_dfs), key_column
        )
        if batch_id
        else None
    )


def filter_to_scope(scope: BatchKeyFilter | None, table_df: DataFrame) -> DataFrame:
    """Filter a static table to the rows affected by a batch, or return all rows if ``scope`` is None."""
    return table_df if scope is None else scope.pick(table_df)
