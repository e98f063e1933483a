"""The output directory for result tables, published messages and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.functions.rules import is_accepted
from platewise.session import new_temp_path
from platewise.sources.buckets import BucketedTable
from platewise.sources.changes import CHANGE_COLUMN, ChangelogTable, with_change_sign
from platewise.sources.folders import Folder
from platewise.sources.tables import (
    MonthPartitionedLayout,
    Layout,
    AppendOnlyTable,
    MonthlyTable,
    SnapshotTable,
)
from platewise.sources.topics import Topic


class Warehouse:
    """The tables under one folder. Without a folder, a new one under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_temp_path(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def next_version(self, name: str) -> str:
        """Return the next unused version path for a non-table artifact, such as a model or an export."""
        existing_versions = Folder(self.spark, self.path(name)).numbers("version-")
        return self.path(f"{name}/version-{max(existing_versions, default=0) + 1}")

    def snapshot(self, name: str, layout: Layout | None = None) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), layout)

    def monthly(self, name: str, layout: MonthPartitionedLayout) -> MonthlyTable:
        return MonthlyTable(self.spark, self.path(name), layout)

    def log(
        self, name: str, layout: MonthPartitionedLayout | None = None
    ) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.path(name), layout)

    def keyed(
        self,
        name: str,
        schema: str,
        key_columns: Sequence[str],
        layout: Layout | None = None,
    ) -> ChangelogTable:
        return ChangelogTable(self.spark, self.path(name), schema, key_columns, layout)

    def bucketed(
        self, name: str, key_column: str, initial_df: DataFrame | None = None
    ) -> BucketedTable:
        return BucketedTable(self.spark, self.path(name), key_column, initial_df)

    def topic(self, name: str) -> Topic:
        """Return the table of messages published to a topic. Consumers read it like the event log."""
        return Topic(self.spark, self.path(f"topics/{name}"))

    def publish(
        self, topic: str, messages_df: DataFrame, replaced: DataFrame | None = None
    ) -> None:
        """Idempotently upsert ``messages_df`` and withdraw the ``replaced`` messages that are not in it."""
        self.topic(topic).publish(messages_df, replaced)

    def republish(self, topic: str, changes_df: DataFrame) -> None:
        """Publish a micro-batch of changes, in which a negative ``change`` marks a replaced message."""
        # Look up by seq: a batch's event times can be arbitrary, but its seq values fall in a narrow range.
        self.topic(topic).publish(
            changes_df.filter(col(CHANGE_COLUMN) > 0),
            changes_df.filter(col(CHANGE_COLUMN) < 0),
            located_by="seq",
        )

    def record_refusals(
        self, name: str, verdicts_df: DataFrame, revision: int | None = None
    ) -> None:
        """Append rejected requests to the ``refused/NAME`` log, with their verdict as ``reason``.

        With a journal ``revision``, the verdicts must carry a change sign, since a revision can also retract rejections.
        """
        rejection_log = self.log(f"refused/{name}")
        rejected_df = verdicts_df.filter(~is_accepted()).withColumnRenamed(
            "verdict", "reason"
        )
        if revision is None:
            rejection_log.append_new(with_change_sign(rejected_df, 1), "seq", "ts")
        else:
            rejection_log.commit(rejected_df, revision)

    def refusals(self, name: str) -> DataFrame:
        """Return the rejected requests in the ``refused/NAME`` log, excluding retracted rejections."""
        log_df = self.log(f"refused/{name}").read()
        return (
            log_df.filter(col(CHANGE_COLUMN) > 0)
            .drop(CHANGE_COLUMN)
            .exceptAll(log_df.filter(col(CHANGE_COLUMN) < 0).drop(CHANGE_COLUMN))
        )
