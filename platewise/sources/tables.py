"""Result tables stored as plain Parquet directories, safe against interrupted or rerun jobs.

Each write goes to a hidden staging directory, which is then renamed to ``commit=N``. Commits are
atomic for readers, and nothing is ever overwritten or deleted. The table types differ only in
which commits a reader combines. Each table supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from platewise.functions.times import utc_month
from platewise.operators.keyed import BatchKeyFilter
from platewise.session import PARQUET_CODEC, materialize
from platewise.sources.folders import Folder

COMMIT_COLUMN = "commit"


@dataclass(frozen=True)
class MonthPartitionedLayout:
    """A layout partitioned by the UTC ``month`` of a time column, with sorted files in each partition.

    Rows are range-partitioned, so a skewed month or restaurant is written by many tasks. End
    ``sort_by`` with a unique column.
    """

    time_column: str
    sort_by: Sequence[str] = ("id",)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        sort_columns = ["month", *self.sort_by]
        with_month_df = df.withColumn("month", utc_month(self.time_column))
        return (
            with_month_df.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .write.partitionBy("month")
        )


@dataclass(frozen=True)
class ArrivalSortedLayout:
    """A layout sorted by an increasing ``column``, with small Parquet pages so that range scans can skip pages."""

    page_rows: int = 1000
    column: str = "seq"

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.sortWithinPartitions(self.column).write.option(
            "parquet.page.row.count.limit", self.page_rows
        )


@dataclass(frozen=True)
class ValuePartitionedLayout:
    """A layout partitioned by a low-cardinality column and written without a shuffle."""

    column: str

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(self.column)


Layout = MonthPartitionedLayout | ArrivalSortedLayout | ValuePartitionedLayout


class Table:
    """A table of numbered commits under one path. ``schema`` is required only to read an empty table."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        schema: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.schema = schema

    def commits(self) -> list[int]:
        """Return the IDs of the completed commits, oldest first."""
        return Folder(self.spark, self.path).numbers(f"{COMMIT_COLUMN}=")

    def next_number(self) -> int:
        return max(self.commits(), default=-1) + 1

    def commit(self, df: DataFrame, commit_id: int | None = None) -> None:
        """Write ``df`` as ``commit_id`` (by default, the next ID). Do nothing if that commit already exists."""
        if commit_id is None:
            commit_id = self.next_number()
        elif commit_id in self.commits():
            return
        staging_path = self._draft()
        self._write(df, staging_path)
        Folder(self.spark, staging_path).rename(self._folder(commit_id))
        self.schema = self.schema or df.schema.toDDL()

    def scan(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, including the ``commit`` partition column."""
        return self._scan_folders([self._folder(commit_id) for commit_id in commit_ids])

    def _write(self, df: DataFrame, output_path: str) -> None:
        (self.layout.writer(df) if self.layout else df.write).parquet(
            output_path, compression=PARQUET_CODEC
        )

    def _draft(self) -> str:
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def _folder(self, commit_id: int) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={commit_id}"

    def _scan_folders(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(f"No rows have been written to {self.path}.")
            return reader.parquet(*paths)
        schema = f"{self.schema}, {COMMIT_COLUMN} int" + (
            ", month int" if isinstance(self.layout, MonthPartitionedLayout) else ""
        )
        if not paths:
            # LIMIT 0 tells the optimizer that the DataFrame is empty, so it can eliminate joins with it.
            return self.spark.sql(
                f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        return reader.schema(schema).parquet(*paths)


class SnapshotTable(Table):
    """A table in which each write is a full snapshot that supersedes the previous one."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the new snapshot and read it back."""
        self.commit(df)
        return self.read()

    def read(self) -> DataFrame:
        return self.scan(self.commits()[-1:]).drop(COMMIT_COLUMN)


class MonthlyTable(Table):
    """A table partitioned by month, in which each write replaces only the partitions it contains."""

    def replace_months(self, df: DataFrame) -> DataFrame:
        """Replace the month partitions present in ``df`` and read back the whole table."""
        self.commit(df)
        return self.read()

    def read(self) -> DataFrame:
        latest_path_by_month = {
            month: f"{self._folder(commit_id)}/month={month}"
            for commit_id in self.commits()
            for month in Folder(self.spark, self._folder(commit_id)).numbers("month=")
        }
        return self._scan_folders(list(latest_path_by_month.values())).drop(
            COMMIT_COLUMN
        )


class AppendOnlyTable(Table):
    """A table whose contents are the union of all its commits."""

    def append_new(self, df: DataFrame, *key_columns: str) -> None:
        """Append only the rows whose key is not already in the table, so that reruns are idempotent."""
        if self.commits():
            df = materialize(df)
            existing_df = BatchKeyFilter(df, *key_columns).pick(self.read())
            df = df.join(existing_df, list(key_columns), "left_anti").select(
                *df.columns
            )
        self.commit(df)

    def read(self) -> DataFrame:
        return self.scan(self.commits()).drop(COMMIT_COLUMN)

    def stream(self) -> DataFrame:
        """Read the table as a stream, starting from its first commit."""
        return self.spark.readStream.schema(self.schema or self.read().schema).parquet(
            f"{self.path}/{COMMIT_COLUMN}=*"
        )
