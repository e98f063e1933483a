"""Access to the input directory, which has one ``NAME.parquet`` file or directory per service table and log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platewise.schemas import SCHEMAS
from platewise.sources.folders import scanned_bytes

SPLIT_BYTES = 128 * 1024 * 1024


class SchemaMismatchError(ValueError):
    """Raised when a stored table is missing a declared column or has it with a different type."""


@dataclass(frozen=True)
class Export:
    """Typed access to the tables in an input directory."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        df = self._scan(table_name)
        return self._spread(df) if self._is_small_log(df) else df

    def stream(
        self,
        table_name: str,
        files_per_batch: int | None = None,
        keeps_running: bool = False,
    ) -> DataFrame:
        """Read a table as a stream, starting from its oldest file.

        The table's current size guides repartitioning only if the stream stops once it has caught up.
        """
        reader = self.spark.readStream.schema(SCHEMAS[table_name].ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file but accepts a glob that matches it.
        df = reader.parquet(f"{self.folder}/{{{table_name}.parquet}}")
        return (
            self._spread(df)
            if not keeps_running and self._is_small_log(self._scan(table_name))
            else df
        )

    def write(self, table_name: str, df: DataFrame) -> None:
        """Write a new table. Fails if it already exists."""
        df.selectExpr(*SCHEMAS[table_name].casts).write.parquet(self._path(table_name))

    def check(self, table_name: str) -> None:
        """Raise ``SchemaMismatchError`` if a declared column is missing from the files or has the wrong type."""
        actual_types = dict(self.spark.read.parquet(self._path(table_name)).dtypes)
        mismatches = [
            f"column {column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in SCHEMAS[table_name].types.items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"Table {table_name}: {'; '.join(mismatches)}")

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _scan(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name].ddl).parquet(
            self._path(table_name)
        )

    def _is_small_log(self, df: DataFrame) -> bool:
        """Return whether ``df`` is a message log with so few input splits that most cores would be idle."""
        if "payload" not in df.columns:
            return False
        split_threshold = self.spark.sparkContext.defaultParallelism // 2
        return (
            scanned_bytes(df) // SPLIT_BYTES <= split_threshold
            and len(df.inputFiles()) <= split_threshold
        )

    def _spread(self, log_df: DataFrame) -> DataFrame:
        """Repartition across all cores, since parsing costs far more than the shuffle. Filters still push down."""
        return log_df.repartition(self.spark.sparkContext.defaultParallelism, "seq")
