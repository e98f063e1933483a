"""Mirror a consumer's keyed table in Spark's state store, so a batch can look up its rows without a table scan.

The table's commits are read back as an additional stream, starting with its seed. A stateful aggregation keeps the
latest row per key and emits it in every batch that references the key. The store holds one row per key, never a
history, and references to a hot key are partially aggregated before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, lit, max_by, struct

from platewise.operators.keyed import BatchKeyFilter, union_by_name
from platewise.sources.changes import CHANGE_COLUMN, ChangelogTable
from platewise.sources.tables import COMMIT_COLUMN

FROM_STATE_COLUMN = "recalled"


@dataclass(frozen=True)
class StateStoreMirror:
    """Mirrors a table whose rows are upserted but never deleted, and whose commits match the stream's batches."""

    table: ChangelogTable

    def track(self, lookup_keys: DataFrame) -> DataFrame:
        """Return a stream with a ``FROM_STATE_COLUMN`` record per known key in a batch. Other keys may appear too."""
        key_columns = self.table.key
        entries = union_by_name(
            [
                self._versions(self.table.stream_changes()),
                lookup_keys.select(*key_columns),
            ]
        )
        # Every row is also aggregated under the null key, which therefore tracks the last commit the store has seen.
        state_records = (
            entries.withColumn("slot", explode(array(struct(*key_columns), lit(None))))
            .groupBy("slot")
            .agg(
                F.max(COMMIT_COLUMN).alias(COMMIT_COLUMN),
                max_by("row", COMMIT_COLUMN).alias("row"),
            )
        )
        return state_records.filter(isnotnull("row")).select(
            struct(COMMIT_COLUMN, "row").alias(FROM_STATE_COLUMN)
        )

    def has_news(self, batch_df: DataFrame) -> bool:
        """Return whether a batch has input besides the table's own last commit. If not, it must not commit again."""
        return not batch_df.filter(isnotnull("seq")).isEmpty()

    def recall(
        self, batch_df: DataFrame, lookup_keys: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the latest row for each of ``lookup_keys`` as it was before this batch.

        A stream that stops once it has caught up does not see its own commits. Only those are read from the table.
        """
        key_columns, versions, last_seen = (
            self.table.key,
            [self._versions(self.table.changes([]))],
            None,
        )
        if FROM_STATE_COLUMN in batch_df.columns:
            state_records = batch_df.filter(isnotnull(FROM_STATE_COLUMN)).select(
                f"{FROM_STATE_COLUMN}.*"
            )
            versions.append(
                state_records.select(
                    *[f"row.{name}" for name in key_columns], COMMIT_COLUMN, "row"
                )
            )
            (last_seen,) = state_records.agg(F.max(COMMIT_COLUMN)).first()
        if unseen_commits := [
            commit
            for commit in self.table.batches()
            if commit < batch_id and (last_seen is None or commit > last_seen)
        ]:
            versions.append(
                self._versions(
                    BatchKeyFilter(lookup_keys, *key_columns).pick(
                        self.table.changes(unseen_commits)
                    )
                )
            )
        matched_versions = union_by_name(versions).join(
            lookup_keys.select(*key_columns).distinct(), key_columns, "semi"
        )
        return (
            matched_versions.groupBy(*key_columns)
            .agg(max_by("row", COMMIT_COLUMN).alias("row"))
            .select("row.*")
        )

    def _versions(self, changes: DataFrame) -> DataFrame:
        row = struct(*self.table.columns).alias("row")
        return changes.filter(col(CHANGE_COLUMN) > 0).select(
            *self.table.key, COMMIT_COLUMN, row
        )
