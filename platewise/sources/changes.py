"""Keyed changelog tables for micro-batches and incremental loads, since Parquet has no MERGE.

Each commit stores only a delta: ``change`` is +1 for inserted rows and -1 for deleted rows, so
downstream steps can update their results from the changes alone. Commits are numbered by batch
ID, and a retried batch gets its stored changes back unmodified. Every batch is therefore applied
exactly once, even if it failed between writes to two tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, regexp_extract, struct

from platewise.operators.keyed import (
    BatchKeyFilter,
    Scope,
    first_per_key,
    union_by_name,
)
from platewise.schemas import Schema
from platewise.session import materialize
from platewise.sources.tables import COMMIT_COLUMN, Layout, Table

CHANGE_COLUMN = "change"
COMMITS_PER_MERGE = 16
_SEED_COMMIT = -1


class ChangelogTable:
    """A table that is unique by ``key`` and stored as a log of inserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layout: Layout | None = None,
    ) -> None:
        self.key = list(key)
        self.columns = Schema(schema).columns
        self._stored = Schema(f"{schema}, {CHANGE_COLUMN} int")
        self._batches = Table(spark, path, layout, self._stored.ddl)

    def read(self, scope: Scope | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to ``scope``, which may filter on any columns."""
        levels = self._levels()
        log_df = union_by_name(level.scan(commits) for level, commits in levels)
        if scope is not None:
            log_df = scope.pick(log_df)
        if sum(len(commits) for _, commits in levels) <= 1:
            return log_df.select(*self.columns)
        if scope is not None:
            # Scan only the key columns first to find which of the few dozen commits must be read in full.
            log_df = log_df.filter(
                col(COMMIT_COLUMN).isin(
                    log_df.agg(collect_set(COMMIT_COLUMN)).first()[0]
                )
            )
        deletes_df = log_df.filter(col(CHANGE_COLUMN) < 0).select(
            struct(*self.key).alias("_removed"), col(COMMIT_COLUMN).alias("_removed_in")
        )
        is_deleted = (struct(*self.key) == col("_removed")) & (
            col(COMMIT_COLUMN) < col("_removed_in")
        )
        return (
            log_df.filter(col(CHANGE_COLUMN) > 0)
            .join(deletes_df, is_deleted, "left_anti")
            .select(*self.columns)
        )

    def is_new(self) -> bool:
        return not self.batches()

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches, oldest first."""
        return self._batches.commits()

    def changes(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the changes from the given batches, with each row's batch ID in ``commit``."""
        return self._batches.scan(batch_ids).select(
            *self._stored.columns, COMMIT_COLUMN
        )

    def stream_changes(self) -> DataFrame:
        """Stream the ``changes`` of all batches, starting with the seed."""
        stream_df = self._batches.spark.readStream.schema(self._stored.ddl).parquet(
            f"{self._batches.path}/{COMMIT_COLUMN}=*"
        )
        commit_id = regexp_extract(
            "_metadata.file_path", rf".*/{COMMIT_COLUMN}=(-?\d+)/", 1
        )
        return stream_df.withColumn(COMMIT_COLUMN, commit_id.cast("int"))

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table with ``df``. Does nothing if the table already has commits."""
        if self.is_new():
            self.apply(_SEED_COMMIT, with_change_sign(df, 1))

    def stream_seed(self) -> DataFrame:
        """Stream the seed rows, if any. All of them arrive in the first micro-batch."""
        return self._batches.spark.readStream.schema(self._stored.ddl).parquet(
            f"{self._batches.path}/{{{COMMIT_COLUMN}={_SEED_COMMIT}}}"
        )

    def keep_first(
        self,
        batch_id: int,
        incoming_df: DataFrame,
        dedup_key: str | None = None,
        repeats: DataFrame | None = None,
        revoked: DataFrame | None = None,
    ) -> DataFrame:
        """Keep the row with the lowest ``seq`` per ``dedup_key`` (the table key by default) and return the changes.

        An existing row with a null ``seq`` counts as older than any incoming row. If the caller passes
        ``repeats``, the incoming rows whose key appeared in an earlier batch, only those are looked up.
        Previously ingested rows for a ``revoked`` key are deleted regardless of their ``seq`` value.
        """
        dedup_key = dedup_key or self.key[0]
        if revoked is not None:
            repeats = union_by_name(
                df.select(dedup_key)
                for df in (incoming_df if repeats is None else repeats, revoked)
            )

        def select_key_seqs(df: DataFrame) -> DataFrame:
            return df.select(
                col(dedup_key).alias("_rival"), col("seq").alias("_rival_seq")
            ).distinct()

        def compute_changes() -> DataFrame:
            deduped_df = first_per_key(incoming_df.select(*self.columns), dedup_key)
            if self.is_new() or (repeats is not None and repeats.isEmpty()):
                return with_change_sign(deduped_df, 1)
            deduped_df = materialize(deduped_df)
            existing_df = materialize(
                self.read(
                    BatchKeyFilter(
                        deduped_df if repeats is None else repeats, dedup_key
                    )
                )
            )
            revoked_dfs = []
            if revoked is not None:
                ids = revoked.selectExpr(f"{dedup_key} AS _revoked")
                is_revoked = expr(f"{dedup_key} = _revoked AND seq IS NOT NULL")
                revoked_dfs = [existing_df.join(ids, is_revoked, "left_semi")]
                existing_df = existing_df.join(ids, is_revoked, "left_anti")
            is_duplicate = expr(
                f"{dedup_key} = _rival AND nvl(_rival_seq <= seq, true)"
            )
            inserts_df = deduped_df.join(
                select_key_seqs(existing_df), is_duplicate, "left_anti"
            )
            deletes_df = existing_df.join(
                select_key_seqs(deduped_df),
                expr(f"{dedup_key} = _rival AND _rival_seq < seq"),
                "left_semi",
            )
            return with_change_sign(inserts_df, 1).unionByName(
                with_change_sign(union_by_name([deletes_df, *revoked_dfs]), -1)
            )

        return self.record(batch_id, compute_changes)

    def refresh(self, batch_id: int, scope: Scope | None, df: DataFrame) -> DataFrame:
        """Overwrite the rows in ``scope`` with ``df`` and return the changes, omitting unchanged rows."""
        return self.replace(batch_id, lambda: self.read(scope), df)

    def replace(
        self, batch_id: int, get_existing: Callable[[], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Like ``refresh``, for callers that can compute the existing rows without reading the table."""

        def compute_changes() -> DataFrame:
            inserts_df = with_change_sign(df.select(*self.columns), 1)
            if self.is_new():
                return inserts_df
            return self._net(
                inserts_df.unionByName(
                    with_change_sign(get_existing().select(*self.columns), -1)
                )
            )

        return self.record(batch_id, compute_changes)

    def before(self, changes_df: DataFrame, current_df: DataFrame) -> DataFrame:
        """Reconstruct the state of ``current_df`` before the last batch, given that batch's changes to those rows."""
        inverted_df = changes_df.select(
            *self.columns, (-col(CHANGE_COLUMN)).alias(CHANGE_COLUMN)
        )
        return self._net(with_change_sign(current_df, 1).unionByName(inverted_df)).drop(
            CHANGE_COLUMN
        )

    def accumulate(self, batch_id: int, deltas_df: DataFrame, tally: str) -> DataFrame:
        """Add each delta, multiplied by its ``change``, to the running totals for its key and return the changes.

        All non-key columns are summed. A key is deleted when its ``tally`` column drops to 0.
        """
        sum_columns = [name for name in self.columns if name not in self.key]

        def sum_by_key(df: DataFrame) -> DataFrame:
            signed_sums = [
                F.sum(col(name) * col(CHANGE_COLUMN).cast("bigint")).alias(name)
                for name in sum_columns
            ]
            return self._conformed(
                with_change_sign(df.groupBy(*self.key).agg(*signed_sums), 1)
            )

        def compute_changes() -> DataFrame:
            if self.is_new():
                return sum_by_key(deltas_df)
            increments_df = materialize(sum_by_key(deltas_df))
            existing_df = materialize(
                self.read(BatchKeyFilter(increments_df, *self.key))
            )
            inserts_df = sum_by_key(
                increments_df.unionByName(with_change_sign(existing_df, 1))
            ).filter(col(tally) != 0)
            return inserts_df.unionByName(with_change_sign(existing_df, -1))

        return self.record(batch_id, compute_changes)

    def apply(self, batch_id: int, changes_df: DataFrame) -> DataFrame:
        """Commit and return changes derived row by row from another table's changes."""
        return self.record(batch_id, lambda: changes_df)

    def record(
        self, batch_id: int, compute_changes: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like ``apply``, for changes that depend on this table's state. A committed batch is never recomputed."""
        committed = self._batches.commits()
        if batch_id not in committed:
            if committed and batch_id < committed[-1]:
                raise ValueError(
                    f"Batch {batch_id} comes after batch {committed[-1]} in {self._batches.path}."
                )
            self._batches.commit(self._conformed(compute_changes()), batch_id)
            self._merge_full_levels()
        return self._batches.scan([batch_id]).select(*self._stored.columns)

    def _merge_full_levels(self) -> None:
        """Compact every ``COMMITS_PER_MERGE`` commits into one at the next level, so readers open fewer files."""
        for height in count():
            level, commits = self._levels()[height]
            if len(commits) < COMMITS_PER_MERGE:
                return
            self._level(height + 1).commit(
                self._conformed(self._net(level.scan(commits))), commits[-1]
            )

    def _levels(self) -> list[tuple[Table, list[int]]]:
        """Return each compaction level with its uncompacted commits, starting with the raw batches."""
        levels, commits = [], self._batches.commits()
        while commits or not levels:
            compacted = self._level(len(levels) + 1).commits()
            uncompacted = [
                commit_id
                for commit_id in commits
                if not compacted or commit_id > compacted[-1]
            ]
            levels.append((self._level(len(levels)), uncompacted))
            commits = compacted
        return levels

    def _level(self, height: int) -> Table:
        base_table = self._batches
        path = f"{base_table.path}/_merged-{height}" if height else base_table.path
        return Table(base_table.spark, path, base_table.layout, base_table.schema)

    def _net(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.groupBy(*self.columns)
            .agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN))
            .filter(col(CHANGE_COLUMN) != 0)
        )

    def _conformed(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.selectExpr(*self._stored.casts)


def with_change_sign(df: DataFrame, change: int) -> DataFrame:
    """Add the ``change`` column: +1 for inserts, -1 for deletes."""
    return df.withColumn(CHANGE_COLUMN, lit(change))
