"""A journal of the verdicts on all requests so far, which late-arriving requests can revise.

Requests are applied in event-time order, regardless of which run ingests them. A new request triggers re-evaluation
only for its own subject, from its timestamp onward. Each run commits one revision with its new verdicts and the ones
they replace. Downstream tables, refusal records and topics then consume the revisions independently.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    max_by,
    min_by,
    timestamp_micros,
    unix_micros,
)

from platewise.functions.rules import is_true, is_accepted
from platewise.functions.times import add_seconds
from platewise.operators.keyed import KeyFilter, join_skewed, disable_broadcast
from platewise.session import run_concurrently, materialize
from platewise.sources.changes import CHANGE_COLUMN, with_change_sign
from platewise.sources.folders import Folder
from platewise.sources.tables import COMMIT_COLUMN, ArrivalSortedLayout
from platewise.sources.warehouse import Warehouse

# Takes new requests and the earlier verdicts they invalidate, and returns the verdicts for both.
Evaluator = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class JournalRevision:
    """One run's signed ``changes`` to a journal. A re-evaluated verdict is replaced even if it is unchanged."""

    number: int
    changes: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        return self.changes.filter(col(CHANGE_COLUMN) > 0).drop(CHANGE_COLUMN)

    @property
    def replaced(self) -> DataFrame:
        replaced_df = self.changes.filter(col(CHANGE_COLUMN) < 0).drop(CHANGE_COLUMN)
        return replaced_df if self.number else replaced_df.limit(0)

    def turned(self) -> tuple[DataFrame, DataFrame]:
        """Return the newly accepted requests and the requests that are no longer accepted."""
        current_df = self.verdicts.filter(is_accepted())
        previous_df = self.replaced.filter(is_accepted())
        return current_df.join(previous_df, ["seq", "ts"], "anti"), previous_df.join(
            current_df, ["seq", "ts"], "anti"
        )


RevisionHandler = Callable[[JournalRevision], object]


@dataclass(frozen=True)
class _JournalSlice:
    """A filter for entries at or after ``start``, optionally by subject. Older files and pages are skipped."""

    start: Column
    subjects: KeyFilter | None

    def pick(self, entries_df: DataFrame) -> DataFrame:
        recent_df = entries_df.filter(col("ts") >= self.start)
        return self.subjects.pick(recent_df) if self.subjects else recent_df


class Journal:
    """A journal with the given ``schema`` and one entry per request, keyed by ``seq``, ``ts`` and ``subject_column``.

    Requests matching ``affects_all`` can change the verdicts for other subjects, so those are re-evaluated too.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        subject_column: str,
        affects_all: Column | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._subject = subject_column
        self._concerns_all = affects_all
        self._key = ["seq", "ts", subject_column]
        self.entries = warehouse.keyed(
            f"journal/{name}", schema, self._key, ArrivalSortedLayout(column="ts")
        )

    def process(
        self, requests_df: DataFrame, evaluator: Evaluator, **handlers: RevisionHandler
    ) -> DataFrame:
        """Evaluate new requests, run the handlers, record refusals, and return the verdicts for all given requests."""
        handlers["refusals"] = self._record_refusals
        self.deliver(**handlers)
        if self.entries.is_new():
            verdicts_df = self._revise(
                evaluator(requests_df, self.entries.read()), self.entries.read()
            )
        else:
            verdicts_df = self._judge_further(requests_df, evaluator)
        self.deliver(**handlers)
        return verdicts_df

    def deliver(self, **handlers: RevisionHandler) -> None:
        """Deliver pending revisions to each named handler in order, with at-least-once semantics."""
        if not self.entries.is_new():
            run_concurrently(
                self._warehouse.spark,
                *[partial(self._follow, *item) for item in handlers.items()],
            )

    def since(self, requests_df: DataFrame, lookback_seconds: int = 0) -> DataFrame:
        """Return the entries relevant to these requests, starting ``lookback_seconds`` before the earliest one."""
        if self.entries.is_new():
            return self.entries.read()
        subject_filter = (
            KeyFilter(requests_df.select(self._subject))
            if self._concerns_all is None
            else None
        )
        return self.entries.read(
            _JournalSlice(
                add_seconds(_min_ts_literal(requests_df), -lookback_seconds),
                subject_filter,
            )
        )

    def all_since(self, df: DataFrame) -> DataFrame:
        """Return the entries for all subjects at or after the earliest ``ts`` in ``df``."""
        return self.entries.read(_JournalSlice(_min_ts_literal(df), None))

    def replaced(self) -> DataFrame:
        """Return every verdict superseded by a later run."""
        return (
            self.entries.changes(self.entries.batches())
            .filter(col(CHANGE_COLUMN) < 0)
            .select(*self.entries.columns)
        )

    def outcomes(self) -> DataFrame:
        """Return each request's key with its ``first_verdict`` and its current ``verdict``."""
        verdicts_df = self.entries.changes(self.entries.batches()).filter(
            col(CHANGE_COLUMN) > 0
        )
        first = min_by("verdict", COMMIT_COLUMN)
        last = max_by("verdict", COMMIT_COLUMN)
        return verdicts_df.groupBy(*self._key).agg(
            first.alias("first_verdict"), last.alias("verdict")
        )

    def _judge_further(self, requests_df: DataFrame, evaluator: Evaluator) -> DataFrame:
        entries_df = materialize(self.since(requests_df))
        new_df = materialize(
            requests_df.dropDuplicates(self._key).join(
                disable_broadcast(entries_df), self._key, "anti"
            )
        )
        if not new_df.isEmpty():
            min_ts_df = disable_broadcast(
                new_df.groupBy(self._subject).agg(F.min("ts").alias("_first"))
            )
            start = col("_first")
            if self._concerns_all is not None:
                start = least(start, _min_ts_literal(new_df.filter(self._concerns_all)))
            joined_df = join_skewed(entries_df, min_ts_df, self._subject, "left")
            is_stale = is_true(col("ts") >= start)
            stale_df = materialize(joined_df.filter(is_stale).drop("_first"))
            unaffected_df = joined_df.filter(~is_stale).drop("_first")
            entries_df = self._revise(
                evaluator(new_df, stale_df), stale_df
            ).unionByName(unaffected_df)
        return entries_df.join(
            requests_df.select(*self._key).distinct(), self._key, "semi"
        )

    def _revise(self, verdicts_df: DataFrame, stale_df: DataFrame) -> DataFrame:
        revision_id = max(self.entries.batches(), default=-1) + 1
        changes_df = with_change_sign(verdicts_df, 1).unionByName(
            with_change_sign(stale_df, -1), allowMissingColumns=True
        )
        return JournalRevision(
            revision_id, self.entries.apply(revision_id, changes_df)
        ).verdicts

    def _follow(self, name: str, handler: RevisionHandler) -> None:
        spark = self._warehouse.spark
        checkpoint_dir = self._warehouse.path(f"journal/{self._name}/_followers/{name}")
        last_processed = max(
            Folder(spark, checkpoint_dir).numbers("revision-"), default=-1
        )
        for revision_id in range(last_processed + 1, self.entries.batches()[-1] + 1):
            handler(
                JournalRevision(
                    revision_id,
                    self.entries.changes([revision_id]).select(
                        *self.entries.columns, CHANGE_COLUMN
                    ),
                )
            )
            Folder(spark, f"{checkpoint_dir}/revision-{revision_id}").create()

    def _record_refusals(self, revision: JournalRevision) -> None:
        self._warehouse.record_refusals(self._name, revision.changes, revision.number)


def _min_ts_literal(df: DataFrame) -> Column:
    """Return the minimum ``ts`` as a literal to allow predicate pushdown; null if ``df`` is empty."""
    (micros,) = df.agg(F.min(unix_micros("ts"))).first()
    return timestamp_micros(lit(micros).cast("bigint"))
