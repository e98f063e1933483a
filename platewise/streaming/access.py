"""Streaming views of the access log: login counters and session activity.

Both are updated incrementally, so the full history of a hot key, such as an email under attack or a token
that polls all week, is not re-evaluated in every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from platewise.domain import CODE_LIFETIME_SECONDS, SESSION_LIFETIME_SECONDS
from platewise.functions.rules import OK, is_accepted
from platewise.operators import accounts, sessions
from platewise.operators.keyed import BatchKeyFilter, union_by_name
from platewise.session import run_concurrently, materialize
from platewise.sources.tables import ArrivalSortedLayout
from platewise.sources.warehouse import Warehouse
from platewise.streaming.consumer import Consumer, get_affected_keys, filter_to_scope
from platewise.streaming.memory import StateStoreMirror
from platewise.streaming.ranges import TimeWindowLookup, build_range_filter

TOKEN_USE_SCHEMA = "seq bigint, ts timestamp, session_id string"

_CODE_COUNT_COLUMNS = ("issued", "succeeded", "wrong", "without_code")
_SESSION_COLUMNS = ("login_seq", "session_id", "email", "valid_from", "valid_to")


class _VerificationCodeConsumer(Consumer):
    """Stores valid code issuances and login attempts so that late arrivals can be evaluated in event-time order."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.code_requests = self.table(
            "code_requests",
            f"{TOKEN_USE_SCHEMA}, kind string, email string, code string, user_role string, verdict string",
            ["seq"],
            ArrivalSortedLayout(),
        )

    def _receive_code_requests(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's valid requests and return those not seen before."""
        return self.code_requests.keep_first(
            batch_id, accounts.validate_code_requests(batch_df).filter(is_accepted())
        )

    def _revised_attempts(
        self, new_requests_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the attempt outcomes that the new requests add and those that they retract.

        A request affects attempts only within a code's lifetime. Attempts at the boundary of that window may
        be evaluated incorrectly, but identically with and without the request, so the errors cancel out.
        """
        window_df = materialize(
            self.code_requests.read(
                TimeWindowLookup(new_requests_df, "email", CODE_LIFETIME_SECONDS)
            )
        )
        current_df, previous_df = run_concurrently(
            self.spark,
            lambda: materialize(accounts.evaluate_login_attempts(window_df)),
            lambda: materialize(
                accounts.evaluate_login_attempts(
                    window_df.join(new_requests_df, "seq", "left_anti")
                )
            ),
        )
        join_keys = ["seq", "outcome"]
        return current_df.join(previous_df, join_keys, "left_anti"), previous_df.join(
            current_df, join_keys, "left_anti"
        )


class LoginCounters(_VerificationCodeConsumer):
    """Counts issued codes and login attempt outcomes per email.

    Each batch gets the current counters for its emails from Spark's state store.
    An email's counters are fully recomputed only when a late request invalidates its latest successful login.
    """

    name = "login_counters"
    subscription = "kind IN ('issue', 'verify')"
    catch_up_passes = 2

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        counts_ddl = ", ".join(f"{name} bigint" for name in _CODE_COUNT_COLUMNS)
        self.counters = self.table(
            "counters",
            f"email string, {counts_ddl}, last_success_at timestamp",
            ["email"],
        )
        self._memory = StateStoreMirror(self.counters)

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return union_by_name([log_df, self._memory.track(log_df)])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.filed(batch_df) as staged_df:
            if not self._memory.has_news(staged_df):
                return
            new_requests_df = self._receive_code_requests(staged_df, batch_id)
            if batch_id == 0:
                self.counters.refresh(batch_id, None, self._counted_afresh(None))
            else:
                existing_df = materialize(
                    self._memory.recall(staged_df, new_requests_df, batch_id)
                )
                self.counters.replace(
                    batch_id,
                    lambda: existing_df,
                    self._counted_on(existing_df, new_requests_df),
                )

    def _counted_afresh(self, email_filter: BatchKeyFilter | None) -> DataFrame:
        requests_df = self.code_requests.read(email_filter)
        return accounts.count_code_outcomes(
            requests_df, accounts.evaluate_login_attempts(requests_df)
        )

    def _counted_on(
        self, existing_df: DataFrame, new_requests_df: DataFrame
    ) -> DataFrame:
        added_df, retracted_df = self._revised_attempts(new_requests_df)
        decrements_df = accounts.count_code_outcomes(
            new_requests_df.limit(0), retracted_df
        ).withColumns({name: -col(name) for name in _CODE_COUNT_COLUMNS})
        counters_df = (
            union_by_name(
                [
                    existing_df,
                    accounts.count_code_outcomes(new_requests_df, added_df),
                    decrements_df.drop("last_success_at"),
                ]
            )
            .groupBy("email")
            .agg(
                *[F.sum(name).alias(name) for name in _CODE_COUNT_COLUMNS],
                F.max("last_success_at").alias("last_success_at"),
            )
        )
        invalidated_df = materialize(
            existing_df.join(decrements_df, ["email", "last_success_at"], "left_semi")
        )
        if invalidated_df.isEmpty():
            return counters_df
        recomputed_df = self._counted_afresh(
            BatchKeyFilter(invalidated_df, "email")
        ).join(invalidated_df, "email", "left_semi")
        return counters_df.join(invalidated_df, "email", "left_anti").unionByName(
            recomputed_df
        )


class SessionTracker(_VerificationCodeConsumer):
    """Counts the calls made during each session and after it ended.

    A login or logout may arrive after the calls it affects, and a late attempt can even invalidate a
    login by consuming its code first. Spark's state store tracks the ``seq`` range of each token's login attempts,
    so a batch reads only the Parquet pages that contain its tokens' sessions, and none for an unknown token.
    Stored logouts are read only around a new login, and stored calls only for a session that is new or whose end changed.
    """

    name = "session_activity"
    subscription = "kind IN ('issue', 'verify', 'logout', 'call')"
    catch_up_passes = 2

    def __init__(self, warehouse: Warehouse, users_df: DataFrame) -> None:
        super().__init__(warehouse)
        self.users = users_df
        self.logouts = self.table(
            "logouts", TOKEN_USE_SCHEMA, ["seq"], ArrivalSortedLayout()
        )
        self.calls = self.table(
            "calls", TOKEN_USE_SCHEMA, ["seq"], ArrivalSortedLayout()
        )
        self.tokens = self.table(
            "tokens", "session_id string, low bigint, high bigint", ["session_id"]
        )
        self.sessions = self.table(
            "sessions",
            "login_seq bigint, session_id string, email string, valid_from timestamp, valid_to timestamp, "
            "live_calls bigint, last_live_call_at timestamp, calls_after_end bigint",
            ["login_seq"],
            ArrivalSortedLayout(column="login_seq"),
        )
        self._memory = StateStoreMirror(self.tokens)

    def prepare(self, log_df: DataFrame) -> DataFrame:
        token = when(col("kind") == "call", sessions.bearer_token()).otherwise(
            col("session_id")
        )
        return union_by_name(
            [log_df, self._memory.track(log_df.select(token.alias("session_id")))]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.filed(batch_df) as staged_df:
            if not self._memory.has_news(staged_df):
                return
            new_requests_df, logouts_df, calls_df = run_concurrently(
                self.spark,
                lambda: self._receive_code_requests(staged_df, batch_id),
                lambda: self.logouts.keep_first(
                    batch_id, sessions.extract_logout_requests(staged_df)
                ),
                lambda: self.calls.keep_first(
                    batch_id,
                    sessions.extract_gateway_calls(staged_df).filter(
                        isnotnull("session_id")
                    ),
                ),
            )
            seq_ranges_df, (logins_df, retracted_df) = run_concurrently(
                self.spark,
                lambda: self._locate(
                    staged_df,
                    batch_id,
                    new_requests_df,
                    union_by_name([logouts_df, calls_df]).select("session_id"),
                ),
                lambda: self._revised_logins(new_requests_df, batch_id),
            )
            if batch_id == 0:
                intervals_df = sessions.build_session_intervals(logins_df, logouts_df)
                self.sessions.refresh(
                    batch_id, None, sessions.session_activity(intervals_df, calls_df)
                )
            else:
                seq_ranges_df = materialize(
                    seq_ranges_df.unionByName(_get_session_seq_ranges(retracted_df))
                )
                session_filter = BatchKeyFilter(
                    seq_ranges_df,
                    "session_id",
                    within=build_range_filter(seq_ranges_df, "login_seq"),
                )
                existing_df = materialize(self.sessions.read(session_filter))
                retained_df = existing_df.withColumn("seq", col("login_seq")).join(
                    retracted_df, "seq", "left_anti"
                )
                intervals_df = materialize(
                    self._intervals(retained_df, logins_df, logouts_df)
                )
                self.sessions.replace(
                    batch_id,
                    lambda: existing_df,
                    self._counted_on(retained_df, intervals_df, calls_df),
                )

    def _locate(
        self,
        batch_df: DataFrame,
        batch_id: int,
        new_requests_df: DataFrame,
        used_tokens_df: DataFrame,
    ) -> DataFrame:
        """Extend each token's ``seq`` range with the new login attempts and return the ranges for ``used_tokens_df``."""
        new_ranges_df = _get_session_seq_ranges(
            new_requests_df.filter(col("kind") == "verify")
        )
        existing_df = materialize(
            self._memory.recall(
                batch_df,
                used_tokens_df.union(new_ranges_df.select("session_id")),
                batch_id,
            )
        )
        by_token = existing_df.unionByName(new_ranges_df).groupBy("session_id")
        seq_ranges_df = by_token.agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
        # Skip empty commits: they never reach the state store, so every later batch would have to read them.
        if not new_ranges_df.isEmpty():
            self.tokens.replace(batch_id, lambda: existing_df, seq_ranges_df)
        return seq_ranges_df.join(used_tokens_df.distinct(), "session_id", "left_semi")

    def _revised_logins(
        self, new_requests_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the logins with a token that the new requests add, and the successful attempts that they retract."""
        if batch_id:
            attempt_changes = self._revised_attempts(new_requests_df)
        else:
            attempts_df = accounts.evaluate_login_attempts(new_requests_df)
            attempt_changes = attempts_df, attempts_df.limit(0)
        added_df, retracted_df = (
            df.filter((col("outcome") == OK) & isnotnull("session_id"))
            for df in attempt_changes
        )
        return (
            materialize(
                accounts.logins(
                    added_df,
                    filter_to_scope(
                        get_affected_keys(batch_id, "email", added_df), self.users
                    ),
                )
            ),
            retracted_df,
        )

    def _intervals(
        self, existing_df: DataFrame, logins_df: DataFrame, new_logouts_df: DataFrame
    ) -> DataFrame:
        """Build validity intervals for existing sessions and new logins. Only a new logout can shorten an existing one."""
        stored_logouts_df = self.logouts.read(
            TimeWindowLookup(logins_df, "session_id", SESSION_LIFETIME_SECONDS)
        )
        intervals_df = sessions.build_session_intervals(
            union_by_name(
                [
                    existing_df.selectExpr(
                        "seq", "session_id", "email", "valid_from AS ts"
                    ),
                    logins_df,
                ]
            ),
            stored_logouts_df.unionByName(
                new_logouts_df.select(*stored_logouts_df.columns)
            ),
        )
        joined_df = intervals_df.join(
            existing_df.selectExpr("seq", "valid_to AS known_end"), "seq", "left"
        )
        return joined_df.withColumn("valid_to", least("valid_to", "known_end")).drop(
            "known_end"
        )

    def _counted_on(
        self, existing_df: DataFrame, intervals_df: DataFrame, new_calls_df: DataFrame
    ) -> DataFrame:
        join_keys = ["seq", "valid_to"]
        unchanged_df, changed_df = (
            intervals_df.join(existing_df, join_keys, how)
            for how in ("left_semi", "left_anti")
        )
        partial_counts = [
            existing_df.join(intervals_df, join_keys, "left_semi"),
            sessions.session_activity(unchanged_df, new_calls_df),
        ]
        (earliest_login_micros,) = changed_df.agg(
            F.min(unix_micros("valid_from"))
        ).first()
        if earliest_login_micros is not None:
            call_filter = BatchKeyFilter(
                changed_df,
                "session_id",
                within=col("ts") >= timestamp_micros(lit(earliest_login_micros)),
            )
            partial_counts.append(
                sessions.session_activity(changed_df, self.calls.read(call_filter))
            )
        return (
            union_by_name(partial_counts)
            .groupBy(*_SESSION_COLUMNS)
            .agg(
                F.sum("live_calls").alias("live_calls"),
                F.max("last_live_call_at").alias("last_live_call_at"),
                F.sum("calls_after_end").alias("calls_after_end"),
            )
        )


def _get_session_seq_ranges(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.filter(isnotnull("session_id")).selectExpr(
        "session_id", "seq AS low", "seq AS high"
    )
