"""Jobs for one-time code sign-in and the accounts table."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.domain import CODE_LIFETIME_SECONDS, USER_TOPIC
from platewise.functions.rules import is_accepted
from platewise.operators import accounts, events
from platewise.operators.event_types import LOGIN_SUCCESS
from platewise.operators.keyed import KeyFilter, join_skewed
from platewise.operators.lookups import extract_user_requests
from platewise.plans.state import Platform
from platewise.session import run_concurrently, materialize
from platewise.sources.export import Export
from platewise.sources.journal import Journal, JournalRevision
from platewise.sources.warehouse import Warehouse


def validate_auth_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the role, email and code length of code requests and login attempts."""
    verdicts = materialize(
        _read_code_requests(Export(spark, data_dir)).drop("code", "session_id")
    )
    Warehouse(spark, out_dir).record_refusals("code_requests", verdicts)
    return verdicts.select("seq", "kind", "verdict")


def verify_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each login attempt against the latest one-time code issued to its email."""
    attempts = accounts.evaluate_login_attempts(
        _read_code_requests(Export(spark, data_dir))
    )
    return attempts.select("seq", "email", "outcome", "issue_seq")


def code_guess_bursts(
    spark: SparkSession, data_dir: str, gap_seconds: int = 300, min_failures: int = 5
) -> DataFrame:
    """Detect bursts of failed login attempts per email, a sign of brute-force code guessing."""
    attempts = accounts.evaluate_login_attempts(
        _read_code_requests(Export(spark, data_dir))
    )
    return accounts.detect_failure_bursts(attempts, gap_seconds, min_failures)


def upsert_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Upsert accounts from successful logins, inserting new users and updating the timestamps of existing ones.

    Returns the accounts, with ``is_new`` set for those not in the export.
    """
    platform = Platform(spark, data_dir, out_dir)
    LoginStore(platform).update(platform.requests("access_log", before))
    users = _flag_new_users(platform, platform.current("user_accounts"), "id")
    return users.select("email", *users.drop("email").columns)


def login_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the accounts, and publish ``user.login_success`` for every completed login; returns the messages."""
    platform = Platform(spark, data_dir, out_dir)
    successful_logins = LoginStore(platform).update(
        platform.requests("access_log"), announce=True
    )
    messages = accounts.build_login_messages(
        successful_logins, platform.table("user_accounts").read()
    )
    return _flag_new_users(platform, messages, "user_id").selectExpr(
        "seq",
        "msg_key",
        "event_time",
        "role AS user_role",
        "is_new",
        "user_id",
        "payload",
    )


def inactivity_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = datetime(2025, 1, 15, tzinfo=timezone.utc),
    hours: float = 2,
) -> DataFrame:
    """Deactivate accounts not verified in the ``hours`` before ``as_of`` and publish the deactivation events."""
    platform = Platform(spark, data_dir, out_dir)
    table = platform.table("user_accounts")
    deactivate_idle = partial(
        accounts.deactivate, is_chosen=accounts.is_idle(as_of, hours), at=as_of
    )
    updated_users = deactivate_idle(table.read())
    # Publish before merging so that a retry after a partial failure selects the same accounts.
    platform.warehouse.publish(
        USER_TOPIC, accounts.build_deactivation_messages(updated_users)
    )
    table.merge(updated_users.filter("deactivated"), deactivate_idle)
    return updated_users.select(
        "id", "email", "is_active", "last_verified_at", "updated_at", "deactivated"
    )


def deactivate_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Deactivate the requested accounts and return the outcome for every account and requested ID.

    ``requests_path`` is any Parquet table with ``id`` and ``ts`` columns. If omitted, the internal user calls
    in the access log are used as the requests.
    """
    platform = Platform(spark, data_dir, out_dir)
    requests = (
        spark.read.parquet(requests_path)
        if requests_path
        else extract_user_requests(platform.requests("access_log"))
    )
    table = platform.table("user_accounts")
    outcomes = materialize(accounts.apply_deactivation_requests(table.read(), requests))
    updates = outcomes.filter("requests > 0 AND outcome != 'NOT_FOUND'")
    table.merge(
        updates,
        lambda users: users.join(updates, "id", "anti").unionByName(
            updates.select(*users.columns)
        ),
    )
    return outcomes.select(
        "id",
        "outcome",
        "requests",
        "email",
        "is_active",
        "last_verified_at",
        "updated_at",
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts per role from login events."""
    log = Export(spark, data_dir).read("event_log")
    return accounts.count_active_users(events.deduplicate_events(log, LOGIN_SUCCESS))


class LoginStore:
    """Maintains a warehouse's journal of code requests, and the accounts and login events derived from it.

    The result matches a single run regardless of how the log is split across runs or in what order they execute.
    The exception is a deactivation, which is not re-evaluated even if an earlier sign-in arrives late.
    """

    # Tokens are excluded from the journal because, unlike codes, they remain valid for hours.
    SCHEMA = "seq bigint, ts timestamp, kind string, email string, code string, user_role string, verdict string"

    def __init__(self, platform: Platform) -> None:
        self.platform = platform
        self.users = platform.table("user_accounts")
        self.journal = Journal(platform.warehouse, "sign_ins", self.SCHEMA, "email")

    def update(self, access_log: DataFrame, announce: bool = False) -> DataFrame:
        """Ingest new requests from the access log and return all of its successful login attempts."""
        requests = materialize(
            accounts.validate_code_requests(access_log).drop("session_id")
        )
        verdicts, _ = run_concurrently(
            self.platform.spark,
            lambda: self.journal.process(
                requests.filter(is_accepted()).drop("verdict"),
                self._judge,
                table=self._store,
            ),
            lambda: self.platform.warehouse.record_refusals(
                "code_requests", requests.drop("code")
            ),
        )
        if announce:
            self.journal.deliver(topic=self._announce)
        return _filter_successful_logins(verdicts)

    def _judge(self, new_requests: DataFrame, replayed: DataFrame) -> DataFrame:
        prior_requests = self.journal.since(new_requests, CODE_LIFETIME_SECONDS).join(
            replayed, ["seq", "ts"], "anti"
        )
        return accounts.evaluate_requests_incrementally(
            new_requests.unionByName(replayed.drop("verdict")), prior_requests
        )

    def _store(self, revision: JournalRevision) -> None:
        """Upsert accounts. History is read only for emails with a login invalidated by a late attempt using its code."""
        reverted_emails = materialize(
            _filter_successful_logins(revision.turned()[1]).select("email").distinct()
        )
        reverted_filter = KeyFilter(reverted_emails)
        exported_users = reverted_filter.pick(
            self.platform.export.read("user_accounts")
        )
        successful_logins = _filter_successful_logins(
            revision.verdicts.unionByName(self.journal.entries.read(reverted_filter))
        )
        self.users.merge(
            _filter_successful_logins(revision.changes),
            lambda users: accounts.upsert_users_from_logins(
                accounts.revert_login_updates(users, reverted_emails, exported_users),
                successful_logins,
            ),
        )

    def _announce(self, revision: JournalRevision) -> None:
        users = self.users.find(
            _filter_successful_logins(revision.changes).select("email")
        )
        messages = [
            accounts.build_login_messages(_filter_successful_logins(df), users)
            for df in (revision.verdicts, revision.replaced)
        ]
        self.platform.warehouse.publish(USER_TOPIC, *messages)


def read_successful_logins(export: Export) -> DataFrame:
    """Return the exported login attempts that supplied the correct code before it expired."""
    return accounts.get_successful_logins(_read_code_requests(export))


def _read_code_requests(export: Export) -> DataFrame:
    return accounts.validate_code_requests(export.read("access_log"))


def _filter_successful_logins(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(is_accepted() & (col("kind") == "verify"))


def _flag_new_users(platform: Platform, df: DataFrame, user_id_col: str) -> DataFrame:
    """Add an ``is_new`` column that is true for users not in the export."""
    exported_users = platform.export.read("user_accounts").selectExpr(
        f"id AS {user_id_col}", "false AS is_new"
    )
    return join_skewed(df, exported_users, user_id_col, "left").fillna({"is_new": True})
