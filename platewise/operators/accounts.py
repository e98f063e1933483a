"""One-time login codes and user accounts, derived from the access log.

Operators that update accounts maintain ``deactivated_at`` alongside the service's columns. It holds the time an
operator deactivated the account, or null, and distinguishes late-arriving logins from logins after deactivation.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from platewise.domain import (
    CODE_LENGTH,
    CODE_LIFETIME_SECONDS,
    MAX_EMAIL_LENGTH,
    USER_ROLES,
)
from platewise.functions.ids import derived_id
from platewise.functions.rules import (
    OK,
    is_not_true,
    first_matching_label,
    is_true,
    is_accepted,
)
from platewise.functions.times import period_number, add_seconds, utc_date
from platewise.operators.event_types import LOGIN_SUCCESS, USER_DEACTIVATED
from platewise.operators.events import encode
from platewise.operators.keyed import (
    REQUEST_SORT_COLUMNS,
    join_skewed,
    oldest_per_key,
    select_requests_by_kind,
    union_by_name,
)
from platewise.operators.sequences import PreviousNonNull, with_running_measures
from platewise.session import materialize

CODE_REQUEST_KINDS = ("issue", "verify")
WRONG_CODE = "INVALID_CODE"
NO_CODE = "NOT_FOUND_OR_EXPIRED"
ACTIVITY_WINDOWS = {"weekly_users": 7, "monthly_users": 30}

# Email address syntax from the HTML standard, with the local part limited to 64 characters.
_DOMAIN_LABEL = "[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
EMAIL_PATTERN = rf"\A[A-Za-z0-9.!#$%&'*+/=?^_`{{|}}~-]{{1,64}}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*\z"


def is_valid_email(email: Column) -> Column:
    """Check whether the entire string, without trimming, is a well-formed email address."""
    return (length(email) <= MAX_EMAIL_LENGTH) & email.rlike(EMAIL_PATTERN)


def validate_code_requests(access_log: DataFrame) -> DataFrame:
    """Return deduplicated code issues and login attempts with a ``verdict`` on role, email and code length."""
    verdict = first_matching_label(
        ("INVALID_ROLE", is_not_true(col("user_role").isin(*USER_ROLES))),
        ("INVALID_EMAIL", is_not_true(is_valid_email(col("email")))),
        ("INVALID_CODE_LENGTH", is_not_true(length("code") == CODE_LENGTH)),
    )
    requests = select_requests_by_kind(
        access_log,
        CODE_REQUEST_KINDS,
        "kind",
        "email",
        "code",
        "user_role",
        "session_id",
    )
    return requests.withColumn("verdict", verdict)


def evaluate_login_attempts(
    requests: DataFrame, code_lifetime_seconds: int = CODE_LIFETIME_SECONDS
) -> DataFrame:
    """Return the login attempts in validated requests, with their ``outcome`` and matching ``issue_seq``.

    Issuing a code replaces the email's previous one, and every valid attempt consumes it, whether correct or not.
    An attempt therefore has an active code if and only if the previous valid request is an unexpired issue.
    """
    valid_request = when(is_accepted(), struct("kind", "seq", "ts", "code"))
    history = with_running_measures(
        materialize(requests),
        "email",
        REQUEST_SORT_COLUMNS,
        before=PreviousNonNull(valid_request),
    )
    has_active_code = (
        is_accepted()
        & (col("before.kind") == "issue")
        & (col("ts") < add_seconds("before.ts", code_lifetime_seconds))
    )
    outcome = first_matching_label(
        ("MALFORMED", ~is_accepted()),
        (NO_CODE, is_not_true(has_active_code)),
        (WRONG_CODE, col("code") != col("before.code")),
    )
    return history.filter(col("kind") == "verify").select(
        "seq",
        "ts",
        "email",
        "user_role",
        "session_id",
        outcome.alias("outcome"),
        when(has_active_code, col("before.seq")).alias("issue_seq"),
    )


def get_successful_logins(requests: DataFrame) -> DataFrame:
    """Return the login attempts in validated requests that supplied the correct code before it expired."""
    attempts = evaluate_login_attempts(requests.filter(is_accepted()))
    return attempts.filter(col("outcome") == OK).drop("outcome", "issue_seq")


def evaluate_requests_incrementally(
    requests: DataFrame, previous_requests: DataFrame
) -> DataFrame:
    """Add a ``verdict`` to valid requests: OK for a code issue, or the outcome for a login attempt.

    Attempts may consume unused codes issued in ``previous_requests``.
    """
    all_requests = requests.unionByName(previous_requests.select(*requests.columns))
    attempts = evaluate_login_attempts(
        all_requests.withColumns({"verdict": lit(OK), "session_id": lit("")})
    )
    verdicts = attempts.selectExpr("seq", "ts", "email", "outcome AS verdict")
    return requests.join(verdicts, ["seq", "ts", "email"], "left").fillna(OK, "verdict")


def count_code_outcomes(valid_requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count the issued codes and login attempt outcomes for each email."""
    issues = valid_requests.filter(col("kind") == "issue").select("email")
    outcome = col("outcome")
    return (
        union_by_name([attempts, issues])
        .groupBy("email")
        .agg(
            count_if(outcome.isNull()).alias("issued"),
            count_if(outcome == OK).alias("succeeded"),
            count_if(outcome == WRONG_CODE).alias("wrong"),
            count_if(outcome == NO_CODE).alias("without_code"),
            F.max(when(outcome == OK, col("ts"))).alias("last_success_at"),
        )
    )


def upsert_users_from_logins(
    users: DataFrame, successful_logins: DataFrame
) -> DataFrame:
    """Upsert accounts from successful logins, which must be complete for each email from its first one onward.

    The first login of an unknown email creates an account with the requested role; a late-arriving earlier login
    overrides that role and creation time. Other logins only update the verification time, even for inactive accounts.
    If several accounts share an email, its logins apply to the oldest.
    """
    login_stats = successful_logins.groupBy("email").agg(
        F.min(struct(*REQUEST_SORT_COLUMNS, "user_role")).alias("first"),
        F.max("ts").alias("last_ts"),
    )
    stats_with_id = login_stats.join(
        oldest_per_key(users, "email").select("email", "id"), "email", "left"
    )
    updates = stats_with_id.withColumn(
        "id", coalesce("id", derived_id("user", "email"))
    )
    creates_account = isnull("created_at") | (
        col("id") == derived_id("user", "email")
    ) & expr("first.ts <= created_at")
    new_updated_at = when(isnotnull("last_ts"), greatest("last_ts", "deactivated_at"))
    merged_columns = {
        "user_role": when(creates_account, col("first.user_role")).otherwise(
            col("user_role")
        ),
        "is_active": coalesce("is_active", lit(True)),
        "last_verified_at": coalesce("last_ts", "last_verified_at"),
        "created_at": when(creates_account, col("first.ts")).otherwise(
            col("created_at")
        ),
        "updated_at": coalesce(new_updated_at, "updated_at"),
    }
    accounts = users.join(updates, ["id", "email"], "full").withColumns(merged_columns)
    return accounts.filter(isnotnull("created_at")).select(*users.columns)


def revert_login_updates(
    users: DataFrame, emails: DataFrame, exported_users: DataFrame
) -> DataFrame:
    """Reset the role and timestamps of the accounts for ``emails`` to their exported values, or null.

    ``emails`` must be distinct. Deactivations are preserved. ``upsert_users_from_logins`` then repopulates
    the columns and drops any account that no longer has a successful login to create it.
    """
    columns = ["user_role", "last_verified_at", "created_at", "updated_at"]
    original = {name: col(f"original.{name}") for name in columns}
    original["updated_at"] = coalesce("deactivated_at", original["updated_at"])
    return (
        users.join(emails.withColumn("is_undone", lit(True)), "email", "left")
        .join(
            exported_users.select("id", struct(*columns).alias("original")),
            "id",
            "left",
        )
        .withColumns(
            {
                name: when(col("is_undone"), original[name]).otherwise(col(name))
                for name in columns
            }
        )
        .select(*users.columns)
    )


def logins(successful_logins: DataFrame, users: DataFrame) -> DataFrame:
    """Return the successful logins, excluding those for inactive accounts."""
    return join_skewed(
        successful_logins,
        users.filter("NOT is_active").select("email"),
        "email",
        "left_anti",
    )


def build_login_messages(successful_logins: DataFrame, users: DataFrame) -> DataFrame:
    """One ``user.login_success`` message per success whose email had no inactive account at the time.

    ``users`` are the accounts after these successes. A message has the account's role, not the requested one.
    """
    accounts = users.groupBy("email").agg(
        F.min(struct("created_at", "id", "user_role")).alias("account"),
        expr("some(NOT is_active AND deactivated_at IS NULL)").alias("was_closed"),
        F.min("deactivated_at").alias("closed_at"),
    )
    role = col("account.user_role")
    events = (
        join_skewed(
            successful_logins.selectExpr("seq", "ts AS event_time", "email"),
            accounts,
            "email",
            "left",
        )
        .filter(is_not_true(expr("was_closed OR closed_at <= event_time")))
        .withColumns(
            {
                "user_id": coalesce("account.id", derived_id("user", "email")),
                "role": role,
            }
        )
    )
    return encode(events, LOGIN_SUCCESS, "user_id", "seq")


def is_idle(as_of: datetime, hours: float) -> Column:
    """Check whether an account is active and was last verified more than ``hours`` before ``as_of``."""
    return col("is_active") & (col("last_verified_at") < as_of - timedelta(hours=hours))


def deactivate(users: DataFrame, is_chosen: Column, at: datetime) -> DataFrame:
    """Deactivate the accounts that match ``is_chosen`` and flag them in the ``deactivated`` column."""
    return users.withColumns(
        {
            "is_active": col("is_active") & is_not_true(is_chosen),
            "updated_at": when(is_chosen, lit(at)).otherwise(col("updated_at")),
            "deactivated_at": when(is_chosen, lit(at)).otherwise(col("deactivated_at")),
            "deactivated": is_true(is_chosen),
        }
    )


def apply_deactivation_requests(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply deactivation requests (``id``, ``ts``) to accounts, adding a ``requests`` count and an ``outcome``.

    ``updated_at`` is set to the time of the account's latest request, even if it was already inactive. An unknown
    id produces a placeholder row with the outcome NOT_FOUND, which is not an account.
    """
    request_stats = requests.groupBy("id").agg(
        count("*").alias("requests"), F.max("ts").alias("last_ts")
    )
    outcome = first_matching_label(
        ("NOT_FOUND", isnull("is_active")),
        ("KEPT", isnull("requests")),
        ("ALREADY_INACTIVE", ~col("is_active")),
        otherwise="DEACTIVATED",
    )
    return users.join(request_stats, "id", "full").withColumns(
        {
            "outcome": outcome,
            "is_active": when(
                isnotnull("is_active"), col("is_active") & isnull("requests")
            ),
            "updated_at": when(
                isnotnull("is_active"), coalesce("last_ts", "updated_at")
            ),
            "deactivated_at": when(col("is_active"), col("last_ts")).otherwise(
                col("deactivated_at")
            ),
            "requests": coalesce("requests", lit(0)),
        }
    )


def build_deactivation_messages(users: DataFrame) -> DataFrame:
    """One ``user.deactivated`` message per account that is marked ``deactivated``."""
    at = col("updated_at")
    events = users.filter("deactivated").withColumns(
        {
            "user_id": col("id"),
            "deactivated_at": at,
            "event_time": at,
            "occasion": unix_micros(at),
        }
    )
    return encode(events, USER_DEACTIVATED, "user_id", "occasion")


def detect_failure_bursts(
    attempts: DataFrame, gap_seconds: int, min_failures: int
) -> DataFrame:
    """Sessionize each email's failed attempts into bursts, with consecutive failures under ``gap_seconds`` apart.

    Failures in the same time bucket of that length always belong to one burst. Pre-aggregating by bucket limits
    skew: an email under a brute-force attack sends only one row per bucket to the window function.
    """
    failures = attempts.filter(col("outcome").isin(WRONG_CODE, NO_CODE))
    buckets = failures.groupBy(
        "email", period_number("ts", gap_seconds).alias("slot")
    ).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        count("*").alias("failures"),
        count_if(col("outcome") == WRONG_CODE).alias("wrong_codes"),
    )
    email_window = Window.partitionBy("email").orderBy("slot")
    continues_burst = col("started_at") < add_seconds(
        lag("ended_at").over(email_window), gap_seconds
    )
    return (
        buckets.withColumn("opens", is_not_true(continues_burst).cast("int"))
        .withColumn("burst", F.sum("opens").over(email_window))
        .groupBy("email", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.sum("wrong_codes").alias("wrong_codes"),
        )
        .filter(col("failures") >= min_failures)
        .drop("burst")
    )


def count_active_users(login_events: DataFrame) -> DataFrame:
    """Compute exact daily and trailing-window active user counts for each ``user_role`` and day with logins.

    A login keeps its user active for the window length, excluding any overlap with the user's previous login.
    Each active day therefore emits a +1 and a -1 delta, and the window counts are running sums of these deltas.
    """
    day = col("day")
    user_days = (
        login_events.groupBy(
            col("role").alias("user_role"),
            "user_id",
            utc_date("event_time").alias("day"),
        )
        .agg(count("*").alias("logins"))
        .withColumn(
            "previous",
            lag(day).over(Window.partitionBy("user_role", "user_id").orderBy(day)),
        )
    )
    deltas = [
        (day, "logins", col("logins")),
        (day, "daily_users", 1),
        (day, "first_seen_users", isnull("previous")),
    ]
    for name, days in ACTIVITY_WINDOWS.items():
        deltas += [
            (greatest(day, date_add("previous", days)), name, 1),
            (date_add(day, days), name, -1),
        ]
    delta_structs = [
        struct(
            effective_day.alias("day"),
            lit(name).alias("measure"),
            lit(delta).cast("bigint").alias("step"),
        )
        for effective_day, name, delta in deltas
    ]
    running_window = Window.partitionBy("user_role").orderBy(day)
    measures = ["logins", "daily_users", *ACTIVITY_WINDOWS, "first_seen_users"]
    return (
        user_days.select("user_role", inline(array(*delta_structs)))
        .groupBy("user_role", "day")
        .agg(
            *[
                F.sum(when(col("measure") == name, col("step"))).alias(name)
                for name in measures
            ]
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ACTIVITY_WINDOWS}
        )
        .filter(isnotnull("logins"))
    )
