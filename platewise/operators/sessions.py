"""Build session intervals and audit gateway calls against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    regexp_replace,
    struct,
    when,
)

from platewise.domain import SESSION_LIFETIME_SECONDS
from platewise.functions.rules import first_matching_label
from platewise.functions.times import SECONDS_PER_HOUR, period_start, add_seconds
from platewise.operators.keyed import select_requests_by_kind, union_by_name
from platewise.operators.sequences import (
    PreviousNonNull,
    RunningSum,
    join_as_of,
    newest_first_sort_key,
    with_running_measures,
)
from platewise.session import materialize

# Maps each path prefix to the back-end service that the gateway routes it to.
ROUTES = {
    "/api/auth": "auth",
    "/api/restaurants": "restaurant",
    "/api/categories": "restaurant",
    "/api/foods": "restaurant",
    "/api/orders": "order",
    "/api/kitchen": "kitchen",
    "/api/billing": "billing",
    "/api/analytics": "analytics",
}


def extract_logout_requests(access_log: DataFrame) -> DataFrame:
    """Return logout requests that have a session ID. Duplicates are harmless and are not removed."""
    logouts = access_log.filter(
        (col("kind") == "logout") & col("session_id").isNotNull()
    )
    return logouts.select("seq", "ts", "session_id")


def build_session_intervals(
    logins: DataFrame,
    logouts: DataFrame,
    lifetime_seconds: int = SESSION_LIFETIME_SECONDS,
) -> DataFrame:
    """Build a validity interval for each login that received a token, ending at its next logout or expiry.

    Calls do not extend a session, and a new login does not end older sessions.
    """
    session_starts = logins.filter(isnotnull("session_id")).select(
        "seq", "session_id", "email", "ts"
    )
    logout_versions = logouts.distinct().withColumn("version", col("ts"))
    # Reversing the time order makes this a forward as-of join, matching each login to its next logout.
    matched = join_as_of(
        session_starts,
        logout_versions,
        "session_id",
        at=newest_first_sort_key("ts"),
        since=newest_first_sort_key("ts"),
    )
    expiry = add_seconds("ts", lifetime_seconds)
    return matched.select(
        "seq",
        "session_id",
        "email",
        col("ts").alias("valid_from"),
        least("version", expiry).alias("valid_to"),
        when(col("version") < expiry, "LOGOUT")
        .otherwise("EXPIRED")
        .alias("end_reason"),
    )


def bearer_token() -> Column:
    """Extract the token from the authorization header by stripping the ``Bearer`` scheme."""
    return regexp_replace("auth_header", r"\A(?:Bearer )++", "")


def extract_gateway_calls(access_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated calls with their ``service`` and either a token (``session_id``) or a ``verdict``.

    PUBLIC, MISSING_HEADER and BAD_HEADER are assigned here because they need no session lookup.
    """
    path = col("url_path")
    header = col("auth_header")
    verdict = first_matching_label(
        ("PUBLIC", path.startswith("/api/auth") | path.endswith("/health")),
        ("MISSING_HEADER", header.isNull()),
        ("BAD_HEADER", ~header.startswith("Bearer ")),
        otherwise=None,
    )
    service = first_matching_label(
        *[(name, path.startswith(prefix)) for prefix, name in ROUTES.items()],
        otherwise="none",
    )
    token = when(verdict.isNull(), bearer_token())
    return select_requests_by_kind(
        access_log,
        ["call"],
        service.alias("service"),
        verdict.alias("verdict"),
        token.alias("session_id"),
        *columns,
    )


def authorize(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fill each null ``verdict`` with ALLOWED or NO_SESSION, adding ``login_seq`` and ``email`` to allowed calls.

    When sessions share a token, a later session never ends before an earlier one, so only the most
    recently started session needs to be checked.
    """
    versions = sessions.withColumn("version", struct("seq", "email", "valid_to"))
    matched = join_as_of(
        calls, versions, "session_id", at=col("ts"), since=col("valid_from")
    )
    is_active = col("ts") < col("version.valid_to")
    auth_cols = {
        "verdict": coalesce(
            "verdict", when(is_active, "ALLOWED").otherwise("NO_SESSION")
        ),
        "login_seq": when(is_active, col("version.seq")),
        "email": when(is_active, col("version.email")),
    }
    return matched.withColumns(auth_cols).drop("version")


def compute_hourly_traffic(audited_calls: DataFrame) -> DataFrame:
    """Count calls, rejected calls and distinct signed-in users per service and UTC hour."""
    return audited_calls.groupBy(
        "service", period_start("ts", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        count("*").alias("calls"),
        count_if(~col("verdict").isin("PUBLIC", "ALLOWED")).alias("refused"),
        count_distinct("email").alias("signed_in_users"),
    )


def session_activity(sessions: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the calls made with each session's token while the session was active and after it ended.

    Marker rows capture the token's running call count at session start, at session end and after the
    last call. The counts are the differences between markers, which avoids joining sessions to calls.
    """
    marker_types = ("start", "end", "final")
    marker_type = col("reading")
    markers = sessions.withColumn("reading", explode(lit(list(marker_types)))).select(
        "session_id",
        "seq",
        when(marker_type == "start", col("valid_from"))
        .otherwise(col("valid_to"))
        .alias("ts"),
        "reading",
        "email",
        "valid_from",
        "valid_to",
    )
    token_calls = calls.filter(isnotnull("session_id")).select(
        "session_id", "seq", "ts"
    )
    is_call = marker_type.isNull()
    # False sorts first, so a marker precedes calls with the same timestamp and "final" markers sort last.
    running_counts = with_running_measures(
        materialize(union_by_name([markers, token_calls])),
        "session_id",
        [marker_type.eqNullSafe("final"), "ts", is_call, "seq"],
        calls=RunningSum(is_call.cast("int")),
        last_call_at=PreviousNonNull(when(is_call, col("ts"))),
    )
    start, end, final = (
        F.max(when(marker_type == name, struct("calls", "last_call_at")))
        for name in marker_types
    )
    return (
        running_counts.filter(~is_call)
        .groupBy(
            col("seq").alias("login_seq"),
            "session_id",
            "email",
            "valid_from",
            "valid_to",
        )
        .agg(
            (end.calls - start.calls).alias("live_calls"),
            when(end.calls > start.calls, end.last_call_at).alias("last_live_call_at"),
            (final.calls - end.calls).alias("calls_after_end"),
        )
    )
