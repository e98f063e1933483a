"""Jobs that build session intervals and audit the calls that the gateway allowed or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import accounts, ownership, sessions
from platewise.operators.keyed import KeyFilter, union_by_name
from platewise.plans.access.accounts import read_successful_logins
from platewise.session import materialize
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse


def session_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each session's validity interval and end reason (logout or expiry)."""
    return (
        Warehouse(spark, out_dir)
        .snapshot("sessions")
        .replace(_build_sessions(Export(spark, data_dir)))
    )


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each gateway call as public, allowed by an active session, or rejected with a reason."""
    return _authorize_calls(Export(spark, data_dir)).select(
        "seq", "verdict", "login_seq", "email"
    )


def gateway_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, rejected calls and signed-in users per back-end service and hour."""
    return sessions.compute_hourly_traffic(_authorize_calls(Export(spark, data_dir)))


def cross_account_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit authenticated calls for access to another account's orders, bills or restaurant metrics."""
    export = Export(spark, data_dir)
    resource_calls = sessions.authorize(
        ownership.extract_resource_calls(export.read("access_log")),
        _build_sessions(export),
    )
    allowed_calls = materialize(resource_calls.filter("verdict = 'ALLOWED'"))

    def lookup_owners(resource: str, table: str, key: str) -> DataFrame:
        target_ids = allowed_calls.filter(
            allowed_calls.resource == resource
        ).selectExpr(f"target_id AS {key}")
        return ownership.owners(
            resource, KeyFilter(target_ids).pick(export.read(table))
        )

    owners = union_by_name(
        lookup_owners(resource, table, key)
        for resource, (_, table, key, _) in ownership.RESOURCES.items()
    )
    audited = ownership.audit_resource_access(
        allowed_calls,
        owners,
        KeyFilter(allowed_calls.select("email")).pick(export.read("user_accounts")),
    )
    return audited.select(
        "seq", "login_seq", "resource", "target_id", "account_id", "owner_id", "verdict"
    )


def _build_sessions(export: Export) -> DataFrame:
    logins = accounts.logins(
        read_successful_logins(export), export.read("user_accounts")
    )
    return sessions.build_session_intervals(
        logins, sessions.extract_logout_requests(export.read("access_log"))
    )


def _authorize_calls(export: Export) -> DataFrame:
    return sessions.authorize(
        sessions.extract_gateway_calls(export.read("access_log")),
        _build_sessions(export),
    )
