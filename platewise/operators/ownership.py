"""Ownership audit of gateway calls for orders, bills and restaurant reports. The gateway only checks the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, regexp_extract

from platewise.functions.ids import UUID_PATTERN
from platewise.functions.rules import first_matching_label
from platewise.operators.keyed import join_skewed, oldest_per_key
from platewise.operators.sessions import extract_gateway_calls

# Resource type -> (path pattern with an id placeholder, table, id column, owner column).
RESOURCES = {
    "order": ("/api/orders/{id}(?:/status)?", "food_orders", "id", "user_id"),
    "bill": ("/api/billing/orders/{id}(?:/finalize)?", "bills", "order_id", "user_id"),
    "user": ("/api/billing/users/{id}", "user_accounts", "id", "id"),
    "restaurant": (
        "/api/billing/restaurants/{id}|/api/analytics/restaurants/{id}/top-foods",
        "restaurants",
        "id",
        "owner_id",
    ),
}


def extract_resource_calls(access_log: DataFrame) -> DataFrame:
    """Return gateway calls whose path matches a ``resource``, with its ``target_id`` and the claimed ``user_id``."""
    path = col("url_path")
    path_rules = [
        (name, path.rlike(rf"\A(?:{pattern.format(id=UUID_PATTERN)})\z"))
        for name, (pattern, *_) in RESOURCES.items()
    ]
    calls = access_log.withColumn(
        "resource", first_matching_label(*path_rules, otherwise=None)
    ).filter(isnotnull("resource"))
    return extract_gateway_calls(
        calls,
        "resource",
        regexp_extract(path, UUID_PATTERN, 0).alias("target_id"),
        "user_id",
    )


def owners(resource: str, table: DataFrame) -> DataFrame:
    """Return the ``owner_id`` of each ``target_id`` in a resource's table, using the oldest row per id."""
    _, _, key, owner_column = RESOURCES[resource]
    oldest = oldest_per_key(table, key)
    return oldest.selectExpr(
        f"'{resource}' AS resource",
        f"{key} AS target_id",
        f"{owner_column} AS owner_id",
    )


def audit_resource_access(
    calls: DataFrame, resource_owners: DataFrame, users: DataFrame
) -> DataFrame:
    """Add each allowed call's session ``account_id``, its target's ``owner_id``, and a ``verdict`` comparing them.

    A call for another user's resource is IMPERSONATION if it claims the owner's user id, and FOREIGN otherwise.
    """
    accounts = oldest_per_key(users, "email").selectExpr("email", "id AS account_id")
    verdict = first_matching_label(
        ("UNKNOWN_TARGET", isnull("owner_id")),
        ("OWN", col("account_id") == col("owner_id")),
        ("IMPERSONATION", col("user_id") == col("owner_id")),
        otherwise="FOREIGN",
    )
    calls_with_account = join_skewed(calls, accounts, "email", "left")
    return join_skewed(
        calls_with_account, resource_owners, ["resource", "target_id"], "left"
    ).withColumn("verdict", verdict)
