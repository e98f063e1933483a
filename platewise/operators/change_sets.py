"""Compute the inserts and optimistically locked updates between two snapshots of a service table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from platewise.functions.money import MONEY_TYPE

INSERT, UPDATE = "INSERT", "UPDATE"

# SQL expressions per table: natural key (identifies new rows whose id we generate), state and amount.
_SUMMARY_COLUMNS = {
    "user_accounts": ("email", "is_active", "NULL"),
    "restaurants": ("id", "is_active", "NULL"),
    "food_categories": ("id", "is_active", "NULL"),
    "foods": ("id", "is_available", "price"),
    "food_orders": ("id", "status", "total_amount"),
    "order_items": ("order_id || ':' || line_no", "NULL", "subtotal"),
    "kitchen_tickets": ("order_id", "status", "NULL"),
    "bills": ("order_id", "status", "total_amount"),
}


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that are new or differ in any column, with ``action`` and ``expected_updated_at``.

    ``expected_updated_at`` is the row's previous ``updated_at``. An update is only safe while it still matches.
    """
    joined = after.join(
        before.select("id", struct(*after.columns).alias("old")), "id", "left"
    )
    expected_updated_at = (
        col("old.updated_at")
        if "updated_at" in after.columns
        else lit(None).cast("timestamp")
    )
    return joined.filter(~struct(*after.columns).eqNullSafe(col("old"))).select(
        *after.columns,
        when(isnull("old"), INSERT).otherwise(UPDATE).alias("action"),
        expected_updated_at.alias("expected_updated_at"),
    )


def outline(table_name: str, changes: DataFrame) -> DataFrame:
    """Project one table's changes onto the summary schema shared by all tables."""
    natural_key, state, amount = _SUMMARY_COLUMNS[table_name]
    return changes.selectExpr(
        f"'{table_name}' AS table_name",
        "action",
        f"if(action = '{INSERT}', {natural_key}, id) AS row_key",
        "id",
        "expected_updated_at",
        (
            "updated_at"
            if "updated_at" in changes.columns
            else "cast(NULL AS timestamp) AS updated_at"
        ),
        f"cast({state} AS string) AS state",
        f"cast({amount} AS {MONEY_TYPE}) AS amount",
    )
