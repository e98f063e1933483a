"""Analytic fact tables derived from typed events.

Order and bill facts are versioned: each change adds a row that carries over the initial version's fields.
Versions are ordered by event time and event id, never by arrival order, so replays are deterministic.
Status transitions are not validated here, and updates with no matching order or bill are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from platewise.functions.ids import derived_id
from platewise.functions.money import money_sum
from platewise.functions.times import utc_month
from platewise.operators.billing import BILL_AMOUNT_COLUMNS
from platewise.operators.keyed import join_skewed, union_by_name
from platewise.operators.sequences import with_position

INITIAL_STATUS = "PENDING"
BILL_FIELDS = ("order_id", "user_id", "restaurant_id", *BILL_AMOUNT_COLUMNS)
EVENT_SORT_COLUMNS = ("event_time", "event_id")
VERSION_SORT_COLUMNS = ("is_update", "updated_at", "command_seq", "event_id")


def latest_event_struct(*columns: str) -> Column:
    """Return an aggregate expression for a struct of the latest event's time, id and given columns."""
    return F.max(struct(*EVENT_SORT_COLUMNS, *columns))


def order_facts(placements: DataFrame) -> DataFrame:
    """Build the initial version of each order. Its status is PENDING here but PLACED in the orders table."""
    return placements.select(
        "order_id",
        "event_id",
        lit(INITIAL_STATUS).alias("status"),
        "user_id",
        "restaurant_id",
        "total_amount",
        "delivery_address",
        "special_instructions",
        col("placed_at").alias("created_at"),
        col("placed_at").alias("updated_at"),
        lit(False).alias("is_update"),
    ).fillna("", ["delivery_address", "special_instructions"])


def build_order_fact_updates(
    updates: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Map each status event to the order fact columns it updates."""
    return updates.select(
        "order_id",
        "event_id",
        col("new_status").alias("status"),
        col("event_time").alias("updated_at"),
        lit(True).alias("is_update"),
        *extra_columns,
    )


def bill_facts(generated_bills: DataFrame) -> DataFrame:
    """Build the initial version of each bill, with status PENDING and an empty payment method."""
    return generated_bills.select(
        "bill_id",
        "event_id",
        *BILL_FIELDS,
        lit(INITIAL_STATUS).alias("status"),
        lit("").alias("payment_method"),
        col("event_time").alias("generated_at"),
        lit(None).cast("timestamp").alias("paid_at"),
        col("event_time").alias("updated_at"),
        lit(False).alias("is_update"),
    )


def build_bill_fact_updates(payments: DataFrame) -> DataFrame:
    """Map each payment to the bill fact columns it updates. The payment's own total is ignored."""
    return payments.select(
        "bill_id",
        "event_id",
        lit("PAID").alias("status"),
        "payment_method",
        "paid_at",
        col("event_time").alias("updated_at"),
        lit(True).alias("is_update"),
    )


def build_update_versions(
    initial_versions: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Build one version per update, filling the remaining columns from the key's initial version."""
    unchanged = initial_versions.drop(
        *[name for name in updates.columns if name != key]
    )
    return join_skewed(updates, unchanged, key)


def build_all_versions(
    initial_versions: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Union the initial versions with the versions built from updates. ``initial_versions`` is read twice."""
    return union_by_name(
        [initial_versions, build_update_versions(initial_versions, updates, key)]
    )


def build_numbered_versions(
    initial_versions: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Like ``build_all_versions``, with a 1-based ``version_no``. Both inputs are read more than once."""
    numbered = with_position(updates, key, ["updated_at", "event_id"], "version_no")
    return build_all_versions(
        initial_versions.select(
            key, lit(1).alias("version_no"), *initial_versions.drop(key).columns
        ),
        numbered.withColumn("version_no", (col("version_no") + 1).cast("int")),
        key,
    )


def get_latest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest version of each order or bill in a fact table.

    On timestamp ties, versions built from commands sort after those from logged events, by ``command_seq``.
    """
    sort_key = struct(
        *[name for name in VERSION_SORT_COLUMNS if name in versions.columns]
    )
    latest_values = [
        max_by(name, sort_key).alias(name) for name in versions.columns if name != key
    ]
    return versions.groupBy(key).agg(*latest_values)


def summarize_versions(orders: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the latest state and ``version_count`` of each order and bill in the two fact tables."""
    versions = union_by_name(
        df.withColumns({"entity": lit(entity), "id": col(f"{entity}_id")})
        for entity, df in {"order": orders, "bill": bills}.items()
    )
    sort_key = struct("is_update", "updated_at", "event_id")
    latest_values = [
        max_by(name, sort_key).alias(name)
        for name in ("status", "payment_method", "updated_at")
    ]
    return versions.groupBy("entity", "id").agg(
        *latest_values, count("*").alias("version_count")
    )


def item_facts(placements: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode orders into one row per line item, with the values shown to the customer."""
    return (
        placements.select("*", posexplode("items").alias("index", "item"))
        .withColumn("line_no", col("index") + 1)
        .select(
            "order_id",
            "line_no",
            derived_id("item fact", "order_id", "line_no").alias("id"),
            "item.food_id",
            "item.food_name",
            coalesce("item.food_description", lit("")).alias("food_description"),
            "item.quantity",
            "item.unit_price",
            "item.subtotal",
            col("placed_at").alias("created_at"),
            *extra_columns,
        )
    )


def current_orders(history: DataFrame) -> DataFrame:
    """Return the latest version and ``version_count`` of each order without building earlier versions.

    ``history`` contains each order's placement event and its status events, the latter flagged ``is_update``.
    """
    is_update = col("is_update")
    immutable_columns = ("user_id", "restaurant_id", "total_amount", "placed_at")
    orders = history.groupBy("order_id").agg(
        *[F.max(when(~is_update, col(name))).alias(name) for name in immutable_columns],
        F.max(when(is_update, struct(*EVENT_SORT_COLUMNS, "new_status"))).alias("last"),
        count("*").alias("version_count"),
    )
    return orders.filter(isnotnull("placed_at")).select(
        "order_id",
        "user_id",
        "restaurant_id",
        coalesce("last.new_status", lit(INITIAL_STATUS)).alias("status"),
        "total_amount",
        col("placed_at").alias("created_at"),
        coalesce("last.event_time", "placed_at").alias("updated_at"),
        "version_count",
    )


def get_current_bills(generated_bills: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the latest version of each bill. Cancellations emit no event, so they are not reflected."""
    latest_payments = payments.groupBy("bill_id").agg(
        latest_event_struct("payment_method", "paid_at").alias("last")
    )
    return generated_bills.join(latest_payments, "bill_id", "left").select(
        "bill_id",
        *BILL_FIELDS,
        when(isnull("last"), INITIAL_STATUS).otherwise("PAID").alias("status"),
        coalesce("last.payment_method", lit("")).alias("payment_method"),
        col("event_time").alias("generated_at"),
        "last.paid_at",
    )


def compute_order_milestones(updates: DataFrame) -> DataFrame:
    """Compute when each order was first accepted, ready, completed and cancelled, regardless of sequence."""

    def earliest_event_time(*statuses: str) -> Column:
        return F.min(when(col("new_status").isin(*statuses), col("event_time")))

    return updates.groupBy("order_id").agg(
        earliest_event_time("ACCEPTED").alias("accepted_at"),
        earliest_event_time("READY").alias("ready_at"),
        earliest_event_time("COMPLETED", "DELIVERED_TO_SERVICE").alias("completed_at"),
        earliest_event_time("CANCELLED").alias("cancelled_at"),
    )


def fulfilment_facts(
    placements: DataFrame, updates: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build one denormalized row per order with its milestones and latest payment."""
    latest_payments = payments.groupBy("order_id").agg(
        latest_event_struct("payment_method", "paid_at").alias("payment")
    )
    return (
        placements.select("order_id", "restaurant_id", "total_amount", "placed_at")
        .join(compute_order_milestones(updates), "order_id", "left")
        .join(latest_payments, "order_id", "left")
        .select(
            "*",
            when(isnull("payment"), INITIAL_STATUS)
            .otherwise("PAID")
            .alias("payment_status"),
            "payment.payment_method",
            "payment.paid_at",
        )
        .drop("payment")
    )


def summarize_facts_by_month(
    orders: DataFrame, items: DataFrame, bills: DataFrame
) -> DataFrame:
    """Compute the row count, distinct order or bill count and total amount per fact table and month.

    Each amount is counted once, regardless of how many versions the order or bill has.
    """

    def normalize_facts(
        table_name: str, df: DataFrame, time_column: str, id_column: str, amount: Column
    ) -> DataFrame:
        return df.select(
            lit(table_name).alias("fact_table"),
            utc_month(time_column).alias("month"),
            col(id_column).alias("entity"),
            amount.alias("amount"),
        )

    initial_total = when(~col("is_update"), col("total_amount"))
    tables = [
        normalize_facts("order_facts", orders, "created_at", "order_id", initial_total),
        normalize_facts(
            "order_item_facts", items, "created_at", "order_id", col("subtotal")
        ),
        normalize_facts("bill_facts", bills, "generated_at", "bill_id", initial_total),
    ]
    return (
        union_by_name(tables)
        .groupBy("fact_table", "month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("entity").alias("entity_count"),
            money_sum("amount").alias("amount"),
        )
    )
