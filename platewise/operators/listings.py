"""Sorted listings shown by the services, computed for all keys at once with a 1-based ``position``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    row_number,
    sort_array,
    struct,
)

from platewise.operators.keyed import join_skewed, oldest_per_key
from platewise.operators.sequences import (
    SLICE_COLUMN,
    newest_first_sort_key,
    with_position,
    with_slices,
)

CATEGORY_SORT_COLUMNS = ("display_order", "created_at", "id")
FOOD_SORT_COLUMNS = ("name", "id")


def rank_newest_first(df: DataFrame, key: str) -> DataFrame:
    """Rank orders, bills or restaurants within each key, newest first."""
    return with_position(df, key, [newest_first_sort_key("created_at"), "id"])


def list_available_foods(foods: DataFrame, key: str) -> DataFrame:
    """List the available foods of each restaurant or category, by name in code point order."""
    return with_position(foods.filter("is_available"), key, FOOD_SORT_COLUMNS)


def list_active_categories(categories: DataFrame) -> DataFrame:
    """List the active categories of each restaurant in menu display order."""
    return with_position(
        categories.filter("is_active"), "restaurant_id", CATEGORY_SORT_COLUMNS
    )


def list_order_items(items: DataFrame) -> DataFrame:
    """List the items of each order, oldest first and then by line number."""
    return with_position(items, "order_id", ["created_at", "line_no", "id"])


def build_order_overview(
    orders: DataFrame, items: DataFrame, tickets: DataFrame, bills: DataFrame
) -> DataFrame:
    """List each customer's orders, newest first, with food names and the state of their oldest ticket and bill."""
    food_names = sort_array(
        collect_list(struct("created_at", "line_no", "id", "food_name"))
    ).food_name
    item_details = items.groupBy("order_id").agg(
        count("*").cast("int").alias("line_count"),
        array_join(food_names, ", ").alias("food_names"),
    )
    ticket_details = oldest_per_key(tickets, "order_id").selectExpr(
        "order_id", "status AS ticket_status"
    )
    bill_details = oldest_per_key(bills, "order_id").selectExpr(
        "order_id",
        "status AS bill_status",
        "total_amount AS bill_total",
        "payment_method",
        "paid_at",
    )
    overview = rank_newest_first(orders, "user_id").selectExpr(
        "user_id",
        "position",
        "id AS order_id",
        "restaurant_id",
        "status",
        "total_amount",
        "created_at",
    )
    for details in (item_details, ticket_details, bill_details):
        overview = overview.join(details, "order_id", "left").select(
            *overview.columns, *details.columns[1:]
        )
    return overview.fillna({"line_count": 0, "food_names": ""})


def list_tickets(tickets: DataFrame) -> DataFrame:
    """List all tickets newest first, with ``status_position`` as the rank within each status.

    Tickets are split into slices that are numbered in parallel. A small table of counts per slice
    and status provides each slice's starting offset.
    """
    sort_keys = [newest_first_sort_key("created_at"), "id"]
    sliced = with_slices(tickets.withColumn("queue", lit("all")), "queue", sort_keys)
    offset_window = Window.orderBy(SLICE_COLUMN).rangeBetween(
        Window.unboundedPreceding, -1
    )
    rank_window = Window.orderBy(*sort_keys)
    partition_keys = {"position": "queue", "status_position": "status"}
    preceding_counts = {
        name: F.sum("count").over(offset_window.partitionBy(key))
        for name, key in partition_keys.items()
    }
    offsets = (
        sliced.groupBy("queue", SLICE_COLUMN, "status")
        .count()
        .withColumns(preceding_counts)
        .fillna(0, list(partition_keys))
    )
    local_ranks = {
        name: row_number().over(rank_window.partitionBy(SLICE_COLUMN, key))
        for name, key in partition_keys.items()
    }
    return (
        join_skewed(sliced, offsets, ["queue", SLICE_COLUMN, "status"])
        .repartition(SLICE_COLUMN)
        .select(
            *tickets.columns,
            *[(col(name) + rank).alias(name) for name, rank in local_ranks.items()],
        )
    )
