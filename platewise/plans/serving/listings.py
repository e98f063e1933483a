"""Ranked, unpaginated listings for customers, restaurant owners and kitchens.

Each job covers all keys by default; its last argument filters to a single key. Jobs are read-only and use the
current tables in ``out_dir``, falling back to the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import listings
from platewise.operators.keyed import filter_by_values
from platewise.plans.state import Platform


def user_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_id: str | None = None,
) -> DataFrame:
    """List every customer's orders, newest first."""
    orders = filter_by_values(
        Platform(spark, data_dir, out_dir).current("food_orders"), user_id=user_id
    )
    return listings.rank_newest_first(orders, "user_id").selectExpr(
        "user_id",
        "position",
        "id AS order_id",
        "restaurant_id",
        "status",
        "total_amount",
        "created_at",
    )


def customer_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_id: str | None = None,
) -> DataFrame:
    """List every customer's stored orders, newest first, each with its line items, kitchen status and bill."""
    platform = Platform(spark, data_dir, out_dir)
    orders = filter_by_values(platform.current("food_orders"), user_id=user_id)
    detail_tables = [
        (
            platform.current(name)
            if user_id is None
            else platform.find(name, orders, order_id="id")
        )
        for name in ("order_items", "kitchen_tickets", "bills")
    ]
    return listings.build_order_overview(orders, *detail_tables)


def order_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    order_id: str | None = None,
) -> DataFrame:
    """List every order's line items in entry order."""
    items = filter_by_values(
        Platform(spark, data_dir, out_dir).current("order_items"), order_id=order_id
    )
    return listings.list_order_items(items).selectExpr(
        "order_id",
        "position",
        "id AS item_id",
        "food_id",
        "food_name",
        "quantity",
        "unit_price",
        "subtotal",
    )


def user_bills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    user_id: str | None = None,
) -> DataFrame:
    """List every customer's bills, newest first."""
    bills = filter_by_values(
        Platform(spark, data_dir, out_dir).current("bills"), user_id=user_id
    )
    return _list_bills_by_key(bills, "user_id", "payment_method")


def restaurant_bills(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restaurant_id: str | None = None,
) -> DataFrame:
    """List every restaurant's bills, newest first."""
    bills = filter_by_values(
        Platform(spark, data_dir, out_dir).current("bills"), restaurant_id=restaurant_id
    )
    return _list_bills_by_key(bills, "restaurant_id", "paid_at")


def ticket_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """List the kitchen tickets of all restaurants, ranked newest first both overall and within each status."""
    platform = Platform(spark, data_dir, out_dir)
    output_columns = ["order_id", "restaurant_id", "status", "created_at"]
    tickets = filter_by_values(
        platform.current("kitchen_tickets"), status=status
    ).select("id", *output_columns)
    return listings.list_tickets(tickets).selectExpr(
        "id AS ticket_id", "position", "status_position", *output_columns
    )


def owner_restaurants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    owner_id: str | None = None,
) -> DataFrame:
    """List every owner's restaurants, including inactive ones, newest first."""
    restaurants = filter_by_values(
        Platform(spark, data_dir, out_dir).current("restaurants"), owner_id=owner_id
    )
    return listings.rank_newest_first(restaurants, "owner_id").selectExpr(
        "owner_id", "position", "id AS restaurant_id", "name", "is_active", "created_at"
    )


def active_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restaurant_id: str | None = None,
) -> DataFrame:
    """List every restaurant's active menu categories in display order."""
    categories = filter_by_values(
        Platform(spark, data_dir, out_dir).current("food_categories"),
        restaurant_id=restaurant_id,
    )
    return listings.list_active_categories(categories).selectExpr(
        "restaurant_id", "position", "id AS category_id", "name", "display_order"
    )


def category_foods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category_id: str | None = None,
) -> DataFrame:
    """List every category's available foods, sorted by name."""
    foods = filter_by_values(
        Platform(spark, data_dir, out_dir).current("foods"), category_id=category_id
    )
    return listings.list_available_foods(foods, "category_id").selectExpr(
        "category_id", "position", "id AS food_id", "name", "price"
    )


def restaurant_foods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    restaurant_id: str | None = None,
) -> DataFrame:
    """List every restaurant's available foods, sorted by name, including those in inactive categories."""
    foods = filter_by_values(
        Platform(spark, data_dir, out_dir).current("foods"), restaurant_id=restaurant_id
    )
    return listings.list_available_foods(foods, "restaurant_id").selectExpr(
        "restaurant_id", "position", "id AS food_id", "category_id", "name", "price"
    )


def _list_bills_by_key(bills: DataFrame, key: str, payment_column: str) -> DataFrame:
    return listings.rank_newest_first(bills, key).selectExpr(
        key,
        "position",
        "id AS bill_id",
        "order_id",
        "status",
        "total_amount",
        payment_column,
        "created_at",
    )
