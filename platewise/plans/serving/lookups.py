"""Jobs that resolve the lookup requests recorded in the logs. Sessions are not validated here.

Jobs are read-only and use the current tables in ``out_dir``, falling back to the export. Each table is
filtered to the requested keys and is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.operators import events, lookups
from platewise.operators.billing import BILL_AMOUNT_COLUMNS
from platewise.operators.event_types import BILL_EVENTS
from platewise.operators.keyed import (
    oldest_per_key,
    union_by_name,
    deduplicate_requests,
)
from platewise.plans.state import Platform
from platewise.session import materialize


def order_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up each requested order and its line items. Access is restricted to the customer who placed it."""
    platform = Platform(spark, data_dir, out_dir)
    requests = _load_get_requests(platform, "/api/orders/", "order_id", "user_id")
    orders = platform.find("food_orders", requests, id="order_id")
    return lookups.find_order_details(
        requests, orders, platform.find("order_items", requests, order_id="order_id")
    )


def lookup_restaurants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the requested restaurants by id, including inactive ones."""
    platform = Platform(spark, data_dir, out_dir)
    requests = _load_get_requests(platform, "/api/restaurants/", "restaurant_id")
    restaurants = platform.find(
        "restaurants", requests, id="restaurant_id"
    ).withColumnRenamed("id", "restaurant_id")
    output_columns = ["owner_id", "name", "address", "phone", "is_active"]
    return lookups.look_up(requests, restaurants, "restaurant_id", *output_columns)


def lookup_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the category referenced by each food change, including inactive categories."""
    platform = Platform(spark, data_dir, out_dir)
    changes = platform.requests("catalog_changes").filter(
        "entity = 'food' AND category_id IS NOT NULL"
    )
    requests = materialize(deduplicate_requests(changes.select("seq", "category_id")))
    categories = platform.find(
        "food_categories", requests, id="category_id"
    ).withColumnRenamed("id", "category_id")
    return lookups.look_up(
        requests, categories, "category_id", "restaurant_id", "name", "is_active"
    )


def lookup_foods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the lists of foods requested by the order service, including unavailable foods."""
    platform = Platform(spark, data_dir, out_dir)
    requests = materialize(
        lookups.extract_food_requests(platform.requests("access_log"))
    )
    return lookups.find_foods(requests, platform.find("foods", requests, id="id"))


def lookup_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up users by id for other services, and by exact email for login attempts."""
    platform = Platform(spark, data_dir, out_dir)
    access_log = platform.requests("access_log")
    requests_by_key = {
        "id": materialize(lookups.extract_user_requests(access_log)),
        "email": materialize(lookups.extract_email_requests(access_log)),
    }
    return union_by_name(
        lookups.find_users(
            requests, platform.find("user_accounts", requests, **{key: key}), key
        )
        for key, requests in requests_by_key.items()
    )


def lookup_bills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the bill for each requested order."""
    platform = Platform(spark, data_dir, out_dir)
    requests = _load_get_requests(platform, "/api/billing/orders/", "order_id")
    bills = oldest_per_key(
        platform.find("bills", requests, order_id="order_id"), "order_id"
    )
    output_columns = [
        "status",
        "tax_amount",
        "total_amount",
        "payment_method",
        "paid_at",
    ]
    return lookups.look_up(
        requests, bills, "order_id", col("id").alias("bill_id"), *output_columns
    )


def lookup_tickets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up each requested kitchen ticket and parse its stored items."""
    platform = Platform(spark, data_dir, out_dir)
    requests = _load_get_requests(platform, "/api/kitchen/tickets/", "ticket_id")
    return lookups.find_tickets(
        requests, platform.find("kitchen_tickets", requests, id="ticket_id")
    )


def lookup_order_tickets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the kitchen ticket for each requested order, using the oldest if there are several."""
    platform = Platform(spark, data_dir, out_dir)
    requests = _load_get_requests(platform, "/api/orders/", "order_id")
    return lookups.find_order_tickets(
        requests, platform.find("kitchen_tickets", requests, order_id="order_id")
    )


def lookup_bills_by_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up the stored bill for the bill id in each well-formed billing message."""
    platform = Platform(spark, data_dir, out_dir)
    messages = events.decode_multiple_types(
        platform.export.read("event_log"), BILL_EVENTS
    )
    requests = materialize(messages.select("seq", "bill_id"))
    bills = platform.find("bills", requests, id="bill_id").withColumnRenamed(
        "id", "bill_id"
    )
    output_columns = [
        "order_id",
        "status",
        *BILL_AMOUNT_COLUMNS,
        "payment_method",
        "paid_at",
    ]
    return lookups.look_up(requests, bills, "bill_id", *output_columns)


def _load_get_requests(
    platform: Platform, path_prefix: str, id_column: str, *columns: str
) -> DataFrame:
    return materialize(
        lookups.extract_get_requests(
            platform.requests("access_log"), path_prefix, id_column, *columns
        )
    )
