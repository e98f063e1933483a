"""Revenue, tax, receivables and retention metrics computed from the service tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    isnull,
    lit,
    try_divide,
)

from platewise.functions.money import money_average, money_sum
from platewise.functions.rules import first_matching_label
from platewise.functions.times import (
    SECONDS_PER_DAY,
    floor_div,
    utc_month,
    whole_seconds_between,
)
from platewise.operators.billing import BILL_AMOUNT_COLUMNS, get_paid_bills
from platewise.operators.keyed import join_skewed
from platewise.session import materialize

ALL = "ALL"
UNKNOWN = "UNKNOWN"


def roll_up_revenue(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Roll up revenue and exact distinct customer counts by restaurant-month, restaurant, owner and platform."""
    owners = restaurants.select(col("id").alias("restaurant_id"), "owner_id")
    # Pre-aggregate per customer, because the rollup expands every row into four grouping sets.
    per_customer = orders.groupBy(
        "restaurant_id", utc_month("created_at").alias("month"), "user_id"
    ).agg(count("*").alias("orders"), F.sum("total_amount").alias("spent"))
    level = first_matching_label(
        ("platform", isnull("owner_id")),
        ("owner", isnull("restaurant_id")),
        ("restaurant", isnull("month")),
        otherwise="month",
    )
    return (
        per_customer.join(owners, "restaurant_id", "left")
        .fillna({"owner_id": UNKNOWN})
        .rollup("owner_id", "restaurant_id", "month")
        .agg(
            F.sum("orders").alias("total_orders"),
            count_distinct("user_id").alias("customers"),
            money_sum("spent").alias("total_revenue"),
        )
        .select(
            level.alias("level"),
            "*",
            money_average(col("total_revenue"), col("total_orders")).alias(
                "average_order_value"
            ),
        )
        .fillna({"owner_id": ALL, "restaurant_id": ALL, "month": 0})
    )


def compute_sales_by_category(
    items: DataFrame, orders: DataFrame, foods: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each restaurant's monthly sales and revenue share by its foods' current category name."""
    category_names = categories.select(
        col("id").alias("category_id"), col("name").alias("category_name")
    )
    food_categories = foods.select(col("id").alias("food_id"), "category_id").join(
        category_names, "category_id"
    )
    order_dimensions = orders.select(
        col("id").alias("order_id"),
        "restaurant_id",
        utc_month("created_at").alias("month"),
    )
    sales = materialize(
        items.join(food_categories, "food_id", "left")
        .fillna({"category_name": UNKNOWN})
        .groupBy("order_id", "category_name")
        .agg(F.sum("quantity").alias("quantity"), F.sum("subtotal").alias("subtotal"))
        .join(order_dimensions, "order_id")
        .groupBy("restaurant_id", "month", "category_name")
        .agg(
            count("*").alias("order_count"),
            F.sum("quantity").alias("total_quantity"),
            money_sum("subtotal").alias("total_revenue"),
        )
    )
    group_keys = ["restaurant_id", "month"]
    monthly_totals = sales.groupBy(*group_keys).agg(
        F.sum("total_revenue").alias("whole")
    )
    share = try_divide(col("total_revenue").cast("double"), col("whole").cast("double"))
    return (
        join_skewed(sales, monthly_totals, group_keys)
        .withColumn("revenue_share", share)
        .drop("whole")
    )


def compute_collected_tax(bills: DataFrame) -> DataFrame:
    """Sum the stored amounts of PAID bills by restaurant, payment month and payment method."""
    return (
        get_paid_bills(bills)
        .groupBy("restaurant_id", utc_month("paid_at").alias("month"), "payment_method")
        .agg(
            count("*").alias("bill_count"),
            *[money_sum(name).alias(name) for name in BILL_AMOUNT_COLUMNS],
        )
    )


def compute_receivables_aging(
    bills: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate PENDING bills by restaurant and age band, excluding orders known to be cancelled."""
    cancelled_orders = orders.filter(col("status") == "CANCELLED").select(
        col("id").alias("order_id")
    )
    age_days = floor_div(
        whole_seconds_between("generated_at", lit(as_of)), SECONDS_PER_DAY
    )
    age_band = first_matching_label(
        ("0-6", age_days < 7),
        ("7-29", age_days < 30),
        ("30-89", age_days < 90),
        otherwise="90+",
    )
    return (
        bills.filter(col("status") == "PENDING")
        .join(cancelled_orders, "order_id", "left_anti")
        .groupBy("restaurant_id", age_band.alias("age_band"))
        .agg(
            count("*").alias("bill_count"),
            money_sum("total_amount").alias("amount_owed"),
            F.min("generated_at").alias("oldest_generated_at"),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    # Both windows run over monthly aggregates, so the number of months bounds their partition size.
    monthly_activity = orders.groupBy(
        "user_id", utc_month("created_at").alias("month")
    ).agg(F.sum("total_amount").alias("spent"))
    month = col("month")
    cohort = col("cohort_month")
    months_since = (
        (floor_div(month, 100) - floor_div(cohort, 100)) * 12
        + month % 100
        - cohort % 100
    )
    cohort_size = first("active_users").over(
        Window.partitionBy(cohort).orderBy("months_since")
    )
    return (
        monthly_activity.withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("user_id"))
        )
        .groupBy(cohort, months_since.cast("int").alias("months_since"))
        .agg(
            count("*").alias("active_users"), money_sum("spent").alias("total_revenue")
        )
        .select(
            cohort,
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_users",
            "total_revenue",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
