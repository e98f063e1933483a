"""The standard sales reports. Revenue is before tax and includes cancelled and unpaid orders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from platewise.functions.money import money_average, money_sum
from platewise.functions.times import utc_midnight
from platewise.operators.keyed import top_n_per_key
from platewise.operators.sequences import with_position
from platewise.session import materialize


def get_best_sellers(items: DataFrame, limit: int) -> DataFrame:
    """Return the top foods by quantity sold. A renamed food is counted separately under each name."""
    top_foods = (
        _aggregate_food_sales(items).orderBy(*_best_seller_sort_order()).limit(limit)
    )
    # At most ``limit`` rows are collected into one array to assign positions.
    ranking = sort_array(
        collect_list(struct(-col("total_quantity"), *top_foods.columns))
    )
    return (
        top_foods.agg(ranking.alias("ranking"))
        .select(posexplode("ranking"))
        .select(
            (col("pos") + 1).alias("position"),
            *[f"col.{name}" for name in top_foods.columns],
        )
    )


def get_best_sellers_per_key(items: DataFrame, key: str, limit: int) -> DataFrame:
    """Like ``get_best_sellers``, but per value of ``key``, such as the restaurant that took the order."""
    return top_n_per_key(
        _aggregate_food_sales(items, key), key, _best_seller_sort_order(), limit
    ).select(key, "position", "food_id", "food_name", "total_quantity", "total_revenue")


def revenue(orders: DataFrame, *keys: str) -> DataFrame:
    """Compute revenue, order count and average order value per key.

    Without keys, return a single row, with zeros if there are no orders.
    """
    totals = orders.groupBy(*keys).agg(
        money_sum("total_amount").alias("total_revenue"),
        count("*").alias("total_orders"),
    )
    average = money_average(col("total_revenue"), col("total_orders"))
    return totals.withColumn("average_order_value", average)


def filter_created_between(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep orders created within the inclusive UTC date range, pruning ``month`` partitions if present."""
    created_at = col("created_at")
    start = utc_midnight(start_date)
    end = utc_midnight(end_date + timedelta(days=1))
    filtered = orders.filter((created_at >= start) & (created_at < end))
    if "month" not in orders.columns:
        return filtered
    return filtered.filter(
        col("month").between(int(f"{start_date:%Y%m}"), int(f"{end_date:%Y%m}"))
    )


def count_orders_by_status(orders: DataFrame) -> DataFrame:
    """Count orders per status and add a ``position`` ranking the statuses by descending count."""
    counts = orders.groupBy("status").agg(count("*").alias("order_count"))
    # Status is free text, so its cardinality is unbounded.
    single_group = materialize(counts.withColumn("list", lit(0)))
    ranked = with_position(single_group, "list", [-col("order_count"), "status"])
    return ranked.select("status", "order_count", col("position").cast("int"))


def _aggregate_food_sales(items: DataFrame, *keys: str) -> DataFrame:
    return items.groupBy(*keys, "food_id", "food_name").agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum("subtotal").alias("total_revenue"),
    )


def _best_seller_sort_order() -> list[Column | str]:
    return [desc("total_quantity"), "food_id", "food_name"]
