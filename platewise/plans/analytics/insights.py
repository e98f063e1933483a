"""Kitchen, customer and market basket analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import baskets, events, finance, fulfilment, markets, sketches
from platewise.operators.keyed import join_skewed
from platewise.sources.export import Export


def kitchen_ready_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th percentile and maximum order-to-ready time per restaurant."""
    log = Export(spark, data_dir).read("event_log")
    wait_times = fulfilment.with_wait_seconds(
        events.get_placed_orders(log), events.get_status_updates(log)
    )
    return fulfilment.compute_wait_percentiles(wait_times)


def kitchen_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each kitchen's peak number of concurrently open tickets and when it occurred."""
    return fulfilment.compute_peak_load(Export(spark, data_dir).read("kitchen_tickets"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and elapsed time of each order status transition."""
    log = Export(spark, data_dir).read("event_log")
    return fulfilment.count_status_transitions(
        events.get_placed_orders(log), events.get_status_updates(log)
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention: the share of each monthly customer cohort that orders again in later months."""
    return finance.compute_cohort_retention(Export(spark, data_dir).read("food_orders"))


def foods_ordered_together(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """For each food, rank the foods most often ordered with it."""
    return baskets.find_top_food_pairs(
        baskets.get_distinct_basket_items(Export(spark, data_dir).read("order_items")),
        limit,
    )


def frequent_food_sets(
    spark: SparkSession,
    data_dir: str,
    max_size: int = 4,
    min_support: int = 3,
    min_percent: int = 2,
) -> DataFrame:
    """Find frequent itemsets of foods per restaurant, as set-menu candidates."""
    export = Export(spark, data_dir)
    order_restaurants = export.read("food_orders").selectExpr(
        "id AS order_id", "restaurant_id"
    )
    basket_items = join_skewed(
        baskets.get_distinct_basket_items(export.read("order_items")),
        order_restaurants,
        "order_id",
    )
    return baskets.find_frequent_itemsets(
        basket_items, max_size, min_support, min_percent
    )


def restaurant_markets(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Cluster restaurants that share repeat customers, meaning those with at least ``min_orders`` at each."""
    return markets.find_markets(Export(spark, data_dir).read("food_orders"), min_orders)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per restaurant and month, with subtotals and a grand total."""
    return sketches.estimate_distinct_customers(
        Export(spark, data_dir).read("food_orders")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value, per restaurant and overall."""
    return sketches.estimate_order_value_quantiles(
        Export(spark, data_dir).read("food_orders")
    )


def approx_top_foods(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find every food with at least ``min_share`` of all order lines. Foods just below it may be included."""
    return sketches.estimate_frequent_foods(
        Export(spark, data_dir).read("order_items"), min_share
    )
