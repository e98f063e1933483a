"""Sales and finance reports.

``facts_from`` selects the fact source for the sales reports: ``log`` parses the message log in
``data_dir``, while ``backfill`` and ``live`` read the fact tables that earlier jobs wrote there.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import finance, reports
from platewise.operators.keyed import filter_by_values
from platewise.plans.analytics.fact_sources import open_facts
from platewise.sources.export import Export


def top_foods(
    spark: SparkSession, data_dir: str, limit: int = 10, facts_from: str = "log"
) -> DataFrame:
    """Rank the platform's best-selling foods by quantity, with their revenue."""
    return reports.get_best_sellers(
        open_facts(spark, data_dir, facts_from).items(), limit
    )


def restaurant_top_foods(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    restaurant_id: str | None = None,
    facts_from: str = "log",
) -> DataFrame:
    """Rank the best-selling foods per restaurant, optionally filtered to one ``restaurant_id``."""
    items = open_facts(spark, data_dir, facts_from).items_with_restaurant()
    return reports.get_best_sellers_per_key(
        filter_by_values(items, restaurant_id=restaurant_id), "restaurant_id", limit
    )


def revenue_summary(
    spark: SparkSession, data_dir: str, facts_from: str = "log"
) -> DataFrame:
    """Compute total pre-tax revenue, order count and average order value."""
    return reports.revenue(open_facts(spark, data_dir, facts_from).orders())


def revenue_by_restaurant(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 12, 31),
    facts_from: str = "log",
) -> DataFrame:
    """Compute revenue, order count and average order value per restaurant for an inclusive date range."""
    orders = open_facts(spark, data_dir, facts_from).orders()
    return reports.revenue(
        reports.filter_created_between(orders, start_date, end_date), "restaurant_id"
    )


def orders_by_status(
    spark: SparkSession, data_dir: str, facts_from: str = "log"
) -> DataFrame:
    """Count orders by current status, sorted by count descending."""
    return reports.count_orders_by_status(
        open_facts(spark, data_dir, facts_from).current_orders()
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by restaurant and month, with restaurant and owner subtotals and a grand total."""
    export = Export(spark, data_dir)
    return finance.roll_up_revenue(
        export.read("food_orders"), export.read("restaurants")
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's monthly sales by menu category, with each category's share."""
    export = Export(spark, data_dir)
    tables = [
        export.read(name)
        for name in ("order_items", "food_orders", "foods", "food_categories")
    ]
    return finance.compute_sales_by_category(*tables)


def monthly_tax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payments received and tax collected per restaurant, month and payment method."""
    return finance.compute_collected_tax(Export(spark, data_dir).read("bills"))


def unpaid_bill_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 1, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Compute outstanding receivables per restaurant, bucketed by bill age at ``as_of``."""
    export = Export(spark, data_dir)
    return finance.compute_receivables_aging(
        export.read("bills"), export.read("food_orders"), as_of
    )
