"""Audits that detect constraint violations, lost events and drift between services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import constraints, events, facts, prices, reconciliation
from platewise.plans.analytics.facts import latest_bills, latest_orders
from platewise.schemas import SERVICE_TABLES
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse


def constraint_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find and store not-null, uniqueness, range and foreign key violations in the service tables."""
    export = Export(spark, data_dir)
    violations = constraints.find_violations(
        {name: export.read(name) for name in SERVICE_TABLES}
    )
    return (
        Warehouse(spark, out_dir).snapshot("constraint_violations").replace(violations)
    )


def reconcile_orders_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the orders table with each order's latest state in the event log to find lost events and drift."""
    orders = Export(spark, data_dir).read("food_orders")
    return reconciliation.compare_orders(orders, latest_orders(spark, data_dir))


def reconcile_bills_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bills table with the event log to find lost payments and unreported cancellations."""
    return reconciliation.compare_bills(
        Export(spark, data_dir).read("bills"), latest_bills(spark, data_dir)
    )


def reconcile_orders_tickets_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are inconsistent across the order, kitchen and billing services."""
    export = Export(spark, data_dir)
    tables = [
        export.read(name)
        for name in ("food_orders", "order_items", "kitchen_tickets", "bills")
    ]
    return reconciliation.compare_services(*tables)


def event_delivery_audit(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 3600
) -> DataFrame:
    """Report daily delivery metrics per topic: invalid, redelivered and late messages."""
    return reconciliation.compute_delivery_metrics(
        Export(spark, data_dir).read("event_log"), late_after_seconds
    )


def charged_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order line's charged price against the latest menu price published before the order."""
    event_log = Export(spark, data_dir).read("event_log")
    return prices.audit_charged_prices(
        facts.item_facts(events.get_placed_orders(event_log)),
        prices.extract_price_events(event_log),
    )
