"""Backfill the fact tables from the full message log. A rerun overwrites the monthly partitions it covers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platewise.operators import events, facts
from platewise.operators.event_types import BILL_EVENTS, ORDER_EVENTS
from platewise.session import materialize
from platewise.sources.export import Export
from platewise.sources.layouts import (
    BILL_FACT_LAYOUT,
    ITEM_FACT_LAYOUT,
    ORDER_FACT_LAYOUT,
)
from platewise.sources.tables import MonthPartitionedLayout
from platewise.sources.warehouse import Warehouse
from platewise.streaming.dashboards import DailyRevenue


def order_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the order fact table, with one version per order placement and per status event."""
    versions = build_order_versions_from_log(Export(spark, data_dir).read("event_log"))
    stored = (
        Warehouse(spark, out_dir)
        .monthly("order_facts", ORDER_FACT_LAYOUT)
        .replace_months(versions)
    )
    return stored.drop("is_update", "month")


def order_item_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the item fact table, with one row per line item of each placed order."""
    items = facts.item_facts(
        events.get_placed_orders(Export(spark, data_dir).read("event_log"))
    )
    stored = (
        Warehouse(spark, out_dir)
        .monthly("order_item_facts", ITEM_FACT_LAYOUT)
        .replace_months(items)
    )
    return stored.drop("month")


def bill_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the bill fact table, with one version per generated bill and per payment."""
    versions = build_bill_versions_from_log(Export(spark, data_dir).read("event_log"))
    stored = (
        Warehouse(spark, out_dir)
        .monthly("bill_facts", BILL_FACT_LAYOUT)
        .replace_months(versions)
    )
    return stored.drop("updated_at", "is_update", "month")


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order in the log."""
    return facts.current_orders(
        events.history(Export(spark, data_dir).read("event_log"), *ORDER_EVENTS)
    )


def latest_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bill in the log."""
    log = Export(spark, data_dir).read("event_log")
    return facts.get_current_bills(
        events.get_generated_bills(log), events.get_payments(log)
    )


def order_fulfilment_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one wide row per order with its milestones and payment."""
    log = Export(spark, data_dir).read("event_log")
    fulfilments = facts.fulfilment_facts(
        events.get_placed_orders(log),
        events.get_status_updates(log),
        events.get_payments(log),
    )
    layout = MonthPartitionedLayout(
        "placed_at", ["restaurant_id", "placed_at", "order_id"]
    )
    return (
        Warehouse(spark, out_dir)
        .monthly("fulfilment_facts", layout)
        .replace_months(fulfilments)
        .drop("month")
    )


def incremental_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Build daily revenue per restaurant from an initial load, then merge later messages incrementally.

    Each subsequent run merges newly arrived messages as one more load. A load reads only its own messages and
    the stored tables. Late-arriving orders count toward the day they were placed, and redeliveries are ignored.
    """
    log = Export(spark, data_dir).read("event_log")
    warehouse = Warehouse(spark, out_dir)
    revenue = DailyRevenue(warehouse, second_load_from)
    # Each run's end offset is committed before processing, so an interrupted run is retried with the same messages.
    offset_log = warehouse.log(revenue.own("positions"))

    def get_end_offset(run_id: int) -> int:
        return offset_log.scan([run_id]).first().seq

    def process_run(run_id: int) -> None:
        messages = log.filter(col("seq") <= get_end_offset(run_id))
        is_incremental = (
            col("seq") > get_end_offset(run_id - 1)
            if run_id
            else col("received_at") >= second_load_from
        )
        if run_id == 0:
            revenue.process(messages.filter(~is_incremental), 0)
        revenue.process(messages.filter(is_incremental), run_id + 1)

    run_ids = offset_log.commits()
    max_seq = log.agg(F.max("seq")).first()[0]
    if run_ids:
        process_run(run_ids[-1])
    if max_seq is not None and (not run_ids or max_seq > get_end_offset(run_ids[-1])):
        offset_log.commit(
            spark.range(1, numPartitions=1).select(
                lit(max_seq).cast("bigint").alias("seq")
            )
        )
        process_run(len(run_ids))
    return revenue.days.read()


def build_order_versions_from_log(log: DataFrame) -> DataFrame:
    placed_orders, updates = _split_initial_and_updates(
        events.history(log, *ORDER_EVENTS).drop("items", "old_status")
    )
    return facts.build_numbered_versions(
        facts.order_facts(placed_orders),
        facts.build_order_fact_updates(updates),
        "order_id",
    )


def build_bill_versions_from_log(log: DataFrame) -> DataFrame:
    generated_bills, payments = _split_initial_and_updates(
        events.history(log, *BILL_EVENTS)
    )
    return facts.build_numbered_versions(
        facts.bill_facts(generated_bills),
        facts.build_bill_fact_updates(payments),
        "bill_id",
    )


def _split_initial_and_updates(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = materialize(history)
    return parsed.filter("NOT is_update"), parsed.filter("is_update")
