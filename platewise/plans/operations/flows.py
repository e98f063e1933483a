"""End-to-end flows, from requests through published events to the tables that consumers maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from platewise.domain import BILL_TOPIC, ORDER_TOPIC
from platewise.functions.money import money_sum
from platewise.operators import events, facts
from platewise.operators.commands import ORDERS, TICKETS
from platewise.operators.event_types import ORDER_STATUS_UPDATED
from platewise.operators.keyed import union_by_name
from platewise.plans.operations.moves import execute_all_commands
from platewise.plans.operations.orders import place_orders
from platewise.plans.operations.replay import update_facts
from platewise.plans.state import Platform
from platewise.session import run_concurrently, materialize
from platewise.sources.layouts import ORDER_FACT_LAYOUT
from platewise.streaming.consumer import await_all
from platewise.streaming.services import (
    AnalyticsConsumer,
    BillingConsumer,
    KitchenConsumer,
)

VERSION_KEY = ("order_id", "is_update", "event_id")


def orders_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Place the requested orders and run the kitchen, billing and analytics consumers on their events.

    Each consumer has its own checkpoint, so a rerun resumes from whichever stage was interrupted.
    Returns per-restaurant totals from the output tables.
    """
    platform = Platform(spark, data_dir, out_dir)
    warehouse = platform.warehouse
    place_orders(spark, data_dir, warehouse.folder)

    order_topic = warehouse.topic(ORDER_TOPIC)
    bill_topic = warehouse.topic(BILL_TOPIC)
    kitchen = KitchenConsumer(warehouse)
    billing = BillingConsumer(warehouse)
    await_all(kitchen.start(order_topic.stream()), billing.start(order_topic.stream()))
    analytics = AnalyticsConsumer(warehouse)
    await_all(analytics.start(order_topic.stream().unionByName(bill_topic.stream())))

    return _compute_restaurant_totals(
        platform.table("food_orders").read().filter(isnotnull("items")),
        kitchen.rows.read(),
        billing.bills(),
        analytics.order_facts.read().filter("NOT is_update"),
        analytics.item_facts.read(),
    )


def status_flow_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply order and ticket commands, and append new order fact versions from the resulting events.

    Returns the order count per status before and after the commands. If a late command retracts an event,
    its version remains stored but is excluded from the counts.
    """
    platform = Platform(spark, data_dir, out_dir)
    export = platform.export
    warehouse = platform.warehouse
    versions = warehouse.log("order_fact_versions", ORDER_FACT_LAYOUT)

    def store_event_log_versions() -> None:
        event_log = export.read("event_log")
        initial_versions = materialize(
            facts.order_facts(events.get_placed_orders(event_log))
        )
        null_command_seq = lit(None).cast("bigint").alias("command_seq")
        updates = facts.build_order_fact_updates(
            events.get_status_updates(event_log), null_command_seq
        )
        versions.append_new(
            facts.build_all_versions(initial_versions, updates, "order_id"),
            *VERSION_KEY,
        )

    def apply_commands() -> None:
        execute_all_commands(
            platform, export.read("order_commands"), targets=(ORDERS, TICKETS)
        )

    run_concurrently(spark, store_event_log_versions, apply_commands)
    published_events = events.decode_unchecked(
        warehouse.topic(ORDER_TOPIC).read(), ORDER_STATUS_UPDATED
    )
    command_updates = facts.build_order_fact_updates(
        published_events, col("seq").alias("command_seq")
    )
    initial_versions = versions.read().filter("NOT is_update").drop("month")
    versions.append_new(
        facts.build_update_versions(initial_versions, command_updates, "order_id"),
        *VERSION_KEY,
    )

    def get_latest_statuses(df: DataFrame, flag_column: str) -> DataFrame:
        return facts.get_latest_versions(df, "order_id").select(
            "status", lit(True).alias(flag_column)
        )

    log_versions = versions.read().filter(isnull("command_seq"))
    command_versions = (
        versions.read()
        .filter(isnotnull("command_seq"))
        .join(published_events, "event_id", "semi")
    )
    return (
        union_by_name(
            [
                get_latest_statuses(log_versions, "before"),
                get_latest_statuses(
                    log_versions.unionByName(command_versions), "after"
                ),
            ]
        )
        .groupBy("status")
        .agg(count("before").alias("count_before"), count("after").alias("count_after"))
    )


def corrected_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply status and payment commands, and update the live fact tables from their events and the event log.

    If a command in a later run invalidates published events, the affected fact versions are deleted or corrected, so
    the facts always match a single run over all commands. Returns the latest state of each order and bill in the facts.
    """
    platform = Platform(spark, data_dir, out_dir)
    execute_all_commands(platform, platform.requests("order_commands"))
    analytics = update_facts(platform.export, platform.warehouse)
    return facts.summarize_versions(
        analytics.order_facts.read(), analytics.bill_facts.read()
    )


def _compute_restaurant_totals(
    orders: DataFrame,
    tickets: DataFrame,
    bills: DataFrame,
    order_facts: DataFrame,
    item_facts: DataFrame,
) -> DataFrame:
    projections = [
        orders.selectExpr("restaurant_id", "id AS order_id"),
        tickets.selectExpr("restaurant_id", "id AS ticket_id"),
        bills.selectExpr(
            "restaurant_id", "id AS bill_id", "tax_amount", "total_amount AS billed"
        ),
        order_facts.selectExpr("restaurant_id", "total_amount AS revenue"),
        item_facts.join(order_facts, "order_id").selectExpr(
            "restaurant_id", "id AS item_id"
        ),
    ]
    return (
        union_by_name(projections)
        .groupBy("restaurant_id")
        .agg(
            count("order_id").alias("order_count"),
            count("ticket_id").alias("ticket_count"),
            count("bill_id").alias("bill_count"),
            count("item_id").alias("item_fact_count"),
            money_sum("revenue").alias("total_revenue"),
            money_sum("tax_amount").alias("total_tax"),
            money_sum("billed").alias("total_billed"),
        )
    )
