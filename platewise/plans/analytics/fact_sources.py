"""Fact sources for the sales reports: the raw message log or stored fact tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import events, facts
from platewise.operators.event_types import ORDER_EVENTS
from platewise.sources.changes import ChangelogTable
from platewise.sources.export import Export
from platewise.sources.layouts import ITEM_FACT_LAYOUT, ORDER_FACT_LAYOUT
from platewise.sources.tables import MonthlyTable
from platewise.sources.warehouse import Warehouse
from platewise.streaming.services import AnalyticsConsumer


@dataclass(frozen=True)
class LoggedFacts:
    """Facts parsed from a message log on every access."""

    log: DataFrame

    def orders(self) -> DataFrame:
        return facts.order_facts(events.get_placed_orders(self.log))

    def current_orders(self) -> DataFrame:
        return facts.current_orders(events.history(self.log, *ORDER_EVENTS))

    def items(self) -> DataFrame:
        return facts.item_facts(events.get_placed_orders(self.log))

    def items_with_restaurant(self) -> DataFrame:
        return facts.item_facts(events.get_placed_orders(self.log), "restaurant_id")


@dataclass(frozen=True)
class StoredFacts:
    """Facts read from tables. Only the status differs between versions, so most reads skip update rows."""

    order_table: MonthlyTable | ChangelogTable
    item_table: MonthlyTable | ChangelogTable

    def orders(self) -> DataFrame:
        return self.order_table.read().filter("NOT is_update")

    def current_orders(self) -> DataFrame:
        return facts.get_latest_versions(self.order_table.read(), "order_id")

    def items(self) -> DataFrame:
        return self.item_table.read()

    def items_with_restaurant(self) -> DataFrame:
        return self.items().join(
            self.orders().select("order_id", "restaurant_id"), "order_id"
        )


def open_facts(
    spark: SparkSession, data_dir: str, source: str
) -> LoggedFacts | StoredFacts:
    """Open a fact source: the ``log`` in an input directory, or a warehouse's ``backfill`` or ``live`` tables."""
    if source == "log":
        return LoggedFacts(Export(spark, data_dir).read("event_log"))
    warehouse = Warehouse(spark, data_dir)
    if source == "backfill":
        order_table = warehouse.monthly("order_facts", ORDER_FACT_LAYOUT)
        return StoredFacts(
            order_table, warehouse.monthly("order_item_facts", ITEM_FACT_LAYOUT)
        )
    if source == "live":
        consumer = AnalyticsConsumer(warehouse)
        return StoredFacts(consumer.order_facts, consumer.item_facts)
    raise ValueError(f"Facts come from log, backfill or live, not from {source}.")
