"""The three consumers of placed orders: kitchen, billing and analytics."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, transform

from platewise.domain import BILL_TOPIC, TAX_RATE
from platewise.operators import billing, events, facts, kitchen
from platewise.operators.event_types import BILL_EVENTS, ORDER_EVENTS, ORDER_PLACED
from platewise.schemas import (
    BILL_FACT_SCHEMA,
    ITEM_FACT_SCHEMA,
    ORDER_FACT_SCHEMA,
    SERVICE_TABLES,
)
from platewise.session import run_concurrently
from platewise.sources.changes import CHANGE_COLUMN
from platewise.sources.layouts import (
    BILL_FACT_LAYOUT,
    ITEM_FACT_LAYOUT,
    ORDER_FACT_LAYOUT,
)
from platewise.sources.warehouse import Warehouse
from platewise.streaming.deliveries import (
    EventBatch,
    EventConsumer,
    DeduplicatedEvents,
    EventHistories,
)


class _OnePerOrderConsumer(EventConsumer):
    """Inserts a row into a service table for every placed order that does not have one yet.

    The row is updated or deleted if its placement is corrected or withdrawn. Rows seeded from the export never change.
    """

    kinds = (ORDER_PLACED,)
    checked_kinds = ORDER_EVENTS
    table_name: str

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schema = f"{SERVICE_TABLES[self.table_name].ddl}, seq bigint"
        self.rows = self.table(self.table_name, schema, ["order_id", "id"])
        self.dead_letters = warehouse.log(self.own("dead_letters"))

    def start_from(self, existing_df: DataFrame) -> None:
        """Seed the table with the service's exported rows, unless this consumer has run before."""
        self.rows.seed(existing_df.withColumn("seq", lit(None)))

    def added(self) -> DataFrame:
        """Return the rows inserted by the stream, excluding seeded rows."""
        return self.rows.read().filter(isnotnull("seq"))

    def prepare(self, log: DataFrame) -> DataFrame:
        seeded_orders = self.rows.stream_seed().selectExpr(
            f"'{ORDER_PLACED.name}' AS event_type", "order_id AS identity"
        )
        return super().prepare(log, seeded_orders)

    def _serve(
        self, batch: EventBatch, build_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Dead-letter malformed messages, insert a row for each new order, and return the table's changes."""
        placements = batch.sightings.screen(batch.arrivals(ORDER_PLACED), ORDER_PLACED)
        duplicates = placements.filter("seen_before")
        revoked = batch.revoked(ORDER_PLACED)
        changes, _ = run_concurrently(
            self.spark,
            lambda: self.rows.keep_first(
                batch.number, build_rows(placements), "order_id", duplicates, revoked
            ),
            lambda: self.dead_letters.commit(
                events.dead_letters(batch.messages), batch.number
            ),
        )
        return changes


class KitchenConsumer(_OnePerOrderConsumer):
    """Creates exactly one ticket per order."""

    name = "kitchen"
    table_name = "kitchen_tickets"

    def narrow(self, event: Column) -> Column:
        items = transform(
            event["items"],
            lambda item: item.dropFields("food_description", "unit_price", "subtotal"),
        )
        return event.withField("items", items).dropFields("delivery_address")

    def take(self, batch: EventBatch) -> None:
        self._serve(batch, kitchen.open_tickets)


class BillingConsumer(_OnePerOrderConsumer):
    """Creates and publishes exactly one bill per order.

    An order whose amount overflows is quarantined. It also keeps a placeholder row with a null id, so that a later,
    edited placement cannot bill it. If an earlier placement arrives late, both the bill and its message are
    corrected. A broker may already have received the first message, and gets the correction under the same id.
    """

    name = "billing"
    table_name = "bills"

    def __init__(self, warehouse: Warehouse, tax_rate: Decimal = TAX_RATE) -> None:
        super().__init__(warehouse)
        self.tax_rate = tax_rate
        self.overflows = warehouse.log(self.own("overflowing_orders"))

    def bills(self) -> DataFrame:
        """Return all bills, both seeded and new."""
        return self.rows.read().filter(isnotnull("id")).drop("seq")

    def narrow(self, event: Column) -> Column:
        return event.dropFields("items", "delivery_address", "special_instructions")

    def take(self, batch: EventBatch) -> None:
        changes = self._serve(
            batch, lambda placements: billing.create_bills(placements, self.tax_rate)
        )
        overflow_orders = changes.filter((col(CHANGE_COLUMN) > 0) & isnull("id")).drop(
            CHANGE_COLUMN
        )
        messages = billing.generation_messages(changes.filter(isnotnull("id")))
        run_concurrently(
            self.spark,
            lambda: self.overflows.commit(overflow_orders, batch.number),
            lambda: self.warehouse.republish(BILL_TOPIC, messages),
        )


class AnalyticsConsumer(EventConsumer):
    """Maintains the order, item and bill fact tables. An early update is buffered until its order or bill arrives."""

    name = "analytics"
    kinds = ORDER_EVENTS + BILL_EVENTS
    layouts = (ORDER_FACT_LAYOUT, ITEM_FACT_LAYOUT, BILL_FACT_LAYOUT)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        order_layout, item_layout, bill_layout = self.layouts
        self.order_facts = self.table(
            "order_facts",
            ORDER_FACT_SCHEMA.ddl,
            ["order_id", "is_update", "event_id"],
            order_layout,
        )
        self.item_facts = self.table(
            "order_item_facts", ITEM_FACT_SCHEMA.ddl, ["id"], item_layout
        )
        self.bill_facts = self.table(
            "bill_facts",
            BILL_FACT_SCHEMA.ddl,
            ["bill_id", "is_update", "event_id"],
            bill_layout,
        )
        self.dead_letters = warehouse.log(self.own("dead_letters"))
        self._orders = EventHistories(
            self, *[DeduplicatedEvents(self, kind) for kind in ORDER_EVENTS]
        )
        self._bills = EventHistories(
            self, *[DeduplicatedEvents(self, kind) for kind in BILL_EVENTS]
        )

    def take(self, batch: EventBatch) -> None:
        run_concurrently(
            self.spark,
            lambda: self.dead_letters.commit(
                events.dead_letters(batch.messages), batch.number
            ),
            lambda: self._take_order_events(batch),
            lambda: self._take_bill_events(batch),
        )

    def _take_order_events(self, batch: EventBatch) -> None:
        def build_versions(placements: DataFrame, updates: DataFrame) -> DataFrame:
            return facts.build_all_versions(
                facts.order_facts(placements),
                facts.build_order_fact_updates(updates),
                "order_id",
            )

        revision = self._orders.add(batch, whole=False)
        run_concurrently(
            self.spark,
            lambda: self.order_facts.replace(
                batch.number, *revision.outcomes(build_versions)
            ),
            lambda: self.item_facts.apply(
                batch.number, facts.item_facts(revision.created, CHANGE_COLUMN)
            ),
        )

    def _take_bill_events(self, batch: EventBatch) -> None:
        def build_versions(
            generated_bills: DataFrame, payments: DataFrame
        ) -> DataFrame:
            return facts.build_all_versions(
                facts.bill_facts(generated_bills),
                facts.build_bill_fact_updates(payments),
                "bill_id",
            )

        self.bill_facts.replace(
            batch.number, *self._bills.add(batch, whole=False).outcomes(build_versions)
        )
