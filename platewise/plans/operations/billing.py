"""Batch jobs that generate bills, settle them and publish their events."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from platewise.domain import BILL_TOPIC, TAX_RATE
from platewise.operators import billing, events
from platewise.operators.commands import BILLS
from platewise.operators.event_types import BILL_GENERATED, BILL_PAID, EventType
from platewise.operators.keyed import union_by_name
from platewise.plans.operations.moves import carry_out
from platewise.plans.state import Platform
from platewise.session import materialize
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse


def settle_bills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply payments and cancellations to the bills table and publish the accepted payments.

    Returns a verdict per command, with the bill's state after that command.
    """
    platform = Platform(spark, data_dir, out_dir)
    verdicts = carry_out(platform, BILLS, platform.requests("order_commands"))
    return verdicts.selectExpr(
        "seq", "target_id AS order_id", "id AS bill_id", "verdict", *BILLS.state
    )


def bill_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``bill.generated`` and ``bill.paid`` events that the log lacks; returns the messages."""
    export = Export(spark, data_dir)
    bills = export.read("bills")
    event_log = export.read("event_log")

    def get_bills_without_event(event_type: EventType) -> DataFrame:
        return bills.join(
            events.decode(event_log, event_type).selectExpr("bill_id AS id").distinct(),
            "id",
            "left_anti",
        )

    generation_messages = billing.generation_messages(
        get_bills_without_event(BILL_GENERATED)
    ).drop("payment_method")
    messages = materialize(
        union_by_name(
            [
                generation_messages,
                billing.build_payment_messages(get_bills_without_event(BILL_PAID)),
            ]
        )
    )
    Warehouse(spark, out_dir).publish(BILL_TOPIC, messages)
    return messages.select(
        "bill_id",
        "event_type",
        "order_id",
        "total_amount",
        "payment_method",
        "event_time",
        "payload",
    )


def generate_bills(
    spark: SparkSession, data_dir: str, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Compute the bill for each order in the event log, for example to try a different tax rate."""
    placements = events.get_placed_orders(Export(spark, data_dir).read("event_log"))
    return billing.summarize_bills(billing.create_bills(placements, tax_rate))
