"""End-to-end order processing: create each new order's ticket and bill immediately, and apply commands to any stored row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from platewise.domain import BILL_TOPIC
from platewise.functions.rules import is_accepted
from platewise.operators import billing, commands, events, kitchen, lifecycle, orders
from platewise.operators.commands import BILLS, TARGETS, TICKETS
from platewise.operators.event_types import ORDER_PLACED
from platewise.operators.keyed import union_by_name
from platewise.plans.operations.moves import execute_all_commands, get_command_journal
from platewise.plans.operations.orders import (
    PricingFunction,
    place,
    get_placement_journal,
    merge_placement_rows,
)
from platewise.plans.serving.listings import customer_orders
from platewise.plans.state import Platform
from platewise.session import run_concurrently, materialize
from platewise.sources.journal import JournalRevision


def track_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply both command logs, then list every customer's orders with their line items, kitchen status and bill."""
    platform = Platform(spark, data_dir, out_dir)
    process_orders(
        platform,
        platform.requests("order_commands"),
        platform.requests("followup_commands"),
    )
    return customer_orders(spark, data_dir, platform.warehouse.folder)


def process_orders(
    platform: Platform,
    command_log: DataFrame,
    followups: DataFrame,
    pricing_fn: PricingFunction | None = None,
) -> None:
    """Update orders, tickets, bills, rejections and topics from a batch of requests, however late they arrive.

    Every step is idempotent, so the same requests can be resubmitted after an interruption.
    """
    placements = materialize(
        place(platform, command_log, pricing_fn)
        .filter(is_accepted())
        .select("seq", "ts", "order_id")
    )
    get_placement_journal(platform).deliver(
        kitchen_and_billing=lambda revision: _serve(platform, revision)
    )
    tickets = platform.find(
        TICKETS.table,
        followups.filter(col("kind").isin(*TICKETS.kinds)),
        order_id="order_id",
    )
    update_commands = union_by_name(
        [
            command_log.filter("kind != 'place'"),
            lifecycle.convert_followups_to_commands(followups, tickets),
        ]
    )
    execute_all_commands(
        platform,
        materialize(update_commands.select(*commands.COMMAND_COLUMNS)),
        placements,
    )


def get_ordering_outcomes(platform: Platform) -> DataFrame:
    """Return the current state of each order, ticket and bill created by ``process_orders`` or targeted by a command."""
    return union_by_name(
        commands.outcomes(
            target,
            platform.current(target.table),
            get_command_journal(platform, target).entries.read(),
        )
        for target in TARGETS
    ).select(
        "entity",
        "is_new",
        "row_key",
        "status",
        "total_amount",
        "payment_method",
        "accepted",
        "refused",
        "updated_at",
    )


def _serve(platform: Platform, revision: JournalRevision) -> None:
    """Create tickets and bills for new orders. As in the kitchen and billing consumers, the event must be well-formed."""
    newly_accepted, superseded = revision.turned()
    placed_orders = materialize(
        events.decode(
            orders.build_placement_messages(
                orders.build_accepted_orders(newly_accepted)
            ),
            ORDER_PLACED,
        )
    )

    def update_bills() -> None:
        new_bills, voided_bills = (
            billing.create_bills(df).filter(isnotnull("id"))
            for df in (placed_orders, superseded.withColumn("event_time", col("ts")))
        )
        merge_placement_rows(platform, BILLS, new_bills, superseded)
        stored_bills = new_bills.join(
            platform.find(BILLS.table, placed_orders, order_id="order_id"),
            ["id", "created_at"],
            "semi",
        )
        platform.warehouse.publish(
            BILL_TOPIC, *map(billing.generation_messages, (stored_bills, voided_bills))
        )

    run_concurrently(
        platform.spark,
        update_bills,
        lambda: merge_placement_rows(
            platform, TICKETS, kitchen.open_tickets(placed_orders), superseded
        ),
    )
