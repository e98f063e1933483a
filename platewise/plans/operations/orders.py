"""Order placement, and synchronization between the orders table and the event log."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, explode, size

from platewise.domain import ORDER_TOPIC
from platewise.functions.rules import is_accepted
from platewise.operators import commands, events, kitchen, orders
from platewise.operators.catalog import FOOD
from platewise.operators.commands import ORDERS, CommandTarget
from platewise.operators.event_types import ORDER_PLACED
from platewise.operators.keyed import union_by_name
from platewise.plans.catalog.history import StoredCatalog
from platewise.plans.state import Platform
from platewise.session import materialize
from platewise.sources.export import Export
from platewise.sources.journal import Journal, JournalRevision
from platewise.sources.warehouse import Warehouse

RECEIPT_COLUMNS = ("seq", "order_id", "verdict", "line_count", "total_amount")

PricingFunction = Callable[[DataFrame], DataFrame]


def place_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_quantity: int | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Validate and price order requests, then store and publish the accepted ones.

    Returns one verdict per request, with the line count and total amount for accepted requests.
    """
    platform = Platform(spark, data_dir, out_dir)
    return place(
        platform, platform.requests("order_commands", before), max_quantity=max_quantity
    ).select(*RECEIPT_COLUMNS)


def place_orders_as_of_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply any new catalog changes, then place orders using point-in-time prices from the catalog history."""
    platform = Platform(spark, data_dir, out_dir)
    StoredCatalog(platform).update(platform.requests("catalog_changes"))
    return place(
        platform,
        platform.requests("order_commands"),
        get_point_in_time_pricing(platform),
    ).select(*RECEIPT_COLUMNS)


def validate_order_requests(
    spark: SparkSession, data_dir: str, max_quantity: int | None = None
) -> DataFrame:
    """Check order requests for missing fields, empty item lists and invalid quantities, without a catalog lookup."""
    requests = orders.order_requests(Export(spark, data_dir).read("order_commands"))
    return orders.validate_requests(requests, max_quantity).select(
        "seq", "order_id", "verdict"
    )


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every requested line at the current food price, whether or not the order would be accepted."""
    export = Export(spark, data_dir)
    return orders.price_lines(
        orders.order_requests(export.read("order_commands")), export.read("foods")
    )


def rejected_order_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown, duplicate or unavailable foods for each request that has any."""
    return orders.find_food_errors(price_order_lines(spark, data_dir))


def generate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a kitchen ticket for each order in the event log, as a batch job."""
    placed_orders = events.get_placed_orders(Export(spark, data_dir).read("event_log"))
    return kitchen.summarize_tickets(kitchen.open_tickets(placed_orders))


def catch_up_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the event log into the orders table: insert missing orders and apply newer status updates."""
    platform = Platform(spark, data_dir, out_dir)
    event_log = platform.export.read("event_log")
    order_events = events.get_placed_orders(event_log), events.get_status_updates(
        event_log
    )
    table = platform.table("food_orders")
    merged = materialize(orders.merge_events(table.read(), *order_events))
    changed = merged.filter("merge_action != 'KEPT'")
    table.put(changed, changed)
    return merged.drop("delivery_address", "special_instructions", "items")


def order_placed_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``order.placed`` for every stored order whose event was lost or has expired.

    Returns the messages, with their main fields as read back from the payload.
    """
    export = Export(spark, data_dir)
    logged_ids = (
        events.decode(export.read("event_log"), ORDER_PLACED)
        .selectExpr("order_id AS id")
        .distinct()
    )
    unpublished_orders = materialize(
        export.read("food_orders").join(logged_ids, "id", "left_anti")
    )
    orders_with_items = orders.with_nested_items(
        unpublished_orders, export.read("order_items")
    )
    messages = materialize(
        orders.build_placement_messages(orders_with_items).drop("items")
    )
    Warehouse(spark, out_dir).publish(ORDER_TOPIC, messages)
    return events.decode_unchecked(
        messages, ORDER_PLACED, keep=["msg_key", "payload"]
    ).select(
        "msg_key",
        "user_id",
        "restaurant_id",
        "total_amount",
        "special_instructions",
        "placed_at",
        size("items").alias("line_count"),
        array_join("items.food_name", ", ").alias("food_names"),
        "payload",
    )


def get_point_in_time_pricing(platform: Platform) -> PricingFunction:
    """Return a function that prices requests using the version of each food valid at the request timestamp."""
    history = StoredCatalog(platform).history(FOOD)
    return lambda requests: orders.price_lines_as_of(
        requests, history.find(_extract_food_ids(requests))
    )


def get_placement_journal(platform: Platform) -> Journal:
    return Journal(
        platform.warehouse, "order_requests", orders.VERDICT_SCHEMA, "order_id"
    )


def place(
    platform: Platform,
    command_log: DataFrame,
    pricing_fn: PricingFunction | None = None,
    max_quantity: int | None = None,
) -> DataFrame:
    """Validate new order requests, store and publish the accepted ones, and return the verdicts for all requests.

    Each request is priced once, at current prices by default. A late-arriving request can still supersede
    a request with the same order id and a later timestamp.
    """
    table = platform.table(ORDERS.table)

    def load_current_foods(requests: DataFrame) -> DataFrame:
        foods = platform.table("foods")
        return (
            foods.find(_extract_food_ids(requests)) if table.commits() else foods.read()
        )

    def evaluate_requests(
        new_requests: DataFrame, reopened_requests: DataFrame
    ) -> DataFrame:
        requests = orders.order_requests(
            new_requests.withColumnRenamed("order_id", "target_id")
        )
        lines = (
            pricing_fn(requests)
            if pricing_fn
            else orders.price_lines(requests, load_current_foods(new_requests))
        )
        validated = orders.check_requests(requests, lines, max_quantity)
        existing_orders = table.around(new_requests.selectExpr("order_id AS id"))
        finalized_orders = existing_orders.join(
            reopened_requests.filter(is_accepted()).selectExpr("order_id AS id"),
            "id",
            "anti",
        )
        return orders.resolve_order_id_conflicts(
            validated.unionByName(reopened_requests.select(*validated.columns)),
            finalized_orders,
        )

    def write_orders(revision: JournalRevision) -> None:
        accepted, superseded = revision.turned()
        merge_placement_rows(
            platform, ORDERS, orders.build_accepted_orders(accepted), superseded
        )

    def publish_events(revision: JournalRevision) -> None:
        messages = [
            orders.build_placement_messages(orders.build_accepted_orders(df))
            for df in revision.turned()
        ]
        platform.warehouse.publish(ORDER_TOPIC, *messages)

    place_commands = command_log.filter("kind = 'place'").withColumnRenamed(
        "target_id", "order_id"
    )
    return get_placement_journal(platform).process(
        place_commands, evaluate_requests, table=write_orders, topic=publish_events
    )


def merge_placement_rows(
    platform: Platform,
    target: CommandTarget,
    new_rows: DataFrame,
    superseded: DataFrame,
) -> None:
    """Merge rows created by order placements into the target table, replacing those of ``superseded`` placements."""
    keys = union_by_name(
        [new_rows, superseded.select(target.new_id("order_id").alias("id"), "order_id")]
    )
    platform.table(target.table).merge(
        keys,
        lambda existing: commands.insert_placed_rows(
            target, existing, new_rows, superseded
        ),
    )


def _extract_food_ids(requests: DataFrame) -> DataFrame:
    return requests.select(explode("line_items.food_id").alias("id"))
