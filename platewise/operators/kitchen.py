"""Kitchen tickets and order-ready notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    size,
    to_json,
)

from platewise.functions.ids import derived_id
from platewise.functions.json_shapes import (
    INT64,
    TEXT,
    JsonDocument,
    ArraySchema,
    ObjectSchema,
    with_documents,
)
from platewise.functions.rules import is_accepted
from platewise.schemas import SERVICE_TABLES

TICKET_ITEMS_TYPE = ArraySchema(
    ObjectSchema({"food_id": TEXT, "food_name": TEXT, "quantity": INT64})
)
UNKNOWN_RESTAURANT_NAME = "Restaurant"


def open_tickets(placements: DataFrame) -> DataFrame:
    """Create a NEW ticket for each placed order, keeping the placement's ``seq``. Tickets exclude prices."""
    ticket_columns = {
        "id": derived_id("ticket", "order_id"),
        "status": lit("NEW"),
        "items_json": to_json(expr(TICKET_ITEMS_TYPE.write("items"))),
        "created_at": col("event_time"),
        "updated_at": col("event_time"),
    }
    return placements.withColumns(ticket_columns).select(
        *SERVICE_TABLES["kitchen_tickets"].columns, "seq"
    )


def with_ticket_items(tickets: DataFrame) -> DataFrame:
    """Parse ``items_json`` into an ``items`` column, which is null if the JSON is not an array of ticket items."""
    document = JsonDocument("_items", "items_json", TICKET_ITEMS_TYPE)
    return (
        with_documents(tickets, document)
        .withColumn("items", expr(document.value))
        .drop(document.name)
    )


def summarize_tickets(tickets: DataFrame) -> DataFrame:
    """Flatten each ticket into one summary row for a kitchen display."""
    total_quantity = aggregate(
        "items.quantity", lit(0).cast("bigint"), lambda acc, quantity: acc + quantity
    )
    return with_ticket_items(tickets).select(
        "order_id",
        col("id").alias("ticket_id"),
        "restaurant_id",
        "user_id",
        "status",
        size("items").alias("line_count"),
        total_quantity.alias("total_quantity"),
        array_join("items.food_name", ", ").alias("food_names"),
        "special_instructions",
        "created_at",
    )


def ready_notices(
    verdicts: DataFrame, users: DataFrame, restaurants: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one notification per accepted ticket transition to READY, skipping customers without an account."""
    emails = users.select(col("id").alias("user_id"), "email")
    restaurant_names = restaurants.select(col("id").alias("restaurant_id"), "name")
    return (
        verdicts.filter(is_accepted() & (col("new_status") == "READY"))
        .join(emails, "user_id")
        .join(restaurant_names, "restaurant_id", "left")
        .select(
            "seq",
            col("id").alias("ticket_id"),
            "order_id",
            "email",
            coalesce("name", lit(UNKNOWN_RESTAURANT_NAME)).alias("restaurant_name"),
            col("ts").alias("ready_at"),
            *extra_columns,
        )
    )
