"""Explicit schemas for the service tables and logs. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Schema:
    """A table's DDL string and its nullable columns. Columns in the DDL must be separated by a comma and a space."""

    ddl: str
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ") for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"cast({name} AS {column_type}) AS {name}"
            for name, column_type in self.types.items()
        ]


SERVICE_TABLES = {
    "user_accounts": Schema(
        "id string, email string, user_role string, is_active boolean, last_verified_at timestamp, "
        "created_at timestamp, updated_at timestamp"
    ),
    "restaurants": Schema(
        "id string, owner_id string, name string, description string, address string, phone string, "
        "is_active boolean, created_at timestamp, updated_at timestamp",
        optional=("description", "address", "phone"),
    ),
    "food_categories": Schema(
        "id string, restaurant_id string, name string, description string, display_order bigint, "
        "is_active boolean, created_at timestamp, updated_at timestamp",
        optional=("description",),
    ),
    "foods": Schema(
        "id string, restaurant_id string, category_id string, name string, description string, "
        "price decimal(10,2), is_available boolean, created_at timestamp, updated_at timestamp",
        optional=("description",),
    ),
    "food_orders": Schema(
        "id string, user_id string, restaurant_id string, status string, total_amount decimal(10,2), "
        "delivery_address string, special_instructions string, created_at timestamp, updated_at timestamp",
        optional=("delivery_address", "special_instructions"),
    ),
    "order_items": Schema(
        "id string, order_id string, line_no int, food_id string, food_name string, "
        "food_description string, quantity bigint, unit_price decimal(10,2), subtotal decimal(10,2), "
        "created_at timestamp",
        optional=("food_description",),
    ),
    "kitchen_tickets": Schema(
        "id string, order_id string, restaurant_id string, user_id string, status string, "
        "items_json string, special_instructions string, created_at timestamp, updated_at timestamp",
        optional=("special_instructions",),
    ),
    "bills": Schema(
        "id string, order_id string, user_id string, restaurant_id string, subtotal decimal(10,2), "
        "tax_amount decimal(10,2), discount_amount decimal(10,2), total_amount decimal(10,2), "
        "status string, payment_method string, generated_at timestamp, paid_at timestamp, "
        "created_at timestamp, updated_at timestamp",
        optional=("payment_method", "paid_at"),
    ),
}

# In every log, seq is the arrival order. Requests are applied in (ts, seq) order, and request
# rows with the same seq are duplicates.
LOGS = {
    "event_log": Schema(
        "seq bigint, received_at timestamp, topic string, msg_key string, payload string",
        optional=("msg_key", "payload"),
    ),
    "order_commands": Schema(
        "seq bigint, ts timestamp, kind string, target_id string, user_id string, restaurant_id string, "
        "line_items array<struct<food_id:string,quantity:bigint>>, delivery_address string, "
        "special_instructions string, new_status string, payment_method string",
        optional=(
            "user_id",
            "restaurant_id",
            "line_items",
            "delivery_address",
            "special_instructions",
            "new_status",
            "payment_method",
        ),
    ),
    "followup_commands": Schema(
        "seq bigint, ts timestamp, kind string, order_id string, new_status string, payment_method string",
        optional=("new_status", "payment_method"),
    ),
    "catalog_changes": Schema(
        "seq bigint, ts timestamp, entity string, op string, target_id string, owner_id string, "
        "restaurant_id string, category_id string, name string, description string, address string, "
        "phone string, display_order bigint, price decimal(10,2)",
        optional=(
            "owner_id",
            "restaurant_id",
            "category_id",
            "name",
            "description",
            "address",
            "phone",
            "display_order",
            "price",
        ),
    ),
    "access_log": Schema(
        "seq bigint, ts timestamp, kind string, email string, code string, user_role string, "
        "session_id string, http_method string, url_path string, query_string string, "
        "auth_header string, user_id string",
        optional=(
            "email",
            "code",
            "user_role",
            "session_id",
            "http_method",
            "url_path",
            "query_string",
            "auth_header",
            "user_id",
        ),
    ),
}

SCHEMAS = SERVICE_TABLES | LOGS

# Schema of published messages: the event log columns plus a message id for deduplication.
MESSAGE_SCHEMA = Schema(f"message_id string, {LOGS['event_log'].ddl}")

ORDER_FACT_SCHEMA = Schema(
    "order_id string, event_id string, status string, user_id string, restaurant_id string, "
    "total_amount decimal(10,2), delivery_address string, special_instructions string, "
    "created_at timestamp, updated_at timestamp, is_update boolean"
)
ITEM_FACT_SCHEMA = Schema(
    "order_id string, line_no int, id string, food_id string, food_name string, food_description string, "
    "quantity int, unit_price decimal(10,2), subtotal decimal(10,2), created_at timestamp"
)
BILL_FACT_SCHEMA = Schema(
    "bill_id string, event_id string, order_id string, user_id string, restaurant_id string, "
    "subtotal decimal(10,2), tax_amount decimal(10,2), discount_amount decimal(10,2), "
    "total_amount decimal(10,2), status string, payment_method string, generated_at timestamp, "
    "paid_at timestamp, updated_at timestamp, is_update boolean",
    optional=("paid_at",),
)
