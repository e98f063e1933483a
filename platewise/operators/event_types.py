"""Topics, message keys and JSON schemas of the events that the services exchange."""

from __future__ import annotations

from dataclasses import dataclass

from platewise.domain import (
    BILL_TOPIC,
    MENU_TOPIC,
    ORDER_TOPIC,
    PAYMENT_METHODS,
    USER_TOPIC,
)
from platewise.functions.json_shapes import (
    AMOUNT,
    TIMESTAMP,
    INT32,
    OPTIONAL_TEXT,
    TEXT,
    UUID,
    ArraySchema,
    ObjectSchema,
    JsonSchema,
    enum_schema,
)


@dataclass(frozen=True, eq=False)
class EventType:
    """An event type definition. ``key`` is the name of the field used as the message key."""

    name: str
    topic: str
    key: str
    body: ObjectSchema

    @property
    def is_enveloped(self) -> bool:
        """Whether the event has an ``event_id`` and nests its body under ``data``. Only menu events are flat."""
        return self.topic != MENU_TOPIC

    @property
    def label(self) -> str:
        """The event name with dots replaced by underscores, for use in column and directory names."""
        return self.name.replace(".", "_")

    @property
    def identity(self) -> str:
        """The deduplication key column. Orders and bills are created only once, so creation events use ``key``."""
        return (
            self.key if self.name in ("order.placed", "bill.generated") else "event_id"
        )

    @property
    def column_types(self) -> dict[str, str]:
        """The column names and SQL types of a typed event."""
        header = {"event_id": "string"} if self.is_enveloped else {}
        body = {name: schema.column_type for name, schema in self.body.fields.items()}
        return {**header, "event_time": "timestamp", **body}


def _event(name: str, topic: str, key: str, /, **fields: JsonSchema) -> EventType:
    return EventType(name, topic, key, ObjectSchema(fields))


def _menu_event(name: str, /, **fields: JsonSchema) -> EventType:
    return _event(name, MENU_TOPIC, "restaurant_id", restaurant_id=UUID, **fields)


_ORDER_ITEM = ObjectSchema(
    {
        "food_id": UUID,
        "food_name": TEXT,
        "food_description": OPTIONAL_TEXT,
        "quantity": INT32,
        "unit_price": AMOUNT,
        "subtotal": AMOUNT,
    }
)

ORDER_PLACED = _event(
    "order.placed",
    ORDER_TOPIC,
    "order_id",
    order_id=UUID,
    user_id=UUID,
    restaurant_id=UUID,
    total_amount=AMOUNT,
    items=ArraySchema(_ORDER_ITEM),
    delivery_address=OPTIONAL_TEXT,
    special_instructions=OPTIONAL_TEXT,
    placed_at=TIMESTAMP,
)
ORDER_STATUS_UPDATED = _event(
    "order.status_updated",
    ORDER_TOPIC,
    "order_id",
    order_id=UUID,
    restaurant_id=UUID,
    old_status=TEXT,
    new_status=TEXT,
    updated_at=TIMESTAMP,
)
BILL_GENERATED = _event(
    "bill.generated",
    BILL_TOPIC,
    "bill_id",
    bill_id=UUID,
    order_id=UUID,
    restaurant_id=UUID,
    user_id=UUID,
    subtotal=AMOUNT,
    tax_amount=AMOUNT,
    discount_amount=AMOUNT,
    total_amount=AMOUNT,
)
BILL_PAID = _event(
    "bill.paid",
    BILL_TOPIC,
    "bill_id",
    bill_id=UUID,
    order_id=UUID,
    restaurant_id=UUID,
    user_id=UUID,
    total_amount=AMOUNT,
    payment_method=enum_schema(*PAYMENT_METHODS),
    paid_at=TIMESTAMP,
)
LOGIN_SUCCESS = _event(
    "user.login_success", USER_TOPIC, "email", user_id=UUID, email=TEXT, role=TEXT
)
USER_DEACTIVATED = _event(
    "user.deactivated",
    USER_TOPIC,
    "email",
    user_id=UUID,
    email=TEXT,
    deactivated_at=TIMESTAMP,
)

RESTAURANT_CREATED = _menu_event("restaurant.created", owner_id=UUID, name=TEXT)
RESTAURANT_UPDATED = _menu_event("restaurant.updated", name=TEXT)
CATEGORY_CREATED = _menu_event("menu.category_created", category_id=UUID, name=TEXT)
CATEGORY_UPDATED = _menu_event("menu.category_updated", category_id=UUID, name=TEXT)
CATEGORY_DELETED = _menu_event("menu.category_deleted", category_id=UUID)
FOOD_CREATED = _menu_event(
    "menu.food_created", food_id=UUID, category_id=UUID, name=TEXT, price=AMOUNT
)
FOOD_UPDATED = _menu_event(
    "menu.food_updated", food_id=UUID, category_id=UUID, name=TEXT, price=AMOUNT
)
FOOD_DELETED = _menu_event("menu.food_deleted", food_id=UUID)

ORDER_EVENTS = (ORDER_PLACED, ORDER_STATUS_UPDATED)
BILL_EVENTS = (BILL_GENERATED, BILL_PAID)
MENU_EVENTS = (
    RESTAURANT_CREATED,
    RESTAURANT_UPDATED,
    CATEGORY_CREATED,
    CATEGORY_UPDATED,
    CATEGORY_DELETED,
    FOOD_CREATED,
    FOOD_UPDATED,
    FOOD_DELETED,
)
# Events published by the services. Deactivation events come only from this library's deactivation job.
SERVICE_EVENTS = (*ORDER_EVENTS, *BILL_EVENTS, LOGIN_SUCCESS, *MENU_EVENTS)
