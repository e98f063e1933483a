"""Factories for test rows and events. Each provides defaults for the fields a test does not set."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from platewise.schemas import SCHEMAS

Row = dict[str, Any]

START = datetime(2025, 2, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<struct<food_id:string,quantity:bigint>>": pa.list_(
        pa.struct({"food_id": pa.string(), "quantity": pa.int64()})
    ),
}


def uid(name: object) -> str:
    """Return a deterministic UUID for a short name."""
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(name)))


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Iterable[Row]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    for name in SCHEMAS:
        append_rows(str(data_dir), name, tables.get(name, []))
    return str(data_dir)


def append_rows(data_dir: str, name: str, rows: Iterable[Row]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.glob('part-*')))}.parquet"
    )


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect the columns as sorted tuples (scalars for a single column), with timestamps in UTC."""
    arrow_table = df.orderBy(by or list(columns)).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in arrow_table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def with_seq_numbers(*requests: Row) -> list[Row]:
    """Assign ``seq`` starting at 1, and timestamps one second apart where ``ts`` is not set."""
    return [
        {"seq": seq, "ts": at(seq), **request}
        for seq, request in enumerate(requests, 1)
    ]


def _stored(name: str, /, **fields: Any) -> Row:
    return {"id": uid(name), "created_at": at(-1000), "updated_at": at(-1000), **fields}


def user(name: str, /, **fields: Any) -> Row:
    defaults = {"email": f"{name}@example.com", "user_role": "user", "is_active": True}
    return _stored(name, last_verified_at=at(-1000), **defaults) | fields


def restaurant(name: str, /, owner: str = "owner", **fields: Any) -> Row:
    return _stored(name, owner_id=uid(owner), name=name, is_active=True) | fields


def category(name: str, /, of: str = "diner", **fields: Any) -> Row:
    return (
        _stored(name, restaurant_id=uid(of), name=name, display_order=0, is_active=True)
        | fields
    )


def food(
    name: str,
    price: str = "1.00",
    /,
    under: str = "mains",
    of: str = "diner",
    **fields: Any,
) -> Row:
    parent_ids = {"restaurant_id": uid(of), "category_id": uid(under)}
    return (
        _stored(name, **parent_ids, name=name, price=Decimal(price), is_available=True)
        | fields
    )


def order(name: str, status: str = "PLACED", /, **fields: Any) -> Row:
    return (
        _stored(
            name, **_default_party_ids(), status=status, total_amount=Decimal("10.00")
        )
        | fields
    )


def order_item(order_name: str, food_name: str, /, **fields: Any) -> Row:
    defaults = {
        "line_no": 1,
        "quantity": 1,
        "unit_price": Decimal("1.00"),
        "subtotal": Decimal("1.00"),
    }
    references = {
        "order_id": uid(order_name),
        "food_id": uid(food_name),
        "food_name": food_name,
    }
    return _stored(f"{order_name} {food_name}", **references, **defaults) | fields


def ticket(name: str, status: str = "NEW", /, **fields: Any) -> Row:
    row = _stored(
        name,
        order_id=uid(f"order of {name}"),
        **_default_party_ids(),
        status=status,
        items_json="[]",
    )
    return row | fields


def bill(order_name: str, status: str = "PENDING", /, **fields: Any) -> Row:
    amounts = {
        "subtotal": 10,
        "tax_amount": 1,
        "discount_amount": 0,
        "total_amount": 11,
    }
    row = _stored(
        f"bill of {order_name}",
        order_id=uid(order_name),
        **_default_party_ids(),
        status=status,
        **amounts,
    )
    return row | {"generated_at": at(-1000)} | fields


def place(order_name: str, *lines: tuple[str, int], **fields: Any) -> Row:
    line_items = [
        {"food_id": uid(name), "quantity": quantity} for name, quantity in lines
    ]
    return (
        command("place", order_name, **_default_party_ids(), line_items=line_items)
        | fields
    )


def command(kind: str, target: str, /, **fields: Any) -> Row:
    return {"kind": kind, "target_id": uid(target), **fields}


def placed(
    order_name: str, *lines: tuple[str, int, str], when: float = 0, **data: Any
) -> Row:
    """An ``order.placed`` event with lines of food name, quantity and unit price."""
    items = [
        {
            "food_id": uid(name),
            "food_name": name,
            "quantity": quantity,
            "unit_price": price,
            "subtotal": str(Decimal(price) * quantity),
        }
        for name, quantity, price in lines
    ]
    total = str(sum(Decimal(item["subtotal"]) for item in items))
    body = {
        **_default_party_ids(),
        "total_amount": total,
        "items": items,
        "placed_at": at(when).isoformat(),
    }
    return _make_event_envelope("order.placed", order_name, when, body | data)


def moved(order_name: str, status: str, when: float, **data: Any) -> Row:
    body = {
        "restaurant_id": uid("diner"),
        "old_status": "?",
        "updated_at": at(when).isoformat(),
    }
    return _make_event_envelope(
        "order.status_updated", order_name, when, body | {"new_status": status} | data
    )


def billed(order_name: str, when: float, **data: Any) -> Row:
    amounts = {
        "subtotal": "10.00",
        "tax_amount": "1.00",
        "discount_amount": "0",
        "total_amount": "11.00",
    }
    body = {"bill_id": uid(f"bill of {order_name}"), **_default_party_ids(), **amounts}
    return _make_event_envelope("bill.generated", order_name, when, body | data)


def paid(order_name: str, when: float, **data: Any) -> Row:
    payment = {
        "total_amount": "11.00",
        "payment_method": "card",
        "paid_at": at(when).isoformat(),
    }
    body = {"bill_id": uid(f"bill of {order_name}"), **_default_party_ids(), **payment}
    return _make_event_envelope("bill.paid", order_name, when, body | data)


def make_event_log(*events: Row | str | None) -> list[Row]:
    """Build a message log from events in arrival order. Raw payloads go to the order topic."""
    topics = {"order": "order.events", "bill": "bill.events", "user": "user.events"}

    def to_message(event: Row | str | None) -> Row:
        if not isinstance(event, dict):
            return {"topic": "order.events", "payload": event}
        topic = topics.get(event["event_type"].split(".")[0], "menu.events")
        return {"topic": topic, "payload": json.dumps(event)}

    return [
        {"seq": seq, "received_at": at(seq), **to_message(event)}
        for seq, event in enumerate(events, 1)
    ]


def _default_party_ids() -> Row:
    return {"user_id": uid("guest"), "restaurant_id": uid("diner")}


def _make_event_envelope(
    event_type: str, order_name: str, when: float, body: Row
) -> Row:
    data = {"order_id": uid(order_name), **body}
    event_id = uid([event_type, when, data])
    return {
        "event_id": event_id,
        "event_type": event_type,
        "timestamp": at(when).isoformat(),
        "data": data,
    }
