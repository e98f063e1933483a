"""Generate a small synthetic dataset covering the platform's edge cases and data quality issues.

IDs are drawn from small pools with one hot key, and timestamps from a coarse grid aligned with every
expiry, so duplicates, ties, orphaned foreign keys and boundary cases are all frequent. Codes and
tokens are fake, and malformed payloads are intentional.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from typing import Any

from platewise import domain
from tests import rows
from tests.rows import Row, at, uid

SECONDS_PER_DAY = 86_400
TEXTS = [
    "",
    " pad ",
    "Zeta",
    "alpha",
    "Éclair",
    "～ wide",
    "🍕",
    'say "hi"\\',
    "two\nlines",
    "null",
    "x" * 256,
]
AMOUNTS = [
    "0.00",
    "0.05",
    "4.50",
    "10.25",
    "12.99",
    "12.99",
    "90909090.90",
    "90909090.91",
    "-1.00",
]
STATUS_VALUES = [*domain.ORDER_STATUSES, *domain.TICKET_STATUSES, "ready", "PENDING"]
EDGE_CASE_EMAILS = [
    None,
    "a@b..c",
    "a@-b.c",
    "user0@example.com\n",
    f"{'a' * 65}@b",
    "a+b@c",
    "User0@example.com",
]


def generate_messy_tables(seed: int) -> dict[str, list[Row]]:
    rng = _RandomDataGenerator(seed)
    tables = _generate_catalog_tables(rng) | _generate_operational_tables(rng)
    logs = {
        "order_commands": [_generate_order_command(rng) for _ in range(900)],
        "catalog_changes": [_generate_catalog_change(rng) for _ in range(500)],
        "access_log": [
            request for _ in range(900) for request in _generate_access_requests(rng)
        ],
    }
    tables |= {
        name: _generate_request_log(rng, requests) for name, requests in logs.items()
    } | _generate_event_log(rng)
    followups = [
        _generate_order_command(rng) | {"order_id": rng.id("order", 400)}
        for _ in range(900)
    ]
    timed_followups = [
        row | {"ts": at(rng.randrange(8) * SECONDS_PER_DAY)}
        for row in followups
        if row["kind"] != "place"
    ]
    return tables | {"followup_commands": _generate_request_log(rng, timed_followups)}


class _RandomDataGenerator(random.Random):
    def name(self, prefix: str, pool_size: int) -> str:
        return f"{prefix}{0 if self.random() < 0.3 else self.randrange(pool_size)}"

    def id(self, prefix: str, pool_size: int) -> str:
        return uid(self.name(prefix, pool_size))

    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def text(self) -> str | None:
        return self.choice([*TEXTS, None])

    def amount(self) -> Decimal:
        return Decimal(self.choice(AMOUNTS))

    def past(self) -> float:
        """Return a random negative offset in seconds from the start of the request logs, on a 15-minute grid."""
        return (
            -self.choice([17, 24, 31, 32, 47, 48, 49, 62, 107]) * SECONDS_PER_DAY
            + self.randrange(-8, 9) * 900
        )

    def parties(self) -> Row:
        return {"user_id": self.id("user", 14), "restaurant_id": self.id("place", 8)}

    def times(self) -> Row:
        created_offset = self.past()
        return {
            "created_at": at(created_offset),
            "updated_at": at(created_offset + self.randrange(-1, 6) * 900),
        }


def _generate_request_log(rng: _RandomDataGenerator, requests: list[Row]) -> list[Row]:
    log = [
        {"seq": 3 * index, "ts": at(rng.randrange(300) * 100), **row}
        for index, row in enumerate(requests)
    ]
    return sorted(
        log + rng.choices(log, k=40) + [log[7]] * 30, key=lambda row: row["seq"]
    )


def _generate_catalog_tables(rng: _RandomDataGenerator) -> dict[str, list[Row]]:
    def common_fields() -> Row:
        return {"name": rng.choice(TEXTS), "description": rng.text(), **rng.times()}

    def random_active_flag() -> bool:
        return rng.random() < 0.85

    return {
        "user_accounts": [
            rows.user(
                f"user{n}",
                user_role=rng.choice([*domain.USER_ROLES, "admin"]),
                is_active=n % 4 != 3,
                last_verified_at=at(
                    -17 * SECONDS_PER_DAY - 7200 + rng.choice([-1e-6, 0, 1])
                ),
            )
            for n in range(10)
        ],
        "restaurants": [
            rows.restaurant(
                f"place{n}",
                f"user{n % 3}",
                phone=rng.text(),
                is_active=random_active_flag(),
                **common_fields(),
            )
            for n in range(6)
        ],
        "food_categories": [
            rows.category(
                f"section{n}",
                f"place{n % 4}",
                display_order=n % 2,
                is_active=random_active_flag(),
                **common_fields(),
            )
            for n in range(90)
        ],
        "foods": [
            rows.food(
                f"food{n}",
                rng.choice(AMOUNTS) if n else "4.50",
                under=rng.name("section", 100),
                of=f"place{n % 4}",
                is_available=n == 0 or random_active_flag(),
                **common_fields(),
            )
            for n in range(150)
        ],
    }


def _generate_operational_tables(rng: _RandomDataGenerator) -> dict[str, list[Row]]:
    def generate_items_json() -> str:
        item = {"food_id": "f", "food_name": rng.choice(TEXTS), "quantity": 2**40}
        malformed_items = [
            {**item, "quantity": 1.0},
            {**item, "food_name": 7},
            {**item, "food_id": None},
            None,
            [item],
        ]
        items = [rng.mostly(item, *malformed_items) for _ in range(rng.randrange(4))]
        return rng.mostly(
            json.dumps(items), json.dumps(item), "", "null", "[] []", "[{"
        )

    def generate_bill(n: int) -> Row:
        return rows.bill(
            f"order{n}",
            rng.mostly(rng.choice(domain.BILL_STATUSES), "paid"),
            payment_method=rng.choice([*domain.PAYMENT_METHODS, None, "", "gold"]),
            paid_at=rng.choice([None, at(rng.past())]),
            generated_at=at(rng.past()),
            subtotal=rng.amount(),
            total_amount=rng.mostly(11, rng.amount()),
            **rng.parties(),
            **rng.times(),
        )

    return {
        "food_orders": [
            rows.order(
                f"order{n}",
                rng.choice(["PLACED", rng.choice(STATUS_VALUES)]) if n else "PLACED",
                total_amount=rng.amount(),
                delivery_address=rng.text(),
                special_instructions=rng.text(),
                **rng.parties(),
                **rng.times(),
            )
            for n in range(0, 240, 2)
        ],
        "order_items": [
            rows.order_item(
                rng.name("order", 70),
                rng.name("food", 8 if n % 4 else 160),
                id=uid(f"item{n}"),
                line_no=rng.randrange(1, 4),
                food_name=rng.choice(TEXTS),
                food_description=rng.text(),
                quantity=rng.mostly(2, 0, 2**40),
                subtotal=rng.amount(),
                created_at=at(rng.past()),
            )
            for n in range(400)
        ],
        "kitchen_tickets": [
            rows.ticket(
                f"ticket{n}",
                (
                    rng.choice(
                        ["NEW", "DELIVERED_TO_SERVICE", rng.choice(STATUS_VALUES)]
                    )
                    if n
                    else "NEW"
                ),
                order_id=rng.id("order", 160),
                items_json=generate_items_json(),
                **rng.parties(),
                **rng.times(),
            )
            for n in range(200)
        ],
        "bills": [generate_bill(n) for n in range(0, 240, 3)],
    }


def _generate_order_command(rng: _RandomDataGenerator) -> Row:
    kind = rng.choice(
        [
            "place",
            "place",
            "order_status",
            "ticket_status",
            "pay",
            rng.mostly("cancel_bill", "eat"),
        ]
    )
    if kind == "place":
        lines = [
            {
                "food_id": rng.id("food", 170),
                "quantity": rng.mostly(1, 0, -1, 2**31, 2**63 - 1, None),
            }
            for _ in range(rng.mostly(rng.randint(1, 3), 0))
        ]
        line_items = rng.mostly(lines, None, [*lines, None], [*lines, {"quantity": 1}])
        party_ids = rng.parties() | rng.mostly(
            {}, {"user_id": None}, {"restaurant_id": "n/a"}
        )
        return rows.command(
            kind, rng.name("order", 400), line_items=line_items, **party_ids
        )
    statuses = ["ACCEPTED", "IN_PROGRESS", "READY", rng.choice(STATUS_VALUES)]
    return rows.command(
        kind,
        rng.name(
            rng.mostly("ticket", "order") if kind == "ticket_status" else "order", 25
        ),
        new_status=rng.mostly(
            rng.choice(statuses), None, "CANCELLED", "DELIVERED_TO_SERVICE"
        ),
        payment_method=rng.mostly(rng.choice(domain.PAYMENT_METHODS), None, "Cash"),
    )


def _generate_catalog_change(rng: _RandomDataGenerator) -> Row:
    restaurant_index = rng.choice([0, 0, 1, 2, 3, 6, 7])

    def random_child_id(prefix: str, first_new_index: int) -> str:
        return uid(
            f"{prefix}{restaurant_index + rng.choice([0, 4, first_new_index, first_new_index + 4]) + rng.mostly(0, 1)}"
        )

    entity = rng.mostly(rng.choice(["restaurant", "category", "food", "food"]), "drink")
    target_ids = {
        "restaurant": uid(f"place{restaurant_index}"),
        "category": random_child_id("section", 92),
    }
    return {
        "entity": entity,
        "op": rng.mostly(
            rng.choice(["create", "update", "update"]), "delete", "delete", "purge"
        ),
        "target_id": target_ids.get(entity) or random_child_id("food", 152),
        "owner_id": rng.mostly(uid(f"user{restaurant_index % 3}"), None, uid("user1")),
        "restaurant_id": rng.mostly(
            uid(f"place{restaurant_index}"), None, uid("place3")
        ),
        "category_id": rng.mostly(random_child_id("section", 92), None),
        "name": rng.mostly(rng.choice(TEXTS[1:-1]), None, "", "🍕" * 255, "x" * 256),
        "description": rng.text(),
        "address": rng.text(),
        "phone": rng.mostly(None, "1" * 20, "1" * 21),
        "display_order": rng.choice([None, -1, 5]),
        "price": rng.mostly(rng.amount(), None),
    }


def _generate_access_requests(rng: _RandomDataGenerator) -> list[Row]:
    kind = rng.choice(
        [
            "login",
            "login",
            "call",
            "call",
            "call",
            "internal",
            rng.choice(["logout", "ping"]),
        ]
    )
    token = rng.name("token", 30)
    if kind == "login":
        start = rng.randrange(300) * 100
        email = rng.mostly(f"{rng.name('user', 14)}@example.com", *EDGE_CASE_EMAILS)
        return [
            {
                "kind": step,
                "ts": at(
                    start + rng.choice([0, 100, 299.999999, 300]) * (step == "verify")
                ),
                "email": email,
                "code": rng.mostly("123456", "654321", "12345", "🍕" * 6, None),
                "user_role": rng.mostly(rng.choice(domain.USER_ROLES), "USER", None),
                "session_id": rng.mostly(token, None),
            }
            for step in ["issue", *["verify"] * rng.mostly(1, 2, 6)]
        ]
    routes = {
        "call": [
            f"/api/orders/{rng.id('order', 80)}",
            f"/api/restaurants/{rng.id('place', 8)}",
            f"/api/billing/orders/{rng.id('order', 80)}",
            f"/api/kitchen/tickets/{rng.id('ticket', 220)}",
            rng.choice(
                [
                    "/api/authors",
                    "/api/foods/health",
                    "/api/categories",
                    "/api/analytics",
                    "/API/orders",
                ]
            ),
        ]
    }
    path = rng.choice(
        routes.get(kind, ["/internal/foods", f"/internal/users/{rng.id('user', 14)}"])
    )
    ids = ",".join(
        rng.mostly(rng.id("food", 170), f" {uid('food1')} ", "", "\t") for _ in range(3)
    )
    request = {
        "kind": kind,
        "session_id": rng.mostly(token, None),
        "http_method": rng.mostly("GET", "get", None),
        "url_path": rng.mostly(path, None, f"{path}\n", f"{path}/menu"),
        "query_string": rng.mostly(f"ids={ids}", None, ids, "ids="),
        "auth_header": rng.mostly(
            f"Bearer {token}", None, token, f"Bearer Bearer {token}", f"Bearer  {token}"
        ),
        "user_id": rng.mostly(rng.id("user", 3), None),
    }
    return [request]


def _event(rng: _RandomDataGenerator) -> Row:
    order_name = rng.name("order", 150)
    when = (
        _RandomDataGenerator(order_name).past()
        + rng.randrange(-1, 9) * 900
        + rng.mostly(0, 1e-6, -0.5)
    )
    kind = rng.choice(
        [
            "placed",
            "placed",
            "moved",
            "moved",
            "moved",
            "billed",
            "paid",
            "menu",
            "menu",
            "user",
        ]
    )
    if kind == "placed":
        lines = [
            (rng.name("food", 15), rng.randint(0, 3), rng.choice(AMOUNTS[:6]))
            for _ in range(3)
        ]
        total = rng.mostly(rng.choice(AMOUNTS), 7, 12345678.9)
        text_fields = {
            "delivery_address": rng.text(),
            "special_instructions": rng.text(),
        }
        return rows.placed(
            order_name,
            *lines[: rng.randrange(4)],
            when=when,
            total_amount=total,
            **text_fields,
            **rng.parties(),
        )
    if kind == "moved":
        return rows.moved(order_name, rng.choice(STATUS_VALUES), when)
    if kind == "billed":
        return rows.billed(order_name, when, **rng.parties())
    if kind == "paid":
        return rows.paid(
            order_name,
            when,
            payment_method=rng.choice([*domain.PAYMENT_METHODS, "gold"]),
        )
    if kind == "user":
        event_type = rng.mostly("user.login_success", "user.deactivated", "order.rated")
        return rows.paid(order_name, when, email="a@b", role="user") | {
            "event_type": event_type
        }
    catalog_event_types = [
        "menu.food_created",
        "menu.food_deleted",
        "menu.category_updated",
        "restaurant.created",
    ]
    return {
        "event_type": rng.choice(
            ["menu.food_updated", rng.choice(catalog_event_types)]
        ),
        "timestamp": at(when).isoformat(),
        **dict.fromkeys(["restaurant_id", "owner_id", "category_id"], uid("someone")),
        "food_id": rng.id("food", 12),
        "name": "dish",
        "price": rng.choice(["4.50", "4.5", 4.5, "12.99"]),
    }


def _mutate_event(rng: _RandomDataGenerator, event: Row) -> Row:
    """Return a copy of the event with one field set to a random, possibly invalid value."""
    event = json.loads(json.dumps(event))
    target = rng.choice(
        [event, event.get("data", event), *event.get("data", {}).get("items", [])]
    )
    field = rng.choice([name for name in target if name != "event_type"])
    target[field] = rng.choice(
        [
            None,
            7,
            2**31,
            1.234,
            "1,5",
            "2024-02-30T00:00:00Z",
            [],
            {},
            True,
            uid("order2"),
        ]
    )
    return event


def _generate_event_log(rng: _RandomDataGenerator) -> dict[str, list[Row]]:
    events = [_event(rng) for _ in range(1400)]
    events += rng.choices(events, k=150) + [
        _mutate_event(rng, event) for event in rng.choices(events, k=400)
    ]
    rng.shuffle(events)
    log = rows.make_event_log(*events)
    for message in log:
        payload = message["payload"]
        message["received_at"] = at(-33 * SECONDS_PER_DAY + message["seq"] * 150)
        if message["seq"] % 200 == 0:
            message["topic"] = rng.choice(["", "007", "odd/topic=1", "bill.events"])
        message["msg_key"] = rng.choice([None, "key"])
        message["payload"] = rng.mostly(
            payload,
            None,
            "",
            payload[:-1],
            f"{payload} x",
            f"[{payload}]",
            f" {payload}\n",
            "{}",
        )
    return {"event_log": log}
