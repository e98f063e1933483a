"""Test lookup and listing jobs against hand-computed expected results."""

from __future__ import annotations

import json

import pytest

from platewise.plans.operations.orders import rejected_order_foods
from platewise.plans.serving import listings, lookups
from tests import rows
from tests.rows import at, with_seq_numbers, uid, values


def get(route: str, name: str, **fields) -> rows.Row:
    return {
        "kind": "call",
        "http_method": "GET",
        "url_path": f"/api/{route}/{uid(name)}",
        **fields,
    }


def test_order_details_are_sorted_by_line_and_visible_only_to_owner(spark, export):
    requests = [
        ("a", uid("guest")),
        ("a", uid("other")),
        ("gone", None),
        ("gone", uid("guest")),
        ("empty", uid("guest")),
    ]
    data_dir = export(
        access_log=with_seq_numbers(
            *[get("orders", name, user_id=user_id) for name, user_id in requests]
        )
        * 2,
        food_orders=[rows.order("a"), rows.order("empty")],
        order_items=[
            rows.order_item("a", "tea", line_no=2),
            rows.order_item("a", "pie", line_no=1, created_at=at(0)),
            rows.order_item("a", "soup", line_no=1),
        ],
    )
    assert values(
        lookups.order_details(spark, data_dir),
        "seq",
        "position",
        "outcome",
        "status",
        "food_name",
    ) == [
        (1, 1, "OK", "PLACED", "soup"),
        (1, 2, "OK", "PLACED", "tea"),
        (1, 3, "OK", "PLACED", "pie"),
        (2, 0, "FORBIDDEN", None, None),
        (3, 0, "UNAUTHORIZED", None, None),
        (4, 0, "NOT_FOUND", None, None),
        (5, 0, "OK", "PLACED", None),
    ]


def test_lookups_find_inactive_restaurants_and_categories_and_ignore_subpaths(
    spark, export
):
    menu_request = get(
        "restaurants", "shut", url_path=f"/api/restaurants/{uid('shut')}/menu"
    )
    changes = [
        {"entity": "food", "op": "update", "category_id": uid(name)}
        for name in ("old", "gone")
    ]
    data_dir = export(
        access_log=with_seq_numbers(
            get("restaurants", "shut"), get("restaurants", "gone"), menu_request
        ),
        restaurants=[rows.restaurant("shut", is_active=False)],
        catalog_changes=with_seq_numbers(*changes),
        food_categories=[rows.category("old", is_active=False)],
    )
    for job, name in (
        (lookups.lookup_restaurants, "shut"),
        (lookups.lookup_categories, "old"),
    ):
        results = values(job(spark, data_dir), "seq", "found", "name", "is_active")
        assert results == [(1, True, name, False), (2, False, None, None)]


def test_food_lookup_trims_and_deduplicates_ids_and_rejects_malformed_lists(
    spark, export
):
    soup_id = uid("soup")
    queries = [
        f"ids={soup_id}, {soup_id} ,{uid('gone')}",
        f"ids={soup_id},",
        soup_id,
        None,
    ]
    log = with_seq_numbers(
        *[
            {"kind": "internal", "url_path": "/internal/foods", "query_string": q}
            for q in queries
        ]
    )
    result_df = lookups.lookup_foods(
        spark, export(access_log=log, foods=[rows.food("soup", is_available=False)])
    )
    assert values(result_df, "seq", "outcome", "food_id", "is_available") == [
        (1, "FOUND", soup_id, False),
        (1, "NOT_FOUND", uid("gone"), None),
        *[(seq, "BAD_REQUEST", "", None) for seq in (2, 3, 4)],
    ]


def test_user_lookup_matches_exactly_and_returns_oldest_duplicate(spark, export):
    email_requests = [
        {"kind": "verify", "email": email}
        for email in ("a@example.com", "A@example.com", None)
    ]
    data_dir = export(
        access_log=with_seq_numbers(
            {"kind": "internal", "url_path": f"/internal/users/{uid('a')}"},
            *email_requests,
        ),
        user_accounts=[
            rows.user("a"),
            rows.user("twin", email="a@example.com", created_at=at(-2000)),
        ],
    )
    assert values(
        lookups.lookup_users(spark, data_dir), "seq", "lookup_by", "found", "user_id"
    ) == [
        (1, "id", True, uid("a")),
        (2, "email", True, uid("twin")),
        (3, "email", False, None),
    ]


def test_bill_lookup_by_order_id_and_bill_id(spark, export):
    payment = rows.paid("a", 1, order_id=uid("elsewhere"), total_amount="1")
    data_dir = export(
        bills=[
            rows.bill("a", "CANCELLED"),
            rows.bill("twin", order_id=uid("a"), created_at=at(0)),
        ],
        access_log=with_seq_numbers(
            get("billing/orders", "a"), get("billing/orders", "gone")
        ),
        event_log=rows.make_event_log(
            payment,
            payment,
            rows.billed("gone", 0),
            rows.paid("a", 2, payment_method="gold"),
        ),
    )
    assert values(lookups.lookup_bills(spark, data_dir), "seq", "found", "status") == [
        (1, True, "CANCELLED"),
        (2, False, None),
    ]
    assert values(
        lookups.lookup_bills_by_id(spark, data_dir),
        "seq",
        "found",
        "order_id",
        "total_amount",
    ) == [
        (1, True, uid("a"), 11),
        (2, True, uid("a"), 11),
        (3, False, None, None),
    ]


def test_ticket_lookup_by_ticket_id_and_order_id(spark, export):
    items = json.dumps(
        [{"food_id": "f", "food_name": name, "quantity": 2} for name in ("tea", "pie")]
    )
    tickets = [
        rows.ticket("full", items_json=items, order_id=uid("twice")),
        rows.ticket("bare", order_id=uid("twice"), created_at=at(-2000)),
        rows.ticket("broken", items_json=items.replace("2", '"2"')),
    ]
    requests = [
        get("kitchen/tickets", name) for name in ("full", "bare", "broken", "gone")
    ]
    requests += [get("orders", "twice"), get("orders", "gone")]
    data_dir = export(kitchen_tickets=tickets, access_log=with_seq_numbers(*requests))
    assert values(
        lookups.lookup_tickets(spark, data_dir),
        "seq",
        "position",
        "outcome",
        "food_name",
    ) == [
        (1, 1, "OK", "tea"),
        (1, 2, "OK", "pie"),
        (2, 0, "OK", None),
        (3, 0, "BAD_ITEMS", None),
        (4, 0, "NOT_FOUND", None),
    ]
    order_tickets_df = lookups.lookup_order_tickets(spark, data_dir)
    assert values(order_tickets_df, "seq", "ticket_count", "ticket_id") == [
        (5, 2, uid("bare")),
        (6, 0, None),
    ]


def test_rejected_order_lists_foods_for_first_validation_error(spark, export):
    foods = [
        rows.food(key, name=name, is_available=False)
        for key, name in zip("abc", ["tea", "Tea", "tea"])
    ]
    requests = with_seq_numbers(
        *[
            rows.place(basket, *[(name, 1) for name in basket])
            for basket in ("yaxy", "abbaa", "abc")
        ]
    )
    rejected_df = rejected_order_foods(
        spark, export(foods=foods, order_commands=requests)
    )
    assert values(rejected_df, "reason", "food_count", "detail", by="seq") == [
        ("FOOD_NOT_FOUND", 3, ", ".join(map(uid, "yxy"))),
        ("DUPLICATE_FOOD", 2, ", ".join(sorted(map(uid, "ab")))),
        ("FOOD_UNAVAILABLE", 3, "Tea, tea, tea"),
    ]


@pytest.mark.parametrize(
    ("job", "table", "build", "key", "id_name"),
    [
        (listings.user_orders, "food_orders", rows.order, "user_id", "order_id"),
        (listings.user_bills, "bills", rows.bill, "user_id", "bill_id"),
        (listings.restaurant_bills, "bills", rows.bill, "restaurant_id", "bill_id"),
        (
            listings.owner_restaurants,
            "restaurants",
            rows.restaurant,
            "owner_id",
            "restaurant_id",
        ),
    ],
)
def test_listings_sort_newest_first_and_break_ties_by_id(
    spark, export, job, table, build, key, id_name
):
    entries = [("a", "x", 1), ("c", "x", 2), ("b", "x", 2), ("d", "y", 0)]
    input_rows = [
        build(name, id=name, created_at=at(offset), **{key: key_value})
        for name, key_value, offset in entries
    ]
    results = values(
        job(spark, export(**{table: input_rows})), key, "position", id_name
    )
    assert results == [("x", 1, "b"), ("x", 2, "c"), ("x", 3, "a"), ("y", 1, "d")]


def test_ticket_queue_is_ranked_globally_and_per_case_sensitive_status(spark, export):
    entries = [("a", "NEW", 1), ("c", "NEW", 2), ("b", "READY", 2), ("d", "new", 0)]
    tickets = [
        rows.ticket(name, status, id=name, created_at=at(offset))
        for name, status, offset in entries
    ]
    queue_df = listings.ticket_queue(spark, export(kitchen_tickets=tickets))
    assert values(queue_df, *queue_df.columns[:3]) == [
        ("a", 3, 2),
        ("b", 1, 1),
        ("c", 2, 1),
        ("d", 4, 1),
    ]


def test_foods_sort_by_code_point_and_categories_and_lines_by_their_sort_keys(
    spark, export
):
    names = [" z", "Z", "a", "É", "～", "🍕"]
    data_dir = export(
        foods=[*map(rows.food, reversed(names)), rows.food("gone", is_available=False)],
        food_categories=[
            rows.category("third", display_order=1, created_at=at(-2000)),
            rows.category("second", created_at=at(0)),
            rows.category("first"),
            rows.category("hidden", is_active=False),
        ],
        order_items=[
            rows.order_item("a", "late", created_at=at(0)),
            rows.order_item("a", "early", line_no=9),
        ],
    )
    for job in (listings.restaurant_foods, listings.category_foods):
        assert values(job(spark, data_dir), "position", "name") == list(
            enumerate(names, 1)
        )
    assert values(
        listings.active_categories(spark, data_dir), "name", by="position"
    ) == ["first", "second", "third"]
    assert values(listings.order_lines(spark, data_dir), "position", "food_name") == [
        (1, "early"),
        (2, "late"),
    ]
