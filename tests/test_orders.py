"""Test order placement and synchronization of the orders table with the event log."""

from __future__ import annotations

from decimal import Decimal

from platewise.domain import ORDER_TOPIC
from platewise.operators import events, orders
from platewise.plans.operations import orders as jobs
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse
from tests import rows
from tests.rows import at, food, with_seq_numbers, place, uid, values

FOODS = [
    food("pizza", "12.99", description="thin"),
    food("soda", "4.50"),
    food("soup", "6.00", is_available=False),
    food("curry", "10.25", of="elsewhere"),
    food("caviar", "99999999.99"),
]


def test_first_matching_validation_rule_determines_verdict(spark, export):
    cases = [
        (place("a", ("pizza", 2), ("soda", 1)), "OK", Decimal("30.48")),
        (place("b", ("curry", 101)), "OK", Decimal("1035.25")),
        (place("c", ("pizza", 1), user_id=None), "BAD_REQUEST", None),
        (place("c"), "EMPTY_ITEMS", None),
        (place("c", ("unknown", 1), ("soup", 1)), "FOOD_NOT_FOUND", None),
        (place("c", ("soup", 1), ("soup", 2)), "DUPLICATE_FOOD", None),
        (place("c", ("pizza", 0), ("soup", 1)), "FOOD_UNAVAILABLE", None),
        (place("c", ("pizza", 0), ("caviar", 2)), "BAD_QUANTITY", None),
        (place("c", ("soda", 2**63 - 1)), "AMOUNT_OVERFLOW", None),
        (place("c", ("caviar", 1), ("soda", 1)), "AMOUNT_OVERFLOW", None),
        (place("stored", ("soda", 1)), "DUPLICATE_ORDER", None),
        (place("c", ("soda", 1), ts=at(99)), "DUPLICATE_ORDER", None),
        (place("c", ("soda", 3)), "OK", Decimal("13.50")),
    ]
    requests = with_seq_numbers(*[request for request, _, _ in cases])
    data_dir = export(
        order_commands=requests * 2, foods=FOODS, food_orders=[rows.order("stored")]
    )
    verdicts = values(
        jobs.place_orders(spark, data_dir), "verdict", "total_amount", by="seq"
    )
    assert verdicts == [case[1:] for case in cases]


def test_max_quantity_is_enforced_when_set(spark, export):
    data_dir = export(
        order_commands=with_seq_numbers(
            place("a", ("soda", 100)), place("b", ("soda", 101))
        )
    )
    verdicts_df = jobs.validate_order_requests(spark, data_dir, max_quantity=100)
    assert values(verdicts_df, "verdict", by="seq") == ["OK", "BAD_QUANTITY"]


def test_rerun_stores_and_publishes_only_new_orders(spark, export, out_dir):
    first_request, rejected_request, new_request = with_seq_numbers(
        place("a", ("soda", 1), ("pizza", 2)), place("b"), place("c", ("soda", 1))
    )
    data_dir = export(order_commands=[first_request, rejected_request], foods=FOODS)
    jobs.place_orders(spark, data_dir, out_dir)
    rows.append_rows(data_dir, "order_commands", [new_request])
    jobs.place_orders(spark, data_dir, out_dir)

    warehouse = Warehouse(spark, out_dir)
    orders_df = warehouse.bucketed("food_orders", "id").read()
    messages_df = warehouse.topic(ORDER_TOPIC).read()
    assert values(orders_df, "id", "status", by="created_at") == [
        (uid("a"), "PLACED"),
        (uid("c"), "PLACED"),
    ]
    items_df = orders.explode_order_items(orders_df.filter(orders_df.id == uid("a")))
    assert values(items_df, "line_no", "food_name", "food_description") == [
        (1, "soda", None),
        (2, "pizza", "thin"),
    ]
    assert (
        values(messages_df, "msg_key")
        == values(events.get_placed_orders(messages_df), "order_id")
        == values(orders_df, "id")
    )
    assert values(warehouse.refusals("order_requests"), "seq", "reason") == [
        (2, "EMPTY_ITEMS")
    ]


def test_requests_use_point_in_time_catalog(spark, export):
    def make_catalog_change(op: str, when: int, price: str) -> rows.Row:
        ids = {
            "owner_id": uid("owner"),
            "restaurant_id": uid("diner"),
            "category_id": uid("mains"),
        }
        fields = {"name": "tea", "price": Decimal(price)}
        return {
            "entity": "food",
            "op": op,
            "target_id": uid("tea"),
            "ts": at(when),
            **ids,
            **fields,
        }

    history = [
        ("create", 10, "1"),
        ("update", 20, "2"),
        ("delete", 30, "0"),
        ("update", 40, "3"),
    ]
    data_dir = export(
        restaurants=[rows.restaurant("diner")],
        food_categories=[rows.category("mains")],
        catalog_changes=with_seq_numbers(
            *[make_catalog_change(*step) for step in history]
        ),
        order_commands=with_seq_numbers(
            *[place(f"at {ts}", ("tea", 1), ts=at(ts)) for ts in (9, 10, 20, 30, 40)]
        ),
    )
    assert values(
        jobs.place_orders_as_of_catalog(spark, data_dir),
        "verdict",
        "total_amount",
        by="seq",
    ) == [
        ("FOOD_NOT_FOUND", None),
        ("OK", 1),
        ("OK", 2),
        ("FOOD_UNAVAILABLE", None),
        ("FOOD_UNAVAILABLE", None),
    ]


def test_merge_events_is_idempotent(spark, messy_dir):
    export = Export(spark, messy_dir)
    log_df = export.read("event_log")
    event_dfs = events.get_placed_orders(log_df), events.get_status_updates(log_df)
    merged_df = orders.merge_events(export.read("food_orders"), *event_dfs)
    remerged_df = orders.merge_events(merged_df, *event_dfs)
    columns = [*orders.ORDER_COLUMNS, "items"]
    assert values(remerged_df, *columns, by="id") == values(
        merged_df, *columns, by="id"
    )
    assert set(values(remerged_df, "merge_action")) == {"KEPT"}
    assert merged_df.filter("(merge_action = 'INSERTED') = (items IS NULL)").isEmpty()


def test_missing_order_placed_events_are_backfilled_once(spark, export, out_dir):
    data_dir = export(
        food_orders=[rows.order("logged"), rows.order("lost"), rows.order("empty")],
        order_items=[
            rows.order_item("lost", "tea", line_no=2),
            rows.order_item("lost", "soup"),
        ],
        event_log=rows.make_event_log(rows.placed("logged")),
    )
    for _ in range(2):
        jobs.order_placed_events(spark, data_dir, out_dir)
    messages_df = Warehouse(spark, out_dir).topic(ORDER_TOPIC).read()
    assert messages_df.count() == 2
    assert values(events.get_placed_orders(messages_df), "items.food_name") == [
        [],
        ["soup", "tea"],
    ]
