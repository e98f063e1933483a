"""Tests that end-to-end flows are idempotent: reruns produce no duplicates."""

from __future__ import annotations

from decimal import Decimal

from platewise.plans.operations import flows
from platewise.plans.operations.replay import replay_all_services
from platewise.plans.state import Platform
from platewise.sources.warehouse import Warehouse
from platewise.streaming.services import AnalyticsConsumer
from tests import rows
from tests.comparison import assert_matches_statement
from tests.rows import at, command, with_seq_numbers, place, uid, values


def test_rerun_processes_only_new_requests(spark, export, out_dir):
    first_request, oversized_request, new_request = with_seq_numbers(
        place("a", ("soup", 1), ("water", 1)),
        place("b", ("water", 2**31)),
        place("c", ("soup", 2)),
    )
    data_dir = export(
        order_commands=[first_request, oversized_request],
        foods=[rows.food("soup", "10.25"), rows.food("water", "0")],
    )
    flows.orders_end_to_end(spark, data_dir, out_dir)
    rows.append_rows(data_dir, "order_commands", [new_request])
    totals = flows.orders_end_to_end(spark, data_dir, out_dir).first()
    assert totals[1:] == (
        3,
        2,
        2,
        3,
        Decimal("30.75"),
        Decimal("3.08"),
        Decimal("33.83"),
    )


def test_status_flow_does_not_append_duplicate_versions(spark, messy_dir, out_dir):
    version_log = Warehouse(spark, out_dir).log("order_fact_versions")
    flows.status_flow_end_to_end(spark, messy_dir, out_dir)
    first_run_rows = values(version_log.read(), "event_id", "order_id", "status")
    counts_df = flows.status_flow_end_to_end(spark, messy_dir, out_dir)
    assert (
        values(version_log.read(), "event_id", "order_id", "status") == first_run_rows
    )
    assert_matches_statement(counts_df, "status_flow_end_to_end", messy_dir)


def test_replay_propagates_changes_between_services(spark, export, out_dir):
    ids = {
        "owner_id": uid("owner"),
        "restaurant_id": uid("diner"),
        "category_id": uid("mains"),
    }
    price_update = {
        "entity": "food",
        "op": "update",
        "target_id": uid("soup"),
        "name": "soup",
        "price": 20,
        **ids,
    }
    # Dummy sign-in credentials.
    sign_in = {"email": "new@example.com", "code": "123456", "user_role": "user"}
    data_dir = export(
        restaurants=[rows.restaurant("diner")],
        food_categories=[rows.category("mains")],
        foods=[rows.food("soup", "5.00")],
        event_log=rows.make_event_log(
            rows.placed("logged", ("soup", 1, "5.00"), when=-9)
        ),
        catalog_changes=with_seq_numbers(price_update | {"ts": at(0)}),
        access_log=with_seq_numbers(
            sign_in | {"kind": "issue"}, sign_in | {"kind": "verify"}
        ),
        order_commands=with_seq_numbers(
            command("order_status", "a", new_status="CANCELLED"),
            place("a", ("soup", 1)),
            command("order_status", "a", new_status="ACCEPTED"),
            command("pay", "a", payment_method="upi"),
        ),
    )
    replay_all_services(spark, data_dir, out_dir)
    counts = dict(
        values(replay_all_services(spark, data_dir, out_dir), "name", "row_count")
    )

    # The order from the event log is backfilled, along with its item, ticket and bill.
    multi_row_counts = dict.fromkeys(
        ["food_orders", "order_items", "kitchen_tickets", "bills", "order_item_facts"],
        2,
    )
    multi_row_counts |= {
        "order.events": 2,
        "bill.events": 3,
        "order_facts": 3,
        "bill_facts": 3,
    }
    assert len(counts) == 15
    assert counts == dict.fromkeys(counts, 1) | multi_row_counts
    warehouse = Warehouse(spark, out_dir)
    orders_df, bills_df = map(
        Platform(spark, data_dir, out_dir).current, ("food_orders", "bills")
    )
    assert values(orders_df, "status", "total_amount") == [
        ("ACCEPTED", 20),
        ("PLACED", 5),
    ]
    assert values(bills_df, "status", "total_amount") == [
        ("PAID", 22),
        ("PENDING", Decimal("5.50")),
    ]
    assert values(warehouse.refusals("order_commands"), "seq", "reason") == [
        (1, "NOT_FOUND")
    ]
    assert values(AnalyticsConsumer(warehouse).bill_facts.read(), "payment_method") == [
        "",
        "",
        "upi",
    ]
