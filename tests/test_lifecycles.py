"""Test status commands and payments against a sequential reference implementation."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import pairwise, product

import pytest

from platewise.domain import BILL_TOPIC, ORDER_STATUSES, ORDER_TOPIC, TICKET_STATUSES
from platewise.operators import billing, events, lifecycle
from platewise.plans.operations import moves
from platewise.plans.operations.billing import bill_events, generate_bills, settle_bills
from platewise.sources.warehouse import Warehouse
from tests import rows
from tests.rows import at, command, make_df, with_seq_numbers, uid, values

ORDER_TRANSITIONS = {
    *pairwise(ORDER_STATUSES[:5]),
    *product(ORDER_STATUSES[:4], ["CANCELLED"]),
}
TICKET_TRANSITIONS = {
    *pairwise(TICKET_STATUSES[:4]),
    *product(TICKET_STATUSES, ["DELIVERED_TO_SERVICE"]),
}
LIFECYCLES = {
    "order_status": (
        lifecycle.judge_order_commands,
        "food_orders",
        rows.order,
        ORDER_STATUSES,
        ORDER_TRANSITIONS,
    ),
    "ticket_status": (
        lifecycle.judge_ticket_commands,
        "kitchen_tickets",
        rows.ticket,
        TICKET_STATUSES,
        TICKET_TRANSITIONS,
    ),
}


def assert_replay_matches_reference(
    spark, kind: str, histories: list[tuple[str, ...]]
) -> None:
    """Check verdicts against a sequential replay. Each history is an initial status followed by requested statuses."""
    evaluate_commands, table, make_row, _, transitions = LIFECYCLES[kind]
    commands, expected = [], []
    for index, (status, *requests) in enumerate(histories):
        for requested in requests:
            next_status = requested if (status, requested) in transitions else status
            commands.append(command(kind, str(index), new_status=requested))
            expected.append(((status, requested) in transitions, status, next_status))
            status = next_status
    targets_df = make_df(
        spark,
        table,
        [make_row(str(index), history[0]) for index, history in enumerate(histories)],
    )
    verdicts_df = evaluate_commands(
        make_df(spark, "order_commands", with_seq_numbers(*commands)), targets_df
    )
    actual = values(verdicts_df, "verdict", "status_before", "status_after", by="seq")
    assert [
        (verdict == "OK", before, after) for verdict, before, after in actual
    ] == expected


@pytest.mark.parametrize("kind", LIFECYCLES)
def test_all_short_histories_match_reference(spark, kind):
    *_, statuses, transitions = LIFECYCLES[kind]
    assert len(transitions) == 8
    assert_replay_matches_reference(spark, kind, list(product(statuses, repeat=5)))


@pytest.mark.parametrize("kind", LIFECYCLES)
def test_retries_spanning_many_slices_match_reference(spark, kind):
    statuses = LIFECYCLES[kind][3]
    rng = random.Random(5)

    def generate_retry_history() -> tuple[str, ...]:
        history = [statuses[0]]
        for next_status in statuses[1:]:
            other_statuses = [
                status for status in statuses[:-1] if status != next_status
            ]
            history += [*rng.choices(other_statuses, k=rng.randrange(600)), next_status]
        return (*history, *rng.choices(statuses, k=200))

    assert_replay_matches_reference(
        spark, kind, [generate_retry_history() for _ in range(3)]
    )


def test_accepted_transitions_are_stored_and_published_once(spark, export, out_dir):
    requested_statuses = ["READY", "ACCEPTED", "ACCEPTED", "IN_PROGRESS", "ready"]
    data_dir = export(
        food_orders=[rows.order("a"), rows.order("untouched")],
        order_commands=with_seq_numbers(
            *[
                command("order_status", "a", new_status=status)
                for status in requested_statuses
            ]
        ),
    )
    for _ in range(2):
        moves.order_lifecycle(spark, data_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    orders_df = warehouse.bucketed("food_orders", "id").read()
    messages_df = warehouse.topic(ORDER_TOPIC).read()
    assert values(orders_df, "status", "updated_at") == [
        ("IN_PROGRESS", at(4)),
        ("PLACED", at(-1000)),
    ]
    assert values(messages_df, "msg_key") == [uid("a")] * 2
    assert values(
        events.get_status_updates(messages_df), "old_status", "new_status", by="seq"
    ) == [
        ("PLACED", "ACCEPTED"),
        ("ACCEPTED", "IN_PROGRESS"),
    ]
    assert values(warehouse.refusals("order_commands"), "seq") == [1, 3, 5]


def test_only_known_customers_are_notified_and_only_once(spark, export, out_dir):
    data_dir = export(
        user_accounts=[rows.user("guest", is_active=False)],
        kitchen_tickets=[
            rows.ticket("a", "IN_PROGRESS"),
            rows.ticket("b", "IN_PROGRESS", user_id=uid("?")),
        ],
        order_commands=with_seq_numbers(
            *[command("ticket_status", name, new_status="READY") for name in "aab"]
        ),
    )
    moves.ready_notifications(spark, data_dir, out_dir)
    outbox_df = moves.ready_notifications(spark, data_dir, out_dir)
    assert values(outbox_df, "seq", "email", "restaurant_name") == [
        (1, "guest@example.com", "Restaurant")
    ]


def test_tax_rounds_half_up_and_overflowing_total_is_rejected(spark, export):
    subtotals = ["0.04", "10.25", "90909090.90", "90909090.91"]
    data_dir = export(
        event_log=rows.make_event_log(
            *[rows.placed(subtotal, total_amount=subtotal) for subtotal in subtotals]
        )
    )
    assert values(
        generate_bills(spark, data_dir), "total_amount", "status", by="subtotal"
    ) == [
        (Decimal("0.04"), "PENDING"),
        (Decimal("11.28"), "PENDING"),
        (Decimal("99999999.99"), "PENDING"),
        (None, "AMOUNT_OVERFLOW"),
    ]
    custom_rate_bills_df = generate_bills(spark, data_dir, tax_rate=Decimal("0.075"))
    assert values(custom_rate_bills_df, "tax_amount")[:2] == [0, Decimal("0.77")]


def test_long_payment_and_cancellation_sequence_matches_reference(spark):
    rng = random.Random(3)
    actions = rng.choices(["cancel", "cash", "card", "gold"], [1, 20, 20, 200], k=3000)
    status = "PAID"
    payment = ("upi", at(-5))
    expected = []
    for seq, action in enumerate(actions, 1):
        is_accepted = action == "cancel" or (action != "gold" and status != "PAID")
        if is_accepted:
            status, payment = (
                ("CANCELLED", payment)
                if action == "cancel"
                else ("PAID", (action, at(seq)))
            )
        expected.append((is_accepted, status, *payment))

    commands = [
        command(
            "cancel_bill" if action == "cancel" else "pay", "a", payment_method=action
        )
        for action in actions
    ]
    bills_df = make_df(
        spark, "bills", [rows.bill("a", "PAID", payment_method="upi", paid_at=at(-5))]
    )
    verdicts_df = billing.evaluate_bill_commands(
        make_df(spark, "order_commands", with_seq_numbers(*commands)), bills_df
    )
    actual = values(
        verdicts_df, "verdict", "status", "payment_method", "paid_at", by="seq"
    )
    assert [(verdict == "OK", *state) for verdict, *state in actual] == expected


def test_settlement_publishes_payments_but_not_cancellations(spark, export, out_dir):
    commands = with_seq_numbers(
        command("pay", "a", payment_method="card"),
        command("pay", "a", payment_method="cash"),
        command("cancel_bill", "a"),
    )
    newer_duplicate = rows.bill("a", id=uid("twin"), created_at=at(0))
    settle_bills(
        spark,
        export(bills=[rows.bill("a"), newer_duplicate], order_commands=commands),
        out_dir,
    )
    warehouse = Warehouse(spark, out_dir)
    bills_df = warehouse.bucketed("bills", "order_id").read()
    assert values(bills_df, "status", "payment_method", "paid_at", "updated_at") == [
        ("CANCELLED", "card", at(1), at(3)),
        ("PENDING", None, None, at(-1000)),
    ]
    assert values(
        events.get_payments(warehouse.topic(BILL_TOPIC).read()), "payment_method"
    ) == ["card"]
    assert values(warehouse.refusals("bill_commands"), "reason") == ["ALREADY_PAID"]


def test_missing_bill_events_are_published_once_with_defaults(spark, export, out_dir):
    data_dir = export(
        bills=[rows.bill("a", "PAID")],
        event_log=rows.make_event_log(rows.billed("a", 0)),
    )
    for _ in range(2):
        bill_events(spark, data_dir, out_dir)
    messages_df = Warehouse(spark, out_dir).topic(BILL_TOPIC).read()
    assert messages_df.count() == 1
    assert values(events.get_payments(messages_df), "payment_method", "paid_at") == [
        ("cash", at(-1000))
    ]
