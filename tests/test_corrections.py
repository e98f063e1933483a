"""Tests that consumers apply a topic's corrections and withdrawals but ignore plain redeliveries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.functions import col, get_json_object

from platewise.domain import BILL_TOPIC, ORDER_TOPIC
from platewise.plans.operations.flows import corrected_facts
from platewise.sources.warehouse import Warehouse
from platewise.streaming.consumer import await_all
from platewise.streaming.dashboards import StatusBoard
from platewise.streaming.services import BillingConsumer, KitchenConsumer
from tests import rows
from tests.comparison import assert_matches_statement
from tests.rows import (
    append_rows,
    at,
    billed,
    command,
    make_event_log,
    moved,
    with_seq_numbers,
    placed,
    uid,
    values,
)


def test_late_command_removes_invalidated_fact_versions(spark, export, out_dir):
    commands = with_seq_numbers(
        command("order_status", "a", new_status="ACCEPTED"),
        command("pay", "a", payment_method="cash"),
        command("order_status", "a", new_status="CANCELLED", ts=at(0)),
        command("pay", "a", payment_method="upi", ts=at(0)),
    )
    event_log = make_event_log(
        placed("a", when=-9),
        billed("a", -8),
        placed("b", when=-7),
        placed("b", when=-6),
    )
    tables = {"food_orders": [rows.order("a")], "bills": [rows.bill("a")]}
    data_dir = export(order_commands=commands[:2], event_log=event_log[:3], **tables)
    assert values(corrected_facts(spark, data_dir, out_dir), "status") == [
        "ACCEPTED",
        "PAID",
        "PENDING",
    ]

    append_rows(data_dir, "order_commands", commands[2:])
    append_rows(data_dir, "event_log", event_log[3:])
    corrected_df = corrected_facts(spark, data_dir, out_dir)
    assert values(
        corrected_df, "status", "payment_method", "updated_at", "version_count"
    ) == [
        ("CANCELLED", None, at(0), 2),
        ("PAID", "upi", at(0), 2),
        ("PENDING", None, at(-7), 1),
    ]
    assert_matches_statement(corrected_df, "corrected_facts", data_dir)


def test_tickets_bills_and_boards_reflect_corrected_and_withdrawn_orders(
    spark, out_dir
):
    warehouse = Warehouse(spark, out_dir)
    topic = warehouse.topic(ORDER_TOPIC)
    kitchen = KitchenConsumer(warehouse)
    billing = BillingConsumer(warehouse)
    board = StatusBoard(warehouse)
    kitchen.start_from(
        rows.make_df(
            spark, "kitchen_tickets", [rows.ticket("exported", order_id=uid("c"))]
        )
    )

    def make_messages(seq_offset: int, *events: rows.Row):
        id_columns = {
            "seq": col("seq") + seq_offset,
            "message_id": get_json_object("payload", "$.event_id"),
        }
        return rows.make_df(spark, "event_log", make_event_log(*events)).withColumns(
            id_columns
        )

    def make_order_event(name: str, price: str) -> rows.Row:
        return placed(name, ("soup", 1, price)) | {"event_id": uid(name)}

    def run_consumers() -> None:
        await_all(
            *[consumer.start(topic.stream()) for consumer in (kitchen, billing, board)]
        )

    topic.publish(
        make_messages(0, *[make_order_event(name, "1.00") for name in "abcd"])
    )
    run_consumers()
    # Order e is added and withdrawn before any consumer has read it.
    topic.publish(
        make_messages(
            100_000, make_order_event("a", "20.00"), make_order_event("e", "5.00")
        )
    )
    topic.publish(
        make_messages(0), replaced=topic.read().filter(col("message_id") != uid("a"))
    )
    run_consumers()
    topic.publish(
        make_messages(200_000, make_order_event("d", "30.00"), moved("a", "READY", 5))
    )
    run_consumers()

    assert values(kitchen.rows.read(), "order_id") == sorted(map(uid, "acd"))
    assert values(billing.bills(), "total_amount", "order_id") == [
        (Decimal(22), uid("a")),
        (Decimal(33), uid("d")),
    ]
    assert warehouse.topic(BILL_TOPIC).read().count() == 2
    assert sorted(row[1:] for row in board.board.read().collect()) == [
        ("PENDING", 1, 30),
        ("READY", 1, 20),
    ]
