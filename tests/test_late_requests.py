"""A request that comes late takes effect at its own time, in tables, refusals and topics. Sign-ins are made up."""

from __future__ import annotations

import json
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from platewise.domain import BILL_TOPIC, MENU_TOPIC, ORDER_TOPIC, USER_TOPIC
from platewise.operators import events
from platewise.operators.catalog import ENTITIES, FOOD
from platewise.operators.commands import ORDERS
from platewise.plans.access.accounts import inactivity_sweep, login_events, upsert_users
from platewise.plans.catalog.history import StoredCatalog
from platewise.plans.catalog.menus import get_menu_table, refresh_menus
from platewise.plans.operations import moves
from platewise.plans.operations.ordering import track_orders
from platewise.plans.state import Platform
from platewise.sources.topics import WITHDRAWN_EVENT, resolve_current_messages
from platewise.streaming.consumer import CATCH_UP_TRIGGER, await_all
from tests import rows
from tests.background import cases_in_background
from tests.messy_platform import generate_messy_tables
from tests.rows import (
    append_rows,
    at,
    command,
    with_seq_numbers,
    place,
    uid,
    values,
    write_tables,
)

ORDERING_TABLES = ("food_orders", "order_items", "kitchen_tickets", "bills")
COMMAND_JOURNALS = (
    "order_requests",
    "order_commands",
    "ticket_commands",
    "bill_commands",
)

# Per job, its logs, and the tables, topics and refusals that it keeps.
JOBS = {
    login_events: (
        ["access_log"],
        ["user_accounts"],
        [USER_TOPIC],
        ["sign_ins", "code_requests"],
    ),
    track_orders: (
        ["order_commands", "followup_commands"],
        ORDERING_TABLES,
        [ORDER_TOPIC, BILL_TOPIC],
        COMMAND_JOURNALS,
    ),
    refresh_menus: (
        ["catalog_changes"],
        [entity.table for entity in ENTITIES],
        [MENU_TOPIC],
        ["catalog_changes"],
    ),
}


def make_sign_in_request(kind: str, when: float, **fields) -> rows.Row:
    return {
        "kind": kind,
        "ts": at(when),
        "email": "new@example.com",
        "code": "123456",
        "user_role": "user",
    } | fields


def list_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


@pytest.fixture(scope="module")
def split_runs(request, spark, tmp_path_factory):
    def outputs(job, runs: int) -> list[Counter]:
        log_names, tables, topics, refusals = JOBS[job]
        data = generate_messy_tables(seed=5)
        out_dir = str(tmp_path_factory.mktemp(f"{job.__name__}_out"))
        for name in log_names:
            random.Random(0).shuffle(data[name])
        for run in range(runs):
            own = {name: data[name][run::runs] for name in log_names}
            data_dir = write_tables(
                tmp_path_factory.mktemp(f"{job.__name__}_in"), **data | own
            )
            job(spark, data_dir, out_dir)
        platform = Platform(spark, data_dir, out_dir)
        kept = [
            *map(platform.current, tables),
            *[platform.warehouse.topic(name).read() for name in topics],
            *[
                platform.warehouse.refusals(name).select("seq", "reason")
                for name in refusals
            ],
        ]
        if job is refresh_menus:
            kept += [
                StoredCatalog(platform).history(entity).read().drop("run_no")
                for entity in ENTITIES
            ]
            kept.append(get_menu_table(platform.warehouse).read())
        return [Counter(map(repr, table.toArrow().to_pylist())) for table in kept]

    def compare(job) -> None:
        for number, (split, whole) in enumerate(zip(outputs(job, 3), outputs(job, 1))):
            assert whole and (
                number,
                list(split - whole)[:2],
                list(whole - split)[:2],
            ) == (number, [], [])

    with cases_in_background(
        request, "test_any_split_of_a_shuffled_log_gives_what_one_run_does", compare
    ) as wait:
        yield wait


@pytest.mark.parametrize("job", JOBS)
def test_any_split_of_a_shuffled_log_gives_what_one_run_does(split_runs, job):
    split_runs(job=job)


def test_a_late_earlier_login_opens_the_account_but_does_not_make_it_look_idle(
    spark, export, out_dir
):
    logins = [make_sign_in_request(kind, 20_000) for kind in ("issue", "verify")]
    log = with_seq_numbers(
        *logins,
        make_sign_in_request("issue", 0),
        make_sign_in_request("verify", 1, user_role="rest"),
        make_sign_in_request("issue", 2, code="1"),
    )
    upsert_users(spark, export(access_log=log[:2]), out_dir)
    data_dir = export(access_log=log[2:])
    users = upsert_users(spark, data_dir, out_dir)
    assert values(users, "user_role", "created_at", "last_verified_at") == [
        ("rest", at(1), at(20_000))
    ]
    assert values(
        inactivity_sweep(spark, data_dir, out_dir, as_of=at(20_095)), "is_active"
    ) == [True]
    refused = Platform(spark, data_dir, out_dir).warehouse.refusals("code_requests")
    assert values(refused, "seq", "reason") == [(5, "INVALID_CODE_LENGTH")]


def test_a_late_wrong_guess_undoes_the_logins_whose_codes_it_used_up(
    spark, export, out_dir
):
    emails = [{"email": f"{name}@example.com"} for name in ("new", "old")]
    logins = [
        make_sign_in_request(kind, when, **email)
        for email in emails
        for kind, when in (("issue", 0), ("verify", 9))
    ]
    log = with_seq_numbers(
        *logins,
        *[
            make_sign_in_request("verify", 5, code="654321", **email)
            for email in emails
        ],
    )
    data_dir = export(access_log=log[:4], user_accounts=[rows.user("old")])
    assert login_events(spark, data_dir, out_dir).count() == 2
    append_rows(data_dir, "access_log", log[4:])
    platform = Platform(spark, data_dir, out_dir)
    assert (
        login_events(spark, data_dir, out_dir).isEmpty()
        and platform.warehouse.topic(USER_TOPIC).read().isEmpty()
    )
    assert values(platform.current("user_accounts"), "id", "last_verified_at") == [
        (uid("old"), at(-1000))
    ]


def test_a_late_command_reopens_only_the_later_verdicts_on_its_own_target(
    spark, export, out_dir
):
    asked = [
        ("a", "READY", 5),
        ("a", "IN_PROGRESS", 20),
        ("b", "ACCEPTED", 30),
        ("a", "ACCEPTED", 10),
    ]
    log = with_seq_numbers(
        *[
            command("order_status", name, new_status=status, ts=at(when))
            for name, status, when in asked
        ]
    )
    stored = [rows.order("a"), rows.order("b")]
    moves.order_lifecycle(
        spark, export(food_orders=stored, order_commands=log[:3]), out_dir
    )
    moves.order_lifecycle(spark, export(order_commands=log[3:]), out_dir)

    data_dir = export(food_orders=stored, order_commands=log)
    platform = Platform(spark, data_dir, out_dir)
    assert values(moves.get_command_journal(platform, ORDERS).replaced(), "seq") == [2]
    assert values(platform.current("food_orders"), "status", "updated_at") == [
        ("ACCEPTED", at(30)),
        ("IN_PROGRESS", at(20)),
    ]
    assert len(list(Path(out_dir, "food_orders", "commit=1").glob("bucket=*"))) == 1
    assert values(platform.warehouse.refusals("order_commands"), "seq") == [1]
    announced = values(moves.status_events(spark, data_dir, out_dir), "seq", "payload")
    assert announced == values(
        platform.warehouse.topic(ORDER_TOPIC).read(), "seq", "payload"
    )
    assert [seq for seq, _ in announced] == [2, 3, 4]


def test_a_stream_over_the_topics_learns_of_every_addition_correction_and_withdrawal(
    spark, export, out_dir, tmp_path
):
    log = with_seq_numbers(
        command("order_status", "a", new_status="IN_PROGRESS"),
        command("order_status", "a", new_status="CANCELLED"),
        command("pay", "a", payment_method="cash"),
        command("cancel_bill", "a"),
        command("order_status", "a", new_status="ACCEPTED", ts=at(0)),
        command("pay", "a", payment_method="upi", ts=at(0)),
    )
    data_dir = export(
        order_commands=log, food_orders=[rows.order("a")], bills=[rows.bill("a")]
    )
    moves.late_command_corrections(spark, data_dir, out_dir)
    written = list_files(out_dir)
    corrections = moves.late_command_corrections(spark, data_dir, out_dir)
    assert list_files(out_dir) == written
    assert values(
        corrections, "seq", "action", "is_late", "old_status", "payment_method"
    ) == [
        (1, "ADD", False, "ACCEPTED", None),
        (2, "CORRECT", False, "IN_PROGRESS", None),
        (3, "WITHDRAW", False, None, "cash"),
        (5, "ADD", True, "PLACED", None),
        (6, "ADD", True, None, "upi"),
    ]
    platform = Platform(spark, data_dir, out_dir)
    assert values(platform.current("bills"), "status", "payment_method", "paid_at") == [
        ("CANCELLED", "upi", at(0))
    ]

    moved, paid = map(platform.warehouse.topic, (ORDER_TOPIC, BILL_TOPIC))
    copier = (
        moved.stream()
        .union(paid.stream())
        .writeStream.option("path", f"{tmp_path}/copy")
    )
    await_all(CATCH_UP_TRIGGER.start(copier, f"{tmp_path}/position"))
    streamed = spark.read.parquet(f"{tmp_path}/copy")
    assert values(resolve_current_messages(streamed), "seq", "payload") == values(
        moved.read().union(paid.read()), "seq", "payload"
    )
    payment, withdrawal = map(
        json.loads, values(streamed.filter("seq = 3"), "payload", by="revision")
    )
    assert (withdrawal["event_type"], withdrawal["data"]["event_id"]) == (
        WITHDRAWN_EVENT,
        payment["event_id"],
    )


def test_a_late_delivery_takes_a_ready_notice_out_of_the_outbox(spark, export, out_dir):
    ready, delivery = with_seq_numbers(
        command("ticket_status", "t", new_status="READY"),
        command("ticket_status", "t", new_status="DELIVERED_TO_SERVICE", ts=at(0)),
    )
    tables = {
        "kitchen_tickets": [rows.ticket("t", "IN_PROGRESS")],
        "user_accounts": [rows.user("guest")],
    }
    data_dir = export(order_commands=[ready], **tables)
    assert values(moves.ready_notifications(spark, data_dir, out_dir), "seq") == [1]
    moves.ticket_lifecycle(spark, export(order_commands=[delivery]), out_dir)
    assert moves.ready_notifications(spark, data_dir, out_dir).isEmpty()


def test_a_late_placement_takes_the_id_and_the_commands_that_follow_it(
    spark, export, out_dir
):
    *punctual, late = with_seq_numbers(
        command("order_status", "a", new_status="CANCELLED", ts=at(5)),
        command("order_status", "a", new_status="ACCEPTED", ts=at(15)),
        place("a", ("soup", 1), ts=at(20)),
        command("pay", "a", payment_method="cash", ts=at(30)),
        place("a", ("soup", 2), ("tea", 1), ts=at(10)),
    )
    data_dir = export(
        order_commands=punctual,
        foods=[rows.food("soup", "5.00"), rows.food("tea", "0")],
    )
    shown = (
        "status",
        "created_at",
        "food_names",
        "ticket_status",
        "bill_status",
        "bill_total",
    )
    assert values(track_orders(spark, data_dir, out_dir), *shown) == [
        ("PLACED", at(20), "soup", "NEW", "PAID", Decimal("5.50"))
    ]
    append_rows(data_dir, "order_commands", [late])
    assert values(track_orders(spark, data_dir, out_dir), *shown) == [
        ("ACCEPTED", at(10), "soup, tea", "NEW", "PAID", 11)
    ]
    warehouse = Platform(spark, data_dir, out_dir).warehouse
    assert values(warehouse.refusals("order_requests"), "seq", "reason") == [
        (3, "DUPLICATE_ORDER")
    ]
    assert values(warehouse.refusals("order_commands"), "seq", "reason") == [
        (1, "NOT_FOUND")
    ]
    assert values(
        events.get_payments(warehouse.topic(BILL_TOPIC).read()), "total_amount"
    ) == [11]


def test_a_late_update_is_fitted_into_the_history_of_its_own_food(
    spark, export, out_dir
):
    ids = {
        "owner_id": uid("owner"),
        "restaurant_id": uid("diner"),
        "category_id": uid("mains"),
    }
    updates = [
        {
            "entity": "food",
            "op": "update",
            "target_id": uid(name),
            "name": name,
            "price": when,
            "ts": at(when),
            **ids,
        }
        for name, when in (("soup", 20), ("tea", 30), ("soup", 10))
    ]
    log = with_seq_numbers(*updates)
    tables = {
        "restaurants": [rows.restaurant("diner")],
        "food_categories": [rows.category("mains")],
    }
    stored = StoredCatalog(
        Platform(
            spark,
            export(foods=[rows.food("soup"), rows.food("tea")], **tables),
            out_dir,
        )
    )
    for run in (log[:2], log[2:]):
        stored.update(rows.make_df(spark, "catalog_changes", run))
    assert values(stored.journal.replaced(), "seq") == [1]
    soups = stored.history(FOOD).read().filter("name = 'soup'")
    assert values(soups, "version_no", "run_no", "price", "valid_to") == [
        (1, 0, 1, at(10)),
        (2, 2, 10, at(20)),
        (3, 1, 20, None),
    ]
