"""Test that jobs sharing a warehouse see each other's output and rerun idempotently. Sign-in data is synthetic."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from platewise.domain import BILL_TOPIC, ORDER_TOPIC
from platewise.functions.times import SECONDS_PER_DAY
from platewise.plans.access.accounts import inactivity_sweep, upsert_users
from platewise.plans.analytics.facts import incremental_daily_revenue
from platewise.plans.exchange.transfers import export_fact_tables
from platewise.plans.operations.billing import settle_bills
from platewise.plans.operations.moves import order_lifecycle
from platewise.plans.operations.orders import catch_up_orders, place_orders
from platewise.plans.operations.replay import database_change_set
from platewise.plans.operations.schedule import scheduled_runs
from platewise.plans.serving import listings, lookups
from platewise.plans.state import Platform
from platewise.schemas import SERVICE_TABLES
from platewise.sources.warehouse import Warehouse
from platewise.streaming.jobs import stream_bills
from tests import rows
from tests.rows import (
    append_rows,
    at,
    command,
    make_event_log,
    with_seq_numbers,
    place,
    placed,
    uid,
    values,
)

SIGN_IN_FIELDS = {"email": "new@example.com", "code": "123456", "user_role": "user"}
SOUP_MENU = [rows.food("soup", "5.00")]


def make_followup_command(
    kind: str, order_name: str, offset_seconds: float, **fields
) -> rows.Row:
    return {
        "kind": kind,
        "order_id": uid(order_name),
        "ts": at(offset_seconds),
        **fields,
    }


def test_inactivity_sweep_preserves_upserted_users(spark, export, out_dir):
    log = with_seq_numbers(
        SIGN_IN_FIELDS | {"kind": "issue"}, SIGN_IN_FIELDS | {"kind": "verify"}
    )
    data_dir = export(access_log=log, user_accounts=[rows.user("old")])
    upsert_users(spark, data_dir, out_dir)
    inactivity_sweep(spark, data_dir, out_dir, as_of=at(SECONDS_PER_DAY))
    assert values(
        upsert_users(spark, data_dir, out_dir),
        "email",
        "is_active",
        "updated_at",
        "is_new",
    ) == [
        ("new@example.com", False, at(SECONDS_PER_DAY), True),
        ("old@example.com", False, at(SECONDS_PER_DAY), False),
    ]


def test_place_orders_rejects_existing_ids_and_publishes_only_new_orders(
    spark, export, out_dir
):
    first, *later = with_seq_numbers(
        place("a", ("soup", 1)), place("a", ("soup", 3)), place("b", ("soup", 2))
    )
    place_orders(spark, export(order_commands=[first], foods=SOUP_MENU), out_dir)
    verdicts_df = place_orders(
        spark, export(order_commands=later, foods=SOUP_MENU), out_dir
    )
    assert values(verdicts_df, "verdict", by="seq") == ["DUPLICATE_ORDER", "OK"]
    warehouse = Warehouse(spark, out_dir)
    assert values(warehouse.refusals("order_requests"), "seq", "reason") == [
        (2, "DUPLICATE_ORDER")
    ]
    assert values(warehouse.topic(ORDER_TOPIC).scan([1]), "msg_key") == [uid("b")]
    assert values(
        place_orders(spark, export(order_commands=[first], foods=SOUP_MENU), out_dir),
        "verdict",
    ) == ["OK"]


def test_order_lifecycle_updates_new_order_and_recovers_from_failed_commit(
    spark, export, out_dir, lose_commit
):
    transitions = [
        command("order_status", "a", new_status=status)
        for status in ("IN_PROGRESS", "ACCEPTED")
    ]
    data_dir = export(
        order_commands=with_seq_numbers(place("a", ("soup", 1)), *transitions),
        foods=SOUP_MENU,
    )
    place_orders(spark, data_dir, out_dir)
    lose_commit("topics/order.events")
    with pytest.raises(OSError, match="stopped by the test"):
        order_lifecycle(spark, data_dir, out_dir)
    platform = Platform(spark, data_dir, out_dir)
    for _ in range(2):
        assert values(
            order_lifecycle(spark, data_dir, out_dir), "verdict", by="seq"
        ) == ["INVALID_TRANSITION", "OK"]
        assert values(platform.current("food_orders"), "status") == ["ACCEPTED"]
        assert values(platform.warehouse.topic(ORDER_TOPIC).read(), "seq") == [1, 3]


def test_rows_backfilled_from_event_log_become_current_and_can_be_settled(
    spark, export, out_dir
):
    payment = with_seq_numbers(command("pay", "a", payment_method="upi"))
    data_dir = export(
        event_log=make_event_log(placed("a", ("soup", 2, "5.00"))),
        order_commands=payment,
    )
    for job in (catch_up_orders, stream_bills, settle_bills, catch_up_orders):
        job(spark, data_dir, out_dir)
    platform = Platform(spark, data_dir, out_dir)
    assert values(platform.changes("bills"), "action", "status") == [("INSERT", "PAID")]
    assert values(platform.changes("food_orders"), "id") == values(
        platform.changes("order_items"), "order_id"
    )
    assert platform.warehouse.topic(BILL_TOPIC).read().count() == 2


def test_lookups_and_listings_read_upstream_output_without_writing(
    spark, export, out_dir
):
    paths = [f"/api/orders/{uid('a')}", f"/api/billing/orders/{uid('logged')}"]
    calls = [
        {
            "kind": "call",
            "http_method": "GET",
            "url_path": path,
            "user_id": uid("guest"),
        }
        for path in paths
    ]
    place_orders(
        spark,
        export(
            order_commands=with_seq_numbers(place("a", ("soup", 2))), foods=SOUP_MENU
        ),
        out_dir,
    )
    stream_bills(spark, export(event_log=make_event_log(placed("logged"))), out_dir)
    files_before = set(Path(out_dir).rglob("*"))
    job_dirs = (export(access_log=with_seq_numbers(*calls)), out_dir)
    assert values(
        lookups.order_details(spark, *job_dirs), "outcome", "food_name", "quantity"
    ) == [("OK", "soup", 2)]
    assert values(lookups.lookup_bills(spark, *job_dirs), "found", "status") == [
        (True, "PENDING")
    ]
    assert values(listings.user_orders(spark, *job_dirs), "order_id") == [uid("a")]
    overview_df = listings.customer_orders(spark, *job_dirs, uid("guest"))
    assert values(overview_df, "food_names", "bill_status") == [("soup", None)]
    assert set(Path(out_dir).rglob("*")) == files_before


def test_incremental_daily_revenue_matches_full_rebuild(spark, export, out_dir):
    log = make_event_log(
        *[placed(name, ("soup", 1, price)) for name, price in zip("abac", "5791")]
    )
    data_dir = export()
    for batch in ([], log[:1], log[1:2], [], log[2:]):
        append_rows(data_dir, "event_log", batch)
        daily_df = incremental_daily_revenue(spark, data_dir, out_dir)
    assert values(daily_df, *daily_df.columns) == values(
        incremental_daily_revenue(spark, data_dir), *daily_df.columns
    )
    assert values(daily_df, "total_orders", "total_revenue") == [(3, 13)]


def test_late_event_adds_one_row_to_fact_export(spark, export, out_dir):
    order = placed("a", ("so\nup", 1, "5.00"), special_instructions='say "hi"\r\n')
    log = make_event_log(
        order, rows.moved("a", "READY", 20), rows.moved("a", "ACCEPTED", 10)
    )
    data_dir = export(event_log=log[:2])
    export_fact_tables(spark, data_dir, out_dir)
    append_rows(data_dir, "event_log", log[2:])
    assert values(
        export_fact_tables(spark, data_dir, out_dir),
        "fact_table",
        "row_no",
        "status",
        "detail",
    ) == [
        *[
            ("order_facts", *row, 'say "hi"\r\n')
            for row in enumerate(["PENDING", "ACCEPTED", "READY"], 1)
        ],
        ("order_item_facts", 1, None, "so\nup"),
    ]


def test_incremental_export_skips_processed_events_and_retracts_superseded_row(
    spark, export, out_dir
):
    original, duplicate = make_event_log(
        placed("a", ("soup", 1, "5.00")), placed("a", ("tea", 1, "2.00"))
    )
    data_dir = export(event_log=[duplicate])
    export_fact_tables(spark, data_dir, out_dir)
    Path(data_dir, "event_log.parquet", "part-0.parquet").write_text(
        "Made unreadable by the test."
    )
    append_rows(data_dir, "event_log", [original])
    assert values(export_fact_tables(spark, data_dir, out_dir), "amount", "detail") == [
        (5, ""),
        (5, "soup"),
    ]
    assert values(
        spark.read.json(f"{out_dir}/ndjson/order_item_facts/_withdrawn/commit=1"),
        "food_name",
    ) == ["tea"]


def test_scheduled_runs_persist_codes_accounts_and_orders_across_runs(
    spark, export, out_dir
):
    data_dir = export(
        foods=SOUP_MENU,
        access_log=with_seq_numbers(
            SIGN_IN_FIELDS | {"kind": "issue", "ts": at(SECONDS_PER_DAY - 1)},
            SIGN_IN_FIELDS | {"kind": "verify", "ts": at(SECONDS_PER_DAY)},
        ),
        order_commands=with_seq_numbers(
            place("a", ("soup", 1), ts=at(50)),
            place("a", ("soup", 2), ts=at(SECONDS_PER_DAY)),
            command(
                "order_status",
                "a",
                new_status="IN_PROGRESS",
                ts=at(9 * SECONDS_PER_DAY),
            ),
        ),
        followup_commands=with_seq_numbers(
            make_followup_command(
                "order_status", "a", 9 * SECONDS_PER_DAY, new_status="READY"
            ),
            make_followup_command("order_status", "a", 40, new_status="ACCEPTED"),
        ),
    )
    scheduled_runs(
        spark, data_dir, out_dir, [at(SECONDS_PER_DAY), at(SECONDS_PER_DAY + 60)]
    )
    reports_df = scheduled_runs(
        spark, data_dir, out_dir, [at(SECONDS_PER_DAY), at(2 * SECONDS_PER_DAY)]
    )
    assert values(reports_df, *reports_df.columns) == [
        (at(SECONDS_PER_DAY), "food_orders", "ACCEPTED", 1, 1, at(40), 5),
        (
            at(SECONDS_PER_DAY + 60),
            "food_orders",
            "READY",
            1,
            0,
            at(9 * SECONDS_PER_DAY),
            5,
        ),
        (
            at(SECONDS_PER_DAY + 60),
            "user_accounts",
            "true",
            1,
            1,
            at(SECONDS_PER_DAY),
            None,
        ),
        (
            at(2 * SECONDS_PER_DAY),
            "food_orders",
            "READY",
            1,
            0,
            at(9 * SECONDS_PER_DAY),
            5,
        ),
        (
            at(2 * SECONDS_PER_DAY),
            "user_accounts",
            "false",
            1,
            0,
            at(2 * SECONDS_PER_DAY),
            None,
        ),
    ]


def test_change_set_contains_each_inserted_or_updated_row_once(spark, export, out_dir):
    duplicates = [
        rows.ticket(name, order_id=uid("old"), created_at=at(offset))
        for name, offset in (("t", -9), ("u", -8))
    ]
    data_dir = export(
        foods=SOUP_MENU,
        kitchen_tickets=duplicates,
        food_orders=[rows.order("old")],
        order_commands=with_seq_numbers(place("a", ("soup", 1))),
        followup_commands=with_seq_numbers(
            make_followup_command("order_status", "a", 0, new_status="CANCELLED"),
            make_followup_command("ticket_status", "a", 1, new_status="ACCEPTED"),
            make_followup_command("ticket_status", "old", 2, new_status="ACCEPTED"),
            make_followup_command("ticket_status", "old", 3, new_status="IN_PROGRESS"),
            make_followup_command("pay", "a", 4, payment_method="cash"),
        ),
    )
    for _ in range(2):
        changes_df = database_change_set(spark, data_dir, out_dir).drop("id")
        assert values(changes_df, *changes_df.columns) == [
            ("bills", "INSERT", uid("a"), None, at(4), "PAID", Decimal("5.50")),
            ("food_orders", "INSERT", uid("a"), None, at(1), "PLACED", 5),
            ("kitchen_tickets", "INSERT", uid("a"), None, at(1), "ACCEPTED", None),
            (
                "kitchen_tickets",
                "UPDATE",
                uid("t"),
                at(-1000),
                at(3),
                "IN_PROGRESS",
                None,
            ),
            ("order_items", "INSERT", f"{uid('a')}:1", None, None, None, 5),
        ]


def test_applying_change_set_to_export_reproduces_replayed_tables(
    spark, messy_dir, out_dir
):
    database_change_set(spark, messy_dir, out_dir)
    platform = Platform(spark, messy_dir, out_dir)
    for name, schema in SERVICE_TABLES.items():
        changes_df = spark.read.parquet(f"{out_dir}/change_sets/version-1/{name}")
        ordered_rows = [
            row
            for df in (platform.export.read(name), changes_df)
            for row in values(df, *schema.columns)
        ]
        latest_by_id = {row[0]: row for row in ordered_rows}
        assert sorted(latest_by_id.values()) == values(
            platform.current(name), *schema.columns
        )
