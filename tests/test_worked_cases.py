"""Edge-case tests for facts, reports, audits and streams, with hand-computed results and synthetic login data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from platewise.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from platewise.plans.access.gateway import gateway_traffic
from platewise.plans.analytics import facts, insights, reports
from platewise.plans.catalog.menus import food_price_history
from platewise.plans.quality import audits
from platewise.streaming import jobs as streams
from tests import rows
from tests.rows import (
    at,
    bill,
    billed,
    make_event_log,
    moved,
    with_seq_numbers,
    order,
    paid,
    placed,
    ticket,
    uid,
    values,
)
from tests.test_access import call, login, make_access_request

ONE_MICROSECOND = 1e-6


def with_event_id(digit: int, event: rows.Row) -> rows.Row:
    """Return a copy of the event whose ID starts with the given digit, to control sort order."""
    return event | {"event_id": f"{digit}{uid('event')[1:]}"}


def make_price_event(
    price: str, offset_seconds: float, action: str = "updated"
) -> rows.Row:
    ids = {
        "restaurant_id": uid("diner"),
        "category_id": uid("mains"),
        "food_id": uid("soup"),
    }
    return {
        "event_type": f"menu.food_{action}",
        "timestamp": at(offset_seconds).isoformat(),
        "name": "soup",
        "price": price,
        **ids,
    }


def test_order_versions_sort_by_event_time_and_id_with_placement_first(spark, export):
    early_event = moved("a", "EARLY", -5)
    tied_events = [
        with_event_id(2, moved("a", "LAST", 9)),
        with_event_id(1, moved("a", "TIED", 9)),
    ]
    data_dir = export(
        event_log=make_event_log(
            *tied_events,
            placed("a"),
            early_event,
            early_event,
            moved("orphan", "READY", 1),
        )
    )
    assert values(
        facts.order_versions(spark, data_dir),
        "version_no",
        "status",
        "updated_at",
        "delivery_address",
    ) == [
        (1, "PENDING", at(0), ""),
        (2, "EARLY", at(-5), ""),
        (3, "TIED", at(9), ""),
        (4, "LAST", at(9), ""),
    ]
    assert values(
        facts.latest_orders(spark, data_dir), "status", "updated_at", "version_count"
    ) == [("LAST", at(9), 4)]
    transitions_df = insights.status_transitions(spark, data_dir)
    assert values(transitions_df, *transitions_df.columns) == [
        ("EARLY", "TIED", 1, 1, 14),
        ("PENDING", "EARLY", 1, 1, -5),
        ("TIED", "LAST", 1, 1, 0),
    ]


def test_bill_versions_preserve_billed_total_and_latest_bill_uses_latest_payment(
    spark, export
):
    payments = [
        paid("a", 9, payment_method="upi", total_amount="1"),
        paid("a", -5),
        paid("orphan", 1),
    ]
    data_dir = export(
        event_log=make_event_log(
            *payments, billed("a", 0), billed("b", 1), billed("a", 2, total_amount="7")
        )
    )
    versions_df = facts.bill_versions(spark, data_dir)
    assert values(
        versions_df,
        "generated_at",
        "version_no",
        "payment_method",
        "paid_at",
        "total_amount",
    ) == [
        (at(0), 1, "", None, 11),
        (at(0), 2, "card", at(-5), 11),
        (at(0), 3, "upi", at(9), 11),
        (at(1), 1, "", None, 11),
    ]
    latest_rows = values(
        facts.latest_bills(spark, data_dir),
        "status",
        "payment_method",
        "paid_at",
        "total_amount",
    )
    assert latest_rows == [("PAID", "upi", at(9), 11), ("PENDING", "", None, 11)]


def test_milestones_use_earliest_event_and_do_not_require_a_bill(spark, export):
    status_changes = [
        ("READY", 8),
        ("READY", 3),
        ("COMPLETED", 7),
        ("DELIVERED_TO_SERVICE", 6),
        ("ACCEPTED", 9),
    ]
    payments = [paid("a", 2, payment_method="upi"), paid("a", 1)]
    event_log = make_event_log(
        placed("a"), *[moved("a", *change) for change in status_changes], *payments
    )
    fulfilment_df = facts.order_fulfilment_facts(spark, export(event_log=event_log))
    assert values(fulfilment_df, *fulfilment_df.columns[4:]) == [
        (at(9), at(3), at(6), None, "PAID", "upi", at(2))
    ]


def test_price_history_periods_and_price_as_of_order_time(spark, export):
    price_events = [
        make_price_event("5", 30),
        make_price_event("5", 0, "created"),
        make_price_event("5.00", 10),
        make_price_event("6", 20),
        make_price_event("6", 20),
    ]
    order_events = [
        placed(str(offset), ("soup", 1, "5"), when=offset)
        for offset in (-ONE_MICROSECOND, 20 - ONE_MICROSECOND, 20)
    ]
    data_dir = export(
        event_log=make_event_log(
            *order_events, *price_events, make_price_event("9", 15, "deleted")
        )
    )
    history_df = food_price_history(spark, data_dir)
    assert values(history_df, *history_df.columns[1:]) == [
        (1, 5, at(0), at(20), 2),
        (2, 6, at(20), at(30), 1),
        (3, 5, at(30), None, 1),
    ]
    assert values(
        audits.charged_price_audit(spark, data_dir),
        "listed_at",
        "listed_price",
        "verdict",
    ) == [
        (None, None, "NO_PRICE"),
        (at(10), 5, "MATCH"),
        (at(20), 6, "DIFFERENT"),
    ]


def test_ready_times_use_nearest_rank_percentiles_of_whole_seconds(spark, export):
    wait_times = [-ONE_MICROSECOND, 0.9, 10, 20, 30, 40, 50.9, 60, 70, 80, 90, 100]
    events = [
        event
        for wait in wait_times
        for event in (placed(str(wait)), moved(str(wait), "READY", wait))
    ]
    ready_times_df = insights.kitchen_ready_times(
        spark, export(event_log=make_event_log(*events, moved("10", "READY", 999)))
    )
    assert values(ready_times_df, *ready_times_df.columns[1:]) == [(11, 50, 90, 100)]


def test_peak_load_does_not_count_adjacent_tickets_as_overlapping(spark, export):
    intervals = [(0, 10), (10, 20), (15, 30), (20, 40), (17, 17)]
    tickets = [
        ticket(
            str(interval),
            "DELIVERED_TO_SERVICE",
            created_at=at(interval[0]),
            updated_at=at(interval[1]),
        )
        for interval in intervals
    ]
    open_ticket = ticket("open", "READY", updated_at=at(99))
    peak_df = insights.kitchen_peak_load(
        spark, export(kitchen_tickets=[*tickets, open_ticket])
    )
    assert values(peak_df, *peak_df.columns[1:]) == [(4, 2, at(15))]


def test_retention_cohorts_and_revenue_rollup_group_by_calendar_month(spark, export):
    visits = [
        ("ann", "diner", -ONE_MICROSECOND),
        ("ann", "diner", 0),
        ("ann", "diner", 1),
        ("bob", "gone", -SECONDS_PER_DAY),
    ]
    orders = [
        order(str(v), user_id=v[0], restaurant_id=v[1], created_at=at(v[2]))
        for v in visits
    ]
    orders[0] |= {"status": "CANCELLED", "total_amount": Decimal("0.00")}
    data_dir = export(
        food_orders=orders,
        restaurants=[rows.restaurant("diner", id="diner", owner_id="owner")],
    )
    cohorts_df = insights.customer_retention(spark, data_dir)
    rollup_df = reports.revenue_rollup(spark, data_dir)
    assert values(cohorts_df, *cohorts_df.columns) == [
        (202501, 0, 2, 2, 10, 1),
        (202501, 1, 2, 1, 20, 0.5),
    ]
    assert values(rollup_df, *rollup_df.columns) == [
        ("month", "UNKNOWN", "gone", 202501, 1, 1, 10, 10),
        ("month", "owner", "diner", 202501, 1, 1, 0, 0),
        ("month", "owner", "diner", 202502, 2, 1, 20, 10),
        ("owner", "UNKNOWN", "ALL", 0, 1, 1, 10, 10),
        ("owner", "owner", "ALL", 0, 3, 1, 20, Decimal("6.666667")),
        ("platform", "ALL", "ALL", 0, 4, 2, 30, 7.5),
        ("restaurant", "UNKNOWN", "gone", 0, 1, 1, 10, 10),
        ("restaurant", "owner", "diner", 0, 3, 1, 20, Decimal("6.666667")),
    ]


def test_category_sales_group_by_name_with_null_share_for_zero_revenue_month(
    spark, export
):
    line_items = [
        ("a", "soup", 1),
        ("a", "stew", 2),
        ("a", "gone", 1),
        ("free", "soup", 0),
        ("purged", "soup", 9),
    ]
    data_dir = export(
        food_orders=[order("a"), order("free", created_at=at(0))],
        order_items=[
            rows.order_item(name, food, subtotal=Decimal(amount))
            for name, food, amount in line_items
        ],
        foods=[rows.food("soup"), rows.food("stew", under="twin")],
        food_categories=[
            rows.category("mains"),
            rows.category("twin", name="mains", is_active=False),
        ],
    )
    sales_df = reports.category_sales(spark, data_dir)
    assert values(sales_df, *sales_df.columns[1:]) == [
        (202501, "UNKNOWN", 1, 1, 1, 0.25),
        (202501, "mains", 1, 2, 3, 0.75),
        (202502, "mains", 1, 1, 0, None),
    ]


def test_tax_report_sums_stored_tax_for_paid_bills_only(spark, export):
    bills = [
        bill("a", "PAID", tax_amount=Decimal("0.07")),
        bill("b", "PAID", payment_method="cash", paid_at=at(-ONE_MICROSECOND)),
        bill("c", "PAID", payment_method="Cash", paid_at=at(0)),
        bill("d", "CANCELLED", payment_method="cash", paid_at=at(0)),
    ]
    report_df = reports.monthly_tax_report(spark, export(bills=bills))
    assert values(report_df, "month", "payment_method", "bill_count", "tax_amount") == [
        (202501, "cash", 2, Decimal("1.07")),
        (202502, "Cash", 1, 1),
    ]


def test_bill_age_bands_use_whole_elapsed_days(spark, export):
    ages = [
        -SECONDS_PER_DAY,
        7 * SECONDS_PER_DAY - ONE_MICROSECOND,
        7 * SECONDS_PER_DAY,
        30 * SECONDS_PER_DAY - ONE_MICROSECOND,
        30 * SECONDS_PER_DAY,
        90 * SECONDS_PER_DAY,
    ]
    bills = [
        *(bill(str(age), generated_at=at(-age)) for age in ages),
        bill("called off"),
        bill("done", "PAID"),
    ]
    aging_df = reports.unpaid_bill_aging(
        spark,
        export(bills=bills, food_orders=[order("called off", "CANCELLED")]),
        at(0),
    )
    assert values(
        aging_df, "oldest_generated_at", "age_band", "bill_count", "amount_owed"
    ) == [
        (at(-90 * SECONDS_PER_DAY), "90+", 1, 11),
        (at(-30 * SECONDS_PER_DAY), "30-89", 1, 11),
        (at(ONE_MICROSECOND - 30 * SECONDS_PER_DAY), "7-29", 2, 22),
        (at(ONE_MICROSECOND - 7 * SECONDS_PER_DAY), "0-6", 2, 22),
    ]


def test_log_reconciliation_reports_first_mismatch(spark, export):
    order_events = [
        placed(name, total_amount="10") for name in ("same", "moved", "log")
    ] + [placed("amount")]
    bill_events = [
        billed(name, 0) for name in ("same", "moved", "log", "amount", "method")
    ] + [paid("method", 1)]
    data_dir = export(
        event_log=make_event_log(*order_events, *bill_events),
        food_orders=[
            order("same"),
            order("moved", "READY"),
            order("amount", "READY"),
            order("table"),
        ],
        bills=[
            *[
                bill("same"),
                bill("table"),
                bill("moved", "CANCELLED"),
                bill("method", "PAID"),
            ],
            bill("amount", "PAID", total_amount=Decimal(9)),
        ],
    )
    common_mismatches = {
        "table": "ONLY_TABLE",
        "log": "ONLY_LOG",
        "amount": "AMOUNT_DIFFERS",
        "moved": "STATUS_DIFFERS",
    }
    verdicts = dict(
        values(audits.reconcile_orders_with_log(spark, data_dir), "order_id", "verdict")
    )
    assert verdicts == {
        uid(name): verdict
        for name, verdict in (common_mismatches | {"same": "MATCH"}).items()
    }
    problems = dict(
        values(audits.reconcile_bills_with_log(spark, data_dir), "bill_id", "problem")
    )
    assert problems == {
        uid(f"bill of {name}"): problem
        for name, problem in (common_mismatches | {"method": "METHOD_DIFFERS"}).items()
    }


def test_cross_service_reconciliation_reports_each_mismatch_once(spark, export):
    data_dir = export(
        food_orders=[
            order("bare"),
            order("off", "CANCELLED"),
            order("done", "COMPLETED"),
        ],
        order_items=[
            rows.order_item(name, "soup", subtotal=Decimal(10))
            for name in ("off", "done")
        ],
        kitchen_tickets=[
            ticket(str(n), order_id=uid(name))
            for n, name in enumerate(["off", "off", "done", "gone"])
        ],
        bills=[bill("off", "PAID"), bill("done", subtotal=Decimal(9)), bill("gone")],
    )
    expected = {
        "bare": ["NO_TICKET", "NO_BILL", "ITEMS_TOTAL"],
        "off": ["MANY_TICKETS", "CANCELLED_BUT_BILLED", "CANCELLED_BUT_COOKING"],
        "done": ["BILL_SUBTOTAL", "COMPLETED_UNPAID"],
        "gone": ["NO_ORDER"],
    }
    actual = values(
        audits.reconcile_orders_tickets_bills(spark, data_dir), "order_id", "problem"
    )
    assert actual == sorted(
        (uid(name), problem) for name in expected for problem in expected[name]
    )


def test_delivery_audit_uses_one_hour_late_threshold_and_counts_duplicates_across_days(
    spark, export
):
    event_log = make_event_log(
        placed("a", when=1 - SECONDS_PER_HOUR),
        placed("b", when=2 - SECONDS_PER_HOUR - ONE_MICROSECOND),
        "{oops",
        None,
        "{oops",
        None,
    )
    for message in event_log[4:]:
        message["received_at"] = at(SECONDS_PER_DAY)
    audit_df = audits.event_delivery_audit(spark, export(event_log=event_log))
    assert values(audit_df, *audit_df.columns[1:]) == [
        (date(2025, 2, 1), 4, 2, 0, 1, SECONDS_PER_HOUR),
        (date(2025, 2, 2), 2, 2, 1, 0, None),
    ]


def test_traffic_and_session_activity_around_a_logout(spark, export):
    api_calls = [
        call(-1),
        call(0),
        call(9),
        call(10),
        call(9, None, "/api/authors"),
        call(9, None, "/API/orders"),
    ]
    code_requests = [
        make_access_request("verify", 1),
        make_access_request("issue", 2),
        make_access_request("verify", 3, code="222222"),
        make_access_request("issue", 4),
    ]
    data_dir = export(
        access_log=with_seq_numbers(
            *api_calls,
            make_access_request("logout", 10),
            *login(0),
            *code_requests,
            make_access_request("verify", 304),
        )
    )
    traffic_df = gateway_traffic(spark, data_dir)
    assert values(traffic_df, *traffic_df.columns) == [
        ("auth", at(0), 1, 0, 0),
        ("none", at(0), 1, 1, 0),
        ("order", at(-SECONDS_PER_HOUR), 1, 1, 0),
        ("order", at(0), 3, 1, 1),
    ]
    sessions_df = streams.stream_session_activity(spark, data_dir)
    code_counts_df = streams.stream_verify_codes(spark, data_dir)
    assert values(sessions_df, *sessions_df.columns) == [
        (9, "ann@example.com", at(10), 2, at(9), 1)
    ]
    assert values(code_counts_df, *code_counts_df.columns) == [
        ("ann@example.com", 3, 1, 1, 2, at(0))
    ]


def test_out_of_order_event_does_not_overwrite_newer_status(spark, export, out_dir):
    updates = [
        moved("a", "READY", 9),
        moved("b", "READY", 1),
        moved("a", "ACCEPTED", 5),
    ]
    event_log = make_event_log(placed("a", total_amount="4"), *updates)
    data_dir = export()
    for batch in (event_log[:1], event_log[1:3], event_log[3:]):
        rows.append_rows(data_dir, "event_log", batch)
        status_totals_df = streams.stream_orders_by_status(spark, data_dir, out_dir)
    assert values(status_totals_df, *status_totals_df.columns[1:]) == [("READY", 1, 4)]


def test_trending_window_includes_start_and_excludes_end(spark, export):
    event_log = make_event_log(
        placed("a", ("soup", 1, "2")),
        placed("b", ("tea", 5, "1"), when=7 * SECONDS_PER_DAY - ONE_MICROSECOND),
    )
    top_foods = values(
        streams.stream_trending_foods(spark, export(event_log=event_log)),
        "window_start",
        "position",
        "food_name",
    )
    assert top_foods == [
        *[(at(day * SECONDS_PER_DAY), 1, "soup") for day in range(-6, 0)],
        *[(at(0), 1, "tea"), (at(0), 2, "soup")],
        *[(at(day * SECONDS_PER_DAY), 1, "tea") for day in range(1, 7)],
    ]


def test_payment_matches_from_order_placement_to_two_hours_later_inclusive(
    spark, export
):
    delays = [-ONE_MICROSECOND, 0, 7200, 7200 + ONE_MICROSECOND]
    events = [
        event
        for delay in delays
        for event in (paid(str(delay), delay), placed(str(delay)))
    ]
    matches_df = streams.stream_payment_match(
        spark, export(event_log=make_event_log(paid("0", 5), *events))
    )
    assert values(matches_df, "paid_in_time", "paid_at") == [(False, None)] * 2 + [
        (True, at(0)),
        (True, at(7200)),
    ]
