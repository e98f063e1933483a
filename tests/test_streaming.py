"""Test that consumers produce the same tables regardless of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from platewise.domain import BILL_TOPIC, ORDER_TOPIC
from platewise.jobs import get_folder_jobs
from platewise.operators import events
from platewise.operators.event_types import BILL_GENERATED
from platewise.plans.state import Platform
from platewise.sources import changes
from platewise.sources.export import Export
from platewise.sources.warehouse import Warehouse
from platewise.streaming import jobs
from platewise.streaming.archive import EventArchive
from platewise.streaming.commands import LifecycleConsumer
from platewise.streaming.consumer import Pace, await_all
from platewise.streaming.services import (
    AnalyticsConsumer,
    BillingConsumer,
    KitchenConsumer,
)
from tests import rows
from tests.background import cases_in_background
from tests.comparison import assert_matches_statement
from tests.messy_platform import generate_messy_tables
from tests.rows import (
    append_rows,
    at,
    make_event_log,
    make_df,
    moved,
    placed,
    uid,
    values,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in get_folder_jobs().items() if name.startswith("stream_")
}
LOG_NAMES = ("event_log", "order_commands", "followup_commands", "access_log")


@pytest.fixture(scope="module")
def shuffled(request, spark, tmp_path_factory):
    def run_and_compare(name: str) -> None:
        tables = generate_messy_tables(seed=2)
        logs = {log_name: tables.pop(log_name) for log_name in LOG_NAMES}
        data_dir = write_tables(tmp_path_factory.mktemp(f"{name}_in"), **tables)
        out_dir = str(tmp_path_factory.mktemp(f"{name}_out"))
        for log in logs.values():
            random.Random(0).shuffle(log)
        for parts_in_run in ([0], [1, 2]):
            for log_name, log in logs.items():
                for part in parts_in_run:
                    append_rows(data_dir, log_name, log[part::3])
            result_df = STREAMING_JOBS[name](
                spark, data_dir, out_dir, Pace(files_per_batch=1)
            )
        assert_matches_statement(result_df, name, data_dir)

    with pytest.MonkeyPatch.context() as patch:
        # Low enough that every table is compacted once and written to again afterwards.
        patch.setattr(changes, "COMMITS_PER_MERGE", 3)
        test_name = "test_shuffled_batches_and_a_restart_change_nothing"
        with cases_in_background(request, test_name, run_and_compare) as wait_for_case:
            yield wait_for_case


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_shuffled_batches_and_a_restart_change_nothing(shuffled, name):
    shuffled(name=name)


def test_billing_recovers_from_failure_between_write_and_publish(
    spark, export, out_dir, lose_commit
):
    log = make_event_log(
        placed("new", ("soup", 1, "10.25")), placed("old", ("soup", 1, "5.00")), "{oops"
    )
    data_dir = export(event_log=log, bills=[rows.bill("old")])
    lose_commit("topics/bill.events/")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        jobs.stream_bills(spark, data_dir, out_dir)

    assert values(jobs.stream_bills(spark, data_dir, out_dir), "order_id") == [
        uid("new")
    ]
    warehouse = Warehouse(spark, out_dir)
    consumer = BillingConsumer(warehouse)
    topic_df = warehouse.topic(BILL_TOPIC).read()
    assert topic_df.count() == 1
    assert values(
        events.get_generated_bills(topic_df), "bill_id", "total_amount"
    ) == values(consumer.added(), "id", "total_amount")
    assert values(consumer.bills(), "order_id") == sorted([uid("new"), uid("old")])
    assert values(consumer.dead_letters.read(), "payload", "reason") == [
        ("{oops", "BAD_JSON")
    ]


def test_partially_committed_batch_is_aggregated_exactly_once(
    spark, export, out_dir, lose_commit
):
    first, second = make_event_log(
        placed("a", ("soup", 1, "5.00")), placed("b", ("soup", 1, "7.00"))
    )
    data_dir = export(event_log=[first])
    jobs.stream_hourly_revenue(spark, data_dir, out_dir)
    append_rows(data_dir, "event_log", [second])
    lose_commit("hours/commit=1")
    with pytest.raises(StreamingQueryException):
        jobs.stream_hourly_revenue(spark, data_dir, out_dir)
    hourly_df = jobs.stream_hourly_revenue(spark, data_dir, out_dir)
    assert values(hourly_df, "hour_start", "total_orders", "total_revenue") == [
        (at(0), 2, 12)
    ]


def test_kitchen_ignores_late_modified_duplicate_and_preserves_existing_tickets(
    spark, out_dir
):
    log = make_event_log(
        placed("a", ("soup", 2, "1.00")),
        placed("order of t"),
        placed("a", ("tea", 1, "1.00")),
    )
    existing_tickets = [
        rows.ticket("t"),
        rows.ticket("twin", order_id=uid("order of t")),
    ]
    kitchen = KitchenConsumer(Warehouse(spark, out_dir))
    kitchen.start_from(make_df(spark, "kitchen_tickets", existing_tickets))
    kitchen.process(make_df(spark, "event_log", log[:2]), 0)
    kitchen.process(make_df(spark, "event_log", log[2:]), 1)
    assert kitchen.rows.read().count() == 3
    assert values(kitchen.added(), "items_json") == [
        f'[{{"food_id":"{uid("soup")}","food_name":"soup","quantity":2}}]'
    ]


def test_update_is_buffered_until_order_arrives_and_only_new_versions_are_written(
    spark, out_dir
):
    log = make_event_log(
        moved("a", "READY", 60),
        placed("a", ("soup", 1, "5.00")),
        moved("a", "COMPLETED", 90),
    )
    analytics = AnalyticsConsumer(Warehouse(spark, out_dir))
    statuses_per_batch = []
    for batch_id, message in enumerate(log):
        analytics.process(make_df(spark, "event_log", [message]), batch_id)
        statuses_per_batch.append(
            values(analytics.order_facts.read(), "status", by="updated_at")
        )
    assert statuses_per_batch == [
        [],
        ["PENDING", "READY"],
        ["PENDING", "READY", "COMPLETED"],
    ]
    last_commit_df = spark.read.parquet(
        f"{out_dir}/live/analytics/order_facts/commit=2"
    )
    assert values(last_commit_df, "status", "change", "month") == [
        ("COMPLETED", 1, 202502)
    ]


def test_stalled_order_alert_is_raised_after_deadline_and_retracted_by_late_event(
    spark, export, out_dir
):
    deadline = 45 * 60
    log = make_event_log(
        placed("slow"),
        placed("b", when=deadline),
        placed("c", when=deadline + 1),
        moved("slow", "READY", deadline),
    )
    data_dir = export(event_log=log[:2])
    alerts = [values(jobs.stream_stalled_orders(spark, data_dir, out_dir), "order_id")]
    for message in log[2:]:
        append_rows(data_dir, "event_log", [message])
        alerts.append(
            values(jobs.stream_stalled_orders(spark, data_dir, out_dir), "order_id")
        )
    assert alerts == [[], [uid("slow")], []]


def test_late_command_triggers_revalidation_of_subsequent_command(
    spark, export, out_dir
):
    consumer = LifecycleConsumer(
        Warehouse(spark, out_dir), Export(spark, export(food_orders=[rows.order("a")]))
    )
    log = rows.with_seq_numbers(
        rows.command("order_status", "a", new_status="IN_PROGRESS"),
        rows.command("pay", "unknown", payment_method="cash"),
        rows.command("order_status", "a", new_status="ACCEPTED", ts=at(0)),
    )
    consumer.process(make_df(spark, "order_commands", log[:2]), 0)
    assert values(consumer.verdicts.read(), "verdict", by="seq") == [
        "INVALID_TRANSITION",
        "NOT_FOUND",
    ]
    consumer.process(make_df(spark, "order_commands", log[2:]), 1)
    assert values(consumer.verdicts.read(), "verdict", by="seq") == [
        "OK",
        "NOT_FOUND",
        "OK",
    ]
    assert values(consumer.states.read(), "status", "accepted", "refused") == [
        ("IN_PROGRESS", 2, 0)
    ]


def test_in_order_commands_resume_from_stored_state_even_after_failure(
    spark, export, out_dir, watch, lose_commit
):
    data_dir = export(food_orders=[rows.order("a")], bills=[rows.bill("a")])
    consumer = LifecycleConsumer(Warehouse(spark, out_dir), Export(spark, data_dir))
    log = rows.with_seq_numbers(
        rows.command("pay", "a", payment_method="cash"),
        *[
            rows.command("order_status", "a", new_status=status)
            for status in ("ACCEPTED", "IN_PROGRESS", "PLACED")
        ],
    )
    consumer.process(make_df(spark, "order_commands", log[:2]), 0)
    command_reads = watch(consumer.commands)
    lose_commit("outbox/commit=1")
    with pytest.raises(OSError, match="stopped by the test"):
        consumer.process(make_df(spark, "order_commands", log[2:]), 1)
    assert command_reads == set()

    consumer.process(make_df(spark, "order_commands", log[2:]), 1)
    assert values(
        consumer.statuses(), "status", "accepted", "refused", "updated_at"
    ) == [
        ("IN_PROGRESS", 2, 1, at(3)),
        ("PAID", 1, 0, at(1)),
    ]
    assert values(consumer.outbox(), "seq", "old_status") == [
        (1, None),
        (2, "PLACED"),
        (3, "ACCEPTED"),
    ]


def test_later_batches_read_targets_only_from_state_store(
    spark, export, out_dir, monkeypatch
):
    monkeypatch.setattr(changes, "COMMITS_PER_MERGE", 16)
    log = rows.with_seq_numbers(
        *[
            rows.command("order_status", "a", new_status=status)
            for status in ("ACCEPTED", "IN_PROGRESS")
        ],
        rows.command("pay", "a", payment_method="cash"),
    )
    data_dir = export(
        order_commands=log[:1], food_orders=[rows.order("a")], bills=[rows.bill("a")]
    )
    jobs.stream_lifecycles(spark, data_dir, out_dir)
    for file in [
        *Path(data_dir).rglob("part-*"),
        *Path(out_dir, "live/lifecycles/states").rglob("part-*"),
    ]:
        file.write_text("Made unreadable by the test.")
    append_rows(data_dir, "order_commands", log[1:])

    consumer = LifecycleConsumer(Warehouse(spark, out_dir), Export(spark, data_dir))
    query = consumer.start(
        Export(spark, data_dir).stream("order_commands"), Pace(interval="0 seconds")
    )
    query.processAllAvailable()
    query.stop()
    assert values(consumer.outbox(), "old_status", "total_amount", by="seq") == [
        ("PLACED", None),
        ("ACCEPTED", None),
        (None, 11),
    ]


def test_running_query_ingests_new_files_and_stops_when_another_query_fails(
    spark, export, out_dir, lose_commit
):
    first, second = make_event_log(placed("a"), placed("b"))
    data_dir = export(event_log=[first])
    warehouse = Warehouse(spark, out_dir)
    kitchen = KitchenConsumer(warehouse)
    interval_trigger = Pace(interval="1 second")
    kitchen_query = kitchen.start(
        Export(spark, data_dir).stream("event_log"), interval_trigger
    )
    kitchen_query.processAllAvailable()
    append_rows(data_dir, "event_log", [second])
    for _ in range(2):  # A trigger already in progress may have missed the new file.
        kitchen_query.processAllAvailable()

    lose_commit("live/billing/bills")
    failing_query = BillingConsumer(warehouse).start(
        Export(spark, data_dir).stream("event_log"), interval_trigger
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        await_all(kitchen_query, failing_query)
    assert not kitchen_query.isActive
    assert kitchen.added().count() == 2


def test_each_bill_is_published_once_across_batches(spark, out_dir):
    log = make_event_log(
        placed("a"), placed("a", total_amount="1"), placed("b"), placed("b")
    )
    warehouse = Warehouse(spark, out_dir)
    billing = BillingConsumer(warehouse)
    for batch_id, batch in [(0, log[1:2]), (1, log[2:]), (1, log[2:]), (2, log[:1])]:
        billing.process(make_df(spark, "event_log", batch), batch_id)
    assert values(warehouse.topic(BILL_TOPIC).read(), "msg_key") == values(
        billing.bills(), "id"
    )
    assert billing.bills().count() == 2
    published_df = events.decode(warehouse.topic(BILL_TOPIC).read(), BILL_GENERATED)
    assert values(published_df, "bill_id", "total_amount") == values(
        billing.bills(), "id", "total_amount"
    )


def test_late_original_order_event_corrects_or_retracts_published_bill(
    spark, export, out_dir, lose_commit
):
    amounts = [("a", "10.00"), ("b", "99999999"), ("a", "99.00"), ("b", "1")]
    log = make_event_log(
        *[placed(name, total_amount=amount) for name, amount in amounts]
    )
    data_dir = export(event_log=log[2:])
    jobs.stream_bills(spark, data_dir, out_dir)
    append_rows(data_dir, "event_log", log[:2])
    lose_commit("topics/bill.events/commit=1")
    with pytest.raises(StreamingQueryException):
        jobs.stream_bills(spark, data_dir, out_dir)
    jobs.stream_bills(spark, data_dir, out_dir)
    published_df = events.decode(
        Warehouse(spark, out_dir).topic(BILL_TOPIC).read(), BILL_GENERATED
    )
    assert values(published_df, "order_id", "total_amount") == [(uid("a"), 11)]


def test_malformed_message_is_dead_lettered_regardless_of_event_type(
    spark, export, out_dir
):
    # The variants of this payload are intentionally malformed.
    update = json.dumps(moved("a", "READY", 0))
    log = make_event_log(
        update, update[:-1], f"[{update}]", update.replace('"READY"', "7")
    )
    jobs.stream_tickets(spark, export(event_log=log), out_dir)
    dead_letters_df = KitchenConsumer(Warehouse(spark, out_dir)).dead_letters.read()
    assert values(dead_letters_df, "reason", by="seq") == [
        "BAD_JSON",
        "NO_TYPE",
        "BAD_FIELDS",
    ]


def test_new_orders_and_exact_redeliveries_do_not_read_stored_rows(
    spark, export, out_dir, monkeypatch
):
    log = make_event_log(placed("a"), placed("a"), placed("order of t"), placed("b"))
    data_dir = export(event_log=log[:1], kitchen_tickets=[rows.ticket("t")])
    jobs.stream_tickets(spark, data_dir, out_dir)
    append_rows(data_dir, "event_log", log[1:])
    kitchen = KitchenConsumer(Warehouse(spark, out_dir))
    with monkeypatch.context() as patch:
        patch.setattr(kitchen.rows, "read", None)
        await_all(kitchen.start(Export(spark, data_dir).stream("event_log")))
    assert values(kitchen.added(), "seq") == [1, 4]


def test_consumer_reads_and_parses_each_message_once(spark, export, out_dir):
    source = Export(
        spark,
        export(event_log=make_event_log(placed("a"), moved("a", "READY", 1), "{oops")),
    )
    query = AnalyticsConsumer(Warehouse(spark, out_dir)).start(
        source.stream("event_log", keeps_running=True)
    )
    await_all(query)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_late_command_retracts_invalidated_messages(spark, export, out_dir):
    log = rows.with_seq_numbers(
        rows.command("ticket_status", "t", new_status="READY"),
        rows.command("pay", "a", payment_method="cash"),
        rows.command("ticket_status", "t", new_status="DELIVERED_TO_SERVICE", ts=at(0)),
        rows.command("pay", "a", payment_method="upi", ts=at(0)),
    )
    tables = {
        "kitchen_tickets": [rows.ticket("t", "IN_PROGRESS")],
        "bills": [rows.bill("a")],
    }
    data_dir = export(
        order_commands=log[:2], user_accounts=[rows.user("guest")], **tables
    )
    warehouse = Warehouse(spark, out_dir)

    def run_and_get_published_seqs() -> list:
        jobs.stream_lifecycles(spark, data_dir, out_dir)
        notices = LifecycleConsumer(warehouse, Export(spark, data_dir)).notices
        return [
            values(t.read(), "seq")
            for t in (
                warehouse.topic(ORDER_TOPIC),
                warehouse.topic(BILL_TOPIC),
                notices,
            )
        ]

    assert run_and_get_published_seqs() == [[1], [2], [1]]
    append_rows(data_dir, "order_commands", log[2:])
    assert run_and_get_published_seqs() == [[3], [4], []]
    platform = Platform(spark, data_dir, out_dir)
    assert values(platform.current("kitchen_tickets"), "status") == [
        "DELIVERED_TO_SERVICE"
    ]
    requests = platform.requests("order_commands")
    assert values(
        platform.find("bills", requests, order_id="target_id"),
        "payment_method",
        "paid_at",
    ) == [("upi", at(0))]


def test_archive_stores_all_messages_unchanged_and_supports_replay(
    spark, messy_dir, out_dir
):
    jobs.stream_event_archive(spark, messy_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    archive = EventArchive(warehouse)
    log_df = Export(spark, messy_dir).read("event_log")
    assert values(archive.read(), *log_df.columns) == values(log_df, *log_df.columns)
    assert list(
        Path(archive.path).glob("topic=order.events/day=2025-01-01/*.snappy.parquet")
    )

    kitchen = KitchenConsumer(warehouse)
    await_all(kitchen.start(archive.replay()))
    assert kitchen.added().count() == events.get_placed_orders(log_df).count()
