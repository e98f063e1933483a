"""Tests for the shuffle, storage and broadcast behavior that determines how well jobs scale."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import isnotnull, spark_partition_id

from platewise.plans.exchange.transfers import export_fact_tables
from platewise.plans.operations.schedule import _build_status_report
from platewise.plans.state import Platform
from platewise.sources.export import Export
from platewise.sources.topics import resolve_current_messages
from platewise.sources.warehouse import Warehouse
from platewise.streaming.consumer import await_all
from platewise.streaming.services import BillingConsumer
from tests.rows import make_event_log, moved, order, placed, values


@pytest.fixture
def unaided(spark):
    """Return a session with auto-broadcast and AQE disabled, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def test_null_message_ids_do_not_cause_partition_skew(unaided):
    null_id_df = unaided.range(0, 800, numPartitions=8).selectExpr(
        "id", "string(NULL)", "'ADD'", "int(NULL)"
    )
    published_df = unaided.sql(
        "VALUES (-1, 'a', 'ADD', 0), (-2, 'a', 'CORRECT', 1), (-3, 'b', 'ADD', 0), (-4, 'b', 'WITHDRAW', 1)"
    )
    current_df = resolve_current_messages(
        null_id_df.union(published_df).toDF("seq", "message_id", "action", "revision"),
        ["seq"],
    )
    assert values(current_df, "seq") == [-2, *range(800)]
    assert max(values(current_df.groupBy(spark_partition_id()).count(), "count")) <= 200


def test_append_only_records_are_not_shuffled(unaided, capsys):
    records_df = unaided.range(9).selectExpr(
        "id", "string(id)", "if(id < 0, 'CORRECT', 'ADD')", "int(id)"
    )
    current_df = resolve_current_messages(
        records_df.toDF("seq", "message_id", "action", "revision"), ["seq"]
    )
    current_df.explain()
    assert "Exchange" not in capsys.readouterr().out and values(
        current_df, "seq"
    ) == list(range(9))


def test_consumer_stores_only_required_events_and_fields(spark, export, out_dir):
    source = Export(
        spark,
        export(event_log=make_event_log(placed("a"), moved("a", "READY", 1), "{oops")),
    )
    captured = {}

    class BillingConsumerSpy(BillingConsumer):
        def take(self, batch):
            captured["seqs"] = values(batch.messages.filter(isnotnull("seq")), "seq")
            captured["fields"] = batch.arrivals(*self.kinds).columns
            super().take(batch)

    billing = BillingConsumerSpy(Warehouse(spark, out_dir))
    await_all(billing.start(source.stream("event_log")))
    assert (
        captured["seqs"] == [1, 3]
        and "items" not in captured["fields"]
        and billing.bills().count() == 1
    )
    columns = ("seq", "received_at", "topic", "msg_key", "payload")
    assert values(billing.dead_letters.read(), *columns) == values(
        source.read("event_log").filter("seq = 3"), *columns
    )


def test_export_numbers_rows_without_sort_merge_join_for_hot_key(
    unaided, export, capsys
):
    status_events = [
        moved("a", "READY" if second % 2 else "ACCEPTED", second)
        for second in range(300, 0, -1)
    ]
    exported_df = export_fact_tables(
        unaided, export(event_log=make_event_log(placed("a"), *status_events))
    )
    exported_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    numbered_rows = values(
        exported_df.filter("fact_table = 'order_facts'"), "row_no", "status"
    )
    assert numbered_rows == list(
        enumerate(["PENDING", *["READY", "ACCEPTED"] * 150], 1)
    )


def test_large_lookup_key_set_is_not_broadcast(spark, out_dir, capsys):
    ids_df = spark.range(40_000).selectExpr("string(id) AS id")
    table = Warehouse(spark, out_dir).bucketed("ids", "id")
    keys_df = ids_df.filter("id % 2 = 0")
    table.replace(ids_df, size=0)
    matched_df = table.find(keys_df)
    matched_df.explain()
    assert "Broadcast" not in capsys.readouterr().out and matched_df.count() == 20_000
    assert keys_df.subtract(table.around(keys_df)).isEmpty()


def test_status_report_does_not_broadcast_existing_ids(spark, export, capsys):
    platform = Platform(spark, export(food_orders=[order("a")]))
    table = platform.table("food_orders")
    table.replace(table.read(), size=0)
    report_df = _build_status_report(platform, "food_orders", None)
    report_df.explain()
    assert "Broadcast" not in capsys.readouterr().out and values(
        report_df, "row_count", "new_rows"
    ) == [(1, 0)]
