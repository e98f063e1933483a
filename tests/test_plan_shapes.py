"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

from pathlib import Path

import pytest

from platewise.plans.analytics import facts, reports
from platewise.plans.serving import listings


@pytest.fixture
def plan_of(spark, messy_dir, capsys):
    def explain(job, **kwargs) -> str:
        job(spark, messy_dir, **kwargs).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_payload_is_parsed_once_after_predicate_pushdown(plan_of):
    plan = plan_of(reports.top_foods)
    assert plan.count("from_json(") == 1
    assert (
        "EqualTo(topic,order.events)" in plan
        and "StringContains(payload,order.placed)" in plan
    )
    assert "ReadSchema: struct<seq:bigint,topic:string,payload:string>" in plan


def test_latest_orders_scans_event_log_once(plan_of):
    assert plan_of(facts.latest_orders).count("ReadSchema") == 1


def test_deduplication_and_top_n_reduce_rows_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(reports.top_foods)
    plan = plan_of(reports.restaurant_top_foods)
    assert "partial_min_by" in plan and "row_number(), 10, Partial" in plan


def test_report_prunes_unused_columns(plan_of):
    assert "min_by(items" not in plan_of(reports.revenue_summary)


def test_listing_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(user_id,someone)" in plan_of(
        listings.user_orders, user_id="someone"
    )


def test_decoded_events_are_not_auto_broadcast(spark, messy_dir, capsys):
    log_bytes = sum(
        file.stat().st_size for file in Path(messy_dir, "event_log.parquet").iterdir()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", log_bytes // 4)
    facts.latest_orders(session, messy_dir).explain()
    assert "Broadcast" not in capsys.readouterr().out
