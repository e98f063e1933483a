"""Test sales reports built from the event log and from stored fact tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platewise.plans.analytics import facts, reports
from platewise.streaming.jobs import stream_facts
from tests.comparison import assert_matches_statement
from tests.rows import make_event_log, moved, placed, uid, values

SALES_REPORTS = [
    "top_foods",
    "restaurant_top_foods",
    "revenue_summary",
    "revenue_by_restaurant",
    "orders_by_status",
]


@pytest.fixture(scope="module")
def stored_facts(spark, messy_dir, tmp_path_factory) -> str:
    facts_dir = str(tmp_path_factory.mktemp("facts"))
    for job in (facts.order_versions, facts.order_item_facts, stream_facts):
        job(spark, messy_dir, facts_dir)
    return facts_dir


def test_reports_handle_out_of_order_and_duplicate_events(spark, export):
    bistro = {"restaurant_id": uid("bistro")}
    events = [
        placed("a", ("pizza", 2, "12.99"), ("soda", 1, "4.50")),
        placed("b", ("curry", 1, "10.25"), **bistro),
        placed("c", ("soda", 3, "4.50"), **bistro),
        moved("a", "READY", 1),
        moved("a", "DELIVERED_TO_SERVICE", 2),
        moved("b", "CANCELLED", 1),
    ]
    data_dir = export(event_log=make_event_log(*reversed(events), *events))

    assert values(
        reports.top_foods(spark, data_dir, limit=2),
        "position",
        "food_name",
        "total_revenue",
    ) == [
        (1, "soda", Decimal("18.00")),
        (2, "pizza", Decimal("25.98")),
    ]
    assert tuple(reports.revenue_summary(spark, data_dir).first()) == (
        Decimal("54.23"),
        3,
        Decimal("18.076667"),
    )
    statuses = values(
        reports.orders_by_status(spark, data_dir), "status", by="position"
    )
    assert statuses == ["CANCELLED", "DELIVERED_TO_SERVICE", "PENDING"]
    top_foods_df = reports.restaurant_top_foods(spark, data_dir, **bistro)
    assert values(top_foods_df, "position", "food_name", "total_quantity") == [
        (1, "soda", 3),
        (2, "curry", 1),
    ]


@pytest.mark.parametrize("source", ["backfill", "live"])
@pytest.mark.parametrize("name", SALES_REPORTS)
def test_reports_from_stored_facts_and_event_log_match(
    spark, messy_dir, stored_facts, name, source
):
    assert_matches_statement(
        getattr(reports, name)(spark, stored_facts, facts_from=source), name, messy_dir
    )


def test_date_range_prunes_month_partitions(spark, stored_facts, capsys):
    day = date(2024, 12, 31)
    reports.revenue_by_restaurant(
        spark, stored_facts, day, day, facts_from="backfill"
    ).explain("formatted")
    (partition_filters,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert ">= 202412" in partition_filters and "<= 202412" in partition_filters


def test_order_facts_are_partitioned_by_month_and_sorted_by_restaurant_time_and_id(
    stored_facts,
):
    files = list(Path(stored_facts).glob("**/order_facts/commit=0/month=*/*.parquet"))
    assert files
    for file in files:
        records = (
            pq.ParquetFile(file)
            .read(["restaurant_id", "created_at", "order_id"])
            .to_pylist()
        )
        assert {f"month={row['created_at']:%Y%m}" for row in records} == {
            file.parent.name
        }
        assert records == sorted(records, key=lambda row: tuple(row.values()))


def test_incremental_daily_revenue_is_idempotent(spark, messy_dir, out_dir):
    facts.incremental_daily_revenue(spark, messy_dir, out_dir)
    rerun_df = facts.incremental_daily_revenue(spark, messy_dir, out_dir)
    assert_matches_statement(rerun_df, "incremental_daily_revenue", messy_dir)
