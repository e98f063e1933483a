"""Tests that a bucketed table reads and rewrites only the buckets containing the given keys."""

from __future__ import annotations

from pathlib import Path

import pytest

from platewise.operators import keyed
from platewise.sources.buckets import BUCKET_BYTES_SETTING, MIN_BUCKETS, BucketedTable
from platewise.sources.warehouse import Warehouse
from tests.rows import values


def numbers(spark, start: int, end: int, amount: int = 0):
    return spark.range(start, end).selectExpr("string(id) AS id", f"{amount} AS amount")


def count_written_buckets(table: BucketedTable) -> int:
    return len(list(Path(table.path, f"commit={table.commits()[-1]}").glob("bucket=*")))


@pytest.fixture
def table(spark, out_dir) -> BucketedTable:
    table = Warehouse(spark, out_dir).bucketed("numbers", "id", numbers(spark, 0, 100))
    table.merge(numbers(spark, 0, 0), lambda df: df)
    return table


def test_single_row_upsert_rewrites_one_bucket_and_empty_upsert_is_noop(spark, table):
    table.put(numbers(spark, 7, 8), numbers(spark, 7, 8, amount=5))
    table.put(numbers(spark, 0, 0), numbers(spark, 0, 0))
    assert table.commits() == [0, 1] and count_written_buckets(table) == 1
    assert values(table.read(), "amount") == [0] * 99 + [5]
    assert values(table.read(commit=0), "amount") == [0] * 100


def test_failed_commit_leaves_previous_snapshot_readable(spark, table, lose_commit):
    lose_commit("commit=1")
    with pytest.raises(OSError, match="stopped by the test"):
        table.put(numbers(spark, 0, 100), numbers(spark, 0, 1))
    assert table.read().count() == 100
    table.put(numbers(spark, 0, 100), numbers(spark, 0, 1))
    assert values(table.read(), "id") == ["0"]


def test_key_lookup_reads_one_bucket_without_shuffling_stored_rows(
    spark, table, capsys
):
    matched_df = table.find(spark.sql("SELECT explode(array('7', '7', NULL)) AS id"))
    assert values(matched_df, "id") == ["7"] and len(matched_df.inputFiles()) == 1
    matched_df.explain()
    table_side_plan, _ = capsys.readouterr().out.split("BroadcastExchange")
    assert "FileScan" in table_side_plan and "Exchange" not in table_side_plan


def test_key_lookup_falls_back_to_regular_join_above_broadcast_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(keyed.F, "broadcast", None)
    assert table.find(numbers(spark, 90, 200).select("id")).count() == 10


def test_table_is_rebucketed_when_buckets_exceed_target_size(spark, out_dir):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, 2000)
    table = Warehouse(session, out_dir).bucketed("numbers", "id")
    table.replace(numbers(session, 0, 1), size=0)
    table.put(numbers(session, 1, 20_000), numbers(session, 1, 20_000))
    assert count_written_buckets(table) > 4 * MIN_BUCKETS
    assert (
        table.read().count()
        == table.find(numbers(session, 0, 20_000).select("id")).count()
        == 20_000
    )
