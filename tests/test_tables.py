"""Test that warehouse tables stay consistent across failed writes and reruns."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from platewise.operators.keyed import BatchKeyFilter
from platewise.session import get_shared_dir
from platewise.sources import changes
from platewise.sources.tables import MonthPartitionedLayout
from platewise.sources.warehouse import Warehouse
from tests.rows import values


@pytest.fixture
def warehouse(spark, out_dir) -> Warehouse:
    return Warehouse(spark, out_dir)


def test_failed_write_leaves_previous_snapshot_readable(spark, warehouse):
    warehouse.snapshot("numbers").replace(spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.snapshot("numbers").replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('x')) AS id")
        )
    assert values(warehouse.snapshot("numbers").read(), "id") == [0, 1]
    assert values(warehouse.snapshot("numbers").replace(spark.range(1)), "id") == [0]


def test_reading_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        warehouse.snapshot("nowhere").read()


def test_replace_months_overwrites_only_affected_partitions(spark, warehouse):
    def write(*rows: tuple[str, str]):
        df = spark.sql(
            f"SELECT id, timestamp(ts) AS ts FROM VALUES {', '.join(map(str, rows))} AS t(id, ts)"
        )
        return warehouse.monthly("facts", MonthPartitionedLayout("ts")).replace_months(
            df
        )

    write(("kept", "2024-12-31T23:59:59Z"), ("replaced", "2025-01-01T00:00:00Z"))
    assert values(write(("new", "2025-01-20T00:00:00Z")), "id", "month") == [
        ("kept", 202412),
        ("new", 202501),
    ]


def test_append_new_skips_existing_keys(spark, warehouse):
    for start in (0, 0, 2):
        warehouse.log("numbers").append_new(spark.range(start, start + 3), "id")
    assert values(warehouse.log("numbers").read(), "id") == [0, 1, 2, 3, 4]


def test_compaction_preserves_keyed_table_contents(spark, warehouse, monkeypatch):
    monkeypatch.setattr(changes, "COMMITS_PER_MERGE", 2)
    table = warehouse.keyed("sums", "key string, total bigint", ["key"])
    batches = [("a", 1), ("b", 1), ("a", -1), ("b", 1), ("a", 1)]
    states = []
    for batch_id, (key, change) in enumerate(batches):
        for _attempt in range(2):
            table.accumulate(
                batch_id,
                spark.sql(f"SELECT '{key}' AS key, 5 AS total, {change} AS change"),
                "total",
            )
        states.append(dict(values(table.read(), "key", "total")))
    assert states == [
        {"a": 5},
        {"a": 5, "b": 5},
        {"b": 5},
        {"b": 10},
        {"a": 5, "b": 10},
    ]
    commit_dirs = {
        file.split("/sums/")[1].rpartition("/")[0] for file in table.read().inputFiles()
    }
    assert commit_dirs == {"_merged-2/commit=3", "commit=4"}


def test_updated_row_does_not_match_filter_on_old_value(spark, warehouse):
    table = warehouse.keyed("events", "id string, seq int, owner string", ["id"])
    table.keep_first(0, spark.sql("SELECT 'e' AS id, 9 AS seq, 'old' AS owner"))
    changes_df = table.keep_first(
        1, spark.sql("SELECT 'e' AS id, 2 AS seq, 'new' AS owner")
    )
    assert values(changes_df, "change", "owner") == [(-1, "old"), (1, "new")]
    assert table.read(
        BatchKeyFilter(spark.sql("SELECT 'old' AS owner"), "owner")
    ).isEmpty()


def test_out_of_order_batch_is_rejected(spark, warehouse):
    table = warehouse.keyed("numbers", "id bigint", ["id"])
    table.refresh(5, None, spark.range(1))
    with pytest.raises(ValueError, match="Batch 4"):
        table.refresh(4, None, spark.range(1))


def test_warehouse_defaults_to_shared_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse(spark).folder


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
