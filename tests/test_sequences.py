"""Test that sliced windows match standard windows while splitting hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, row_number

from platewise.operators import keyed
from platewise.operators.keyed import BatchKeyFilter, join_skewed
from platewise.operators.sequences import (
    SLICE_COLUMN,
    PreviousNonNull,
    RunningSum,
    join_as_of,
    with_running_measures,
    with_slices,
)
from tests.rows import values

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share the key "hot" and a timestamp, and a third have a null key."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('key', id % 500) END AS key",
        "timestamp_micros(if(id % 3 = 0, 1, pmod(hash(id), 900))) AS ts",
        "id AS seq",
        "if(pmod(hash(id, 1), 200) = 0, id, NULL) AS rare",
    )


def test_running_measures_match_standard_window(skewed):
    sparse_col = col("rare")
    measures = {
        "position": RunningSum(lit(1)),
        "total": RunningSum(sparse_col),
        "before": PreviousNonNull(sparse_col),
    }
    actual_df = with_running_measures(skewed, "key", ["ts", "seq"], **measures)
    window = Window.partitionBy("key").orderBy("ts", "seq")
    expected_df = skewed.withColumns(
        {
            "position": row_number().over(window),
            "total": F.sum(sparse_col).over(window),
            "before": last(sparse_col, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    assert values(actual_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_hot_keys_are_split_into_small_slices_despite_tied_timestamps(skewed):
    max_slice_size = max(
        values(
            with_slices(skewed, "key", ["ts", "seq"])
            .groupBy("key", SLICE_COLUMN)
            .count(),
            "count",
        )
    )
    assert max_slice_size < NUM_ROWS / 8


def test_non_skewed_keys_are_not_split(skewed):
    assert (
        with_slices(skewed, "seq", ["ts"]).select(SLICE_COLUMN).distinct().count() == 1
    )


def test_as_of_join_matches_brute_force_search(skewed):
    versions_df = skewed.filter("seq % 40 = 0").withColumn("version", col("seq"))
    joined_df = join_as_of(skewed, versions_df, "key", at=col("ts"), since=col("ts"))
    version_rows = values(versions_df, "ts", "seq", "key")
    joined_rows = values(joined_df, "key", "ts", "version")
    assert len(joined_rows) == NUM_ROWS
    for key, ts, version in joined_rows:
        candidates = [
            seq
            for valid_from, seq, version_key in version_rows
            if version_key == key and valid_from <= ts
        ]
        assert version == (candidates[-1] if candidates else None)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    facts_df = session.range(40_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, -1) AS key", "md5(string(id)) AS v"
    )
    counts_df = facts_df.groupBy("key").count()
    result_df = (
        join_skewed(facts_df, counts_df, "key")
        .groupBy("key")
        .agg(F.max("v"), F.max("count").alias("size"))
    )
    assert max(row.size for row in result_df.collect()) == 30_000
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("limit", "strategy"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_batch_key_filter_broadcasts_only_up_to_key_limit(
    spark, monkeypatch, capsys, limit, strategy
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    filtered_df = BatchKeyFilter(
        session.range(10).selectExpr("id % 2 + 3 AS id"), "id"
    ).pick(session.range(100))
    filtered_df.explain()
    assert strategy in capsys.readouterr().out
    assert values(filtered_df, "id") == [3, 4]
