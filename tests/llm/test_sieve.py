from __future__ import annotations

from collections import Counter

import pytest

from platewise.llm import sieve
from platewise.llm.sieve import MATCHED_COLUMN, bloom_filter_join, sifted


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = sifted(spark.range(200_000), spark.range(0, 200_000, 10), "id")
    match_rates = dict(
        flagged_df.selectExpr("id % 10 = 0 AS wanted", f"int({MATCHED_COLUMN})")
        .groupBy("wanted")
        .avg()
        .collect()
    )
    assert match_rates[True] == 1 and match_rates[False] < 0.02


@pytest.mark.parametrize("room", [sieve.MAX_SIEVE_BYTES, 0], ids=["roomy", "overfull"])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left"])
def test_bloom_filter_join_matches_regular_join(spark, monkeypatch, how, room):
    monkeypatch.setattr(sieve, "MAX_SIEVE_BYTES", room)
    left_df = spark.range(3000).selectExpr(
        "nullif(id DIV 2, 6) AS doc_id", "id % 3 AS part", "string(id) AS text"
    )
    right_df = spark.range(0, 90_000, 3).selectExpr(
        "nullif(id, 9) AS doc_id", "id % 2 AS part", "-id AS finding"
    )
    join_keys = ["doc_id", "part"]
    assert Counter(
        bloom_filter_join(left_df, right_df, join_keys, how).collect()
    ) == Counter(left_df.join(right_df, join_keys, how).collect())


def test_empty_bloom_filter_matches_no_rows(spark):
    assert (
        sifted(spark.range(100), spark.range(0), "id").filter(MATCHED_COLUMN).isEmpty()
    )
