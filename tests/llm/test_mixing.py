from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from platewise.llm import frames
from platewise.llm.inputs import rotating_weights
from platewise.llm.mixing import mix_sources, plan_mix, allocate_targets
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

WEIGHTS = {"hot": 1, "books": 6, "code": 3, "rare": 5, None: 2}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    counts = {
        "hot": 900,
        "books": 300,
        "code": 400,
        "rare": 5,
        "unwanted": 50,
        None: 100,
    }
    rows = [
        ("w " * int(rng.lognormvariate(4, 1)), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows += (
        [("same " * 60, "hot")] * 900
        + [("w " * 100_000, "hot")]
        + [(text, "code") for text in EDGE_CASE_TEXTS]
    )
    return documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], clashing=True
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.integers(0, 1000)), min_size=1, max_size=12
    )
)
def test_allocate_targets_matches_iterative_redistribution(spark, sources):
    total, capped = sum(size for _, size in sources), set()
    for _ in sources:
        remaining = total - sum(3 * sources[n][1] for n in capped)
        uncapped_weight = sum(
            weight for n, (weight, _) in enumerate(sources) if n not in capped
        )
        expected = [
            3 * size if n in capped else remaining * weight / uncapped_weight
            for n, (weight, size) in enumerate(sources)
        ]
        capped |= {n for n, (_, size) in enumerate(sources) if expected[n] > 3 * size}
    rows = ", ".join(
        f"({n}, {weight}D, {3 * size}L)" for n, (weight, size) in enumerate(sources)
    )
    targets_df = allocate_targets(
        spark.sql(f"SELECT * FROM VALUES {rows} AS sources(number, weight, ceiling)"),
        total,
    )
    assert [row.target for row in sorted(targets_df.collect())] == pytest.approx(
        expected
    )


def test_plan_mix_handles_high_cardinality_sources(spark):
    text_expr = "repeat('w ', int(1 + id % 200000 % 7 * 3 + id DIV 200000)) AS text"
    docs = spark.range(400_000).selectExpr(
        "id AS doc_id", text_expr, "string(id % 200000) AS source"
    )
    agg_exprs = (
        "sum(rate * size) AS expected",
        "max(target) AS target",
        "sum(size) AS size",
    )
    source_stats_df = (
        plan_mix(docs, rotating_weights).groupBy("source").agg(*map(expr, agg_exprs))
    )
    check_exprs = (
        "count(*)",
        "sum(target) / sum(size)",
        "max(target / size)",
        "max(abs(expected / target - 1))",
    )
    assert source_stats_df.selectExpr(*check_exprs).first() == pytest.approx(
        (200_000, 1, 3, 0), abs=1e-6
    )


def test_rejects_infinite_weights(spark):
    with pytest.raises(ValueError, match="Weights"):
        plan_mix(documents(spark, [(1, "w", "a")]), {"a": math.inf})


@pytest.mark.parametrize("by_length", [True, False])
def test_sampling_rates_meet_targets_with_bounded_rounding_error(docs, by_length):
    plan = plan_mix(docs, WEIGHTS, budget=0.4, by_length=by_length).collect()
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        0.4 * sum(r.size for r in plan)
    )
    for source in [*WEIGHTS, "unwanted"]:
        rows = [row for row in plan if row.source == source]
        assert rows[0].source_size == sum(row.size for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-6
        )
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        tilts = [
            math.log(r.rate) / (r.size if by_length else 1)
            for r in rows
            if r.size and 1e-200 < r.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert {row.copies for row in plan if row.source == "rare"} == {3}
    assert {row.copies for row in plan if row.source == "unwanted"} == {0}


@pytest.mark.parametrize("by_length", [True, False])
def test_short_documents_offset_rounding_error_of_long_documents(spark, by_length):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(4, 1.2)), f"s{doc_id % 20}")
        for doc_id in range(800)
    ]
    plan = plan_mix(
        documents(spark, rows), rotating_weights, by_length=by_length
    ).collect()
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.copies * row.size
    assert dict(sampled_sizes) == pytest.approx(
        {row.source: row.target for row in plan}, rel=0.01
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in plan
    )


def test_mix_matches_plan_after_repartition_with_broadcast_disabled(docs, monkeypatch):
    expected_copies = Counter(
        {row.doc_id: row.copies for row in plan_mix(docs, WEIGHTS, 0.4).collect()}
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    mixed_df = mix_sources(docs.repartition(5), WEIGHTS, 0.4)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
    assert corpus.has_clashing_columns(mixed_df.take(5))


def test_assigns_weights_in_code_point_order_nulls_last_and_allows_duplicate_rows(
    spark,
):
    rows = [
        (None, "w " * 90, source)
        for source in ("b", None, "🙂", "B", "\uffee")
        for _ in range(2)
    ]
    plan = plan_mix(documents(spark, rows), rotating_weights).collect()
    assert len(plan) == len(rows)
    assert {row.source: row.target for row in plan} == {
        "B": 100,
        "b": 200,
        "\uffee": 300,
        "🙂": 100,
        None: 200,
    }
    assert mix_sources(documents(spark, rows), rotating_weights).count() == sum(
        row.copies for row in plan
    )


def test_handles_empty_input_and_null_text(spark):
    assert mix_sources(documents(spark, []), rotating_weights).collect() == []
    (row,) = plan_mix(documents(spark, [(1, None, "a")]), rotating_weights).collect()
    assert (row.size, row.source_size, row.target, row.copies) == (0, 0, 0, 1)
