from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm import neighbours, subtrees
from platewise.llm.neighbours import IndexSettings, find_nearest_neighbours
from platewise.llm.projection_forest import ProjectionForest
from tests.llm import corpus


def embeddings(spark, rows):
    return corpus.table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows
    )


def generate_point_sets():
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(4000, 24))
    clustered = 8 * rng.normal(size=(40, 24))[rng.integers(40, size=4000)] + scattered
    skewed = np.where(np.arange(4000)[:, None] % 3 == 0, scattered[0], scattered)
    return {"scattered": scattered, "clustered": clustered, "hot": skewed}


@pytest.mark.parametrize(
    ("shape", "sample_rows"),
    [*[(shape, 1000) for shape in generate_point_sets()], ("clustered", 16)],
)
def test_meets_recall_target_and_ranks_by_exact_distance(
    spark, monkeypatch, shape, sample_rows
):
    monkeypatch.setattr(neighbours, "PART_ROWS", 50)
    points = generate_point_sets()[shape].astype(np.float32).astype(np.float64)
    vectors = embeddings(spark, enumerate(points.tolist()))
    result_df = find_nearest_neighbours(
        vectors,
        vectors.filter("vec_id % 100 = 0"),
        10,
        IndexSettings(sample_rows=sample_rows),
    )
    rows = result_df.orderBy("query_id", "rank").collect()
    hits = 0
    for query_id in range(0, len(points), 100):
        top_k, distances = [r for r in rows if r.query_id == query_id], np.linalg.norm(
            points - points[query_id], axis=1
        )
        assert [row.rank for row in top_k] == list(range(1, 11))
        assert [row.score for row in top_k] == pytest.approx(
            [distances[row.vec_id] for row in top_k], rel=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (row.score, row.vec_id))
        distances[query_id] = math.inf
        hits += len(
            {row.vec_id for row in top_k}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert hits / len(rows) >= 0.9


def test_splits_oversized_leaves_recursively_unless_vectors_are_identical(
    spark, monkeypatch
):
    monkeypatch.setattr(subtrees, "MAX_DEPTH", 4)
    monkeypatch.setattr(subtrees, "GROUP_ROWS", 500)
    distinct_df = embeddings(
        spark, enumerate(generate_point_sets()["clustered"].tolist())
    ).selectExpr("*", "0L AS leaf")
    identical_df = embeddings(spark, [(-1, [1.0] * 24)] * 100).selectExpr(
        "*", "1L AS leaf"
    )
    index = subtrees.SubtreeIndex.grow(
        distinct_df.union(identical_df), leaf_rows=16, seed=0
    )
    *leaf_sizes, unsplit_size = sorted(
        row["count"] for row in index.filed.groupBy("leaf").count().collect()
    )
    assert (
        len(index.levels) == 2
        and sum(leaf_sizes) == 4000
        and max(leaf_sizes) <= 2 * 16
        and unsplit_size == 100
    )


def test_query_matches_vectors_of_same_dimension(spark):
    vectors = embeddings(
        spark, enumerate([[1, 1], [1, 2], [5, 5], [1, 1, 1], [1, 1, 3]])
    )
    result_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id IN (0, 3)"), k=1
    )
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, 1, 1), (3, 1, 4, 2)]


def test_nearest_leaves_starts_with_query_leaves_and_visits_each_leaf_once():
    points = generate_point_sets()["scattered"]
    forest = ProjectionForest.grow(points, trees=4, depth=5, seed=1)
    visited = list(forest.nearest_leaves(points[7]))
    assert visited[:4] == forest.leaves(points[7:8])[0].tolist()
    assert sorted(visited) == list(range(4 * 32))
    assert set(np.bincount(forest.leaves(points).ravel())) == {125}


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark, tiny_batches):
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
    ]
    valid_rows = [
        (0, [1, 1]),
        (3, [1, 2]),
        (2, [2, 1]),
        (2, [2, 1]),
        (1, [1, 1]),
        (4, [4, 5]),
        (4, [9, 9]),
    ]
    vectors = embeddings(
        spark, [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1, 1])]
    )
    vectors = vectors.selectExpr("*", "1 AS leaf", "2 AS score")
    result_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id NOT BETWEEN 1 AND 4")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 0),
        (0, 2, 2, 1),
        (0, 3, 3, 1),
        (0, 4, 4, 5),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_no_neighbours_returns_empty_result(spark, rows):
    result_df = find_nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows)
    )
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
