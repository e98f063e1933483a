"""Approximate nearest neighbour search by Euclidean distance.

A random-projection forest assigns every vector to one leaf per tree. Its top levels are fitted on a bounded sample,
and the executors keep splitting until the leaves are small. Each query probes its most promising leaves, a shuffle
co-locates it with their vectors, and these candidates are reranked by exact distance.
The number of probes needed depends on the data, so the index tunes it against a brute-force search.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    dense_rank,
    exists,
    explode,
    explode_outer,
    forall,
    inline_outer,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from platewise.llm.arrays import is_run_start, expand_group_indices
from platewise.llm.projection_forest import ProjectionForest, embeddings_to_matrix
from platewise.llm.subtrees import SubtreeIndex
from platewise.operators.keyed import join_skewed, union_by_name, top_n_per_key
from platewise.session import stored

# A leaf that cannot be split below this size is salted into parts, and its queries are replicated to every part.
PART_ROWS = 4096

_QUERY_BLOCK_SIZE = 256
_MAX_BUFFERED_MATCHES = 500_000
_MATCH_DTYPE = np.dtype(
    [("query_id", np.int64), ("score", np.float64), ("vec_id", np.int64)]
)
_MATCH_SCHEMA = "query_id long, score double, vec_id long"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and tuning the index.

    Leaves hold about ``leaf_rows`` vectors, and the top splits are fitted on a sample of ``sample_rows``.
    ``tuning_queries`` of the sampled vectors are searched by brute force to find how many leaves must be probed
    to reach the target ``recall``.
    """

    trees: int = 8
    leaf_rows: int = 64
    sample_rows: int = 32_768
    tuning_queries: int = 128
    recall: float = 0.98
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact distance
    in double precision, ties go to the smaller id, and a query never matches its own id. Rows are skipped if
    the id is null or the vector is null, zero or contains a null or non-finite value. A query is only compared with
    vectors of the same dimension. Rows that share an id are deduplicated, keeping the minimum distance. An empty
    input gives an empty result.
    """
    vectors, queries, dimension = (
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        size("embedding"),
    )
    common_dims = (
        queries.select(dimension)
        .distinct()
        .intersect(vectors.select(dimension).distinct())
        .collect()
    )
    matches = [
        _search(
            vectors.filter(dimension == dim),
            queries.filter(dimension == dim),
            k,
            settings,
        )
        for (dim,) in common_dims
    ]
    return _rank_matches(
        union_by_name(
            matches or [vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)]
        ),
        k,
    )


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, settings: IndexSettings
) -> DataFrame:
    """Search vectors of a single dimension, returning a superset of each query's top ``k`` in its probed leaves."""
    vectors = stored(_cap_duplicate_vectors(vectors, k))
    forest, ground_truth, num_probes = _fit_forest(vectors, k, settings)

    @arrow_udf("array<long>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            forest.leaves(embeddings_to_matrix(embeddings)).tolist(),
            pa.list_(pa.int64()),
        )

    leaf_assignments = vectors.withColumn(
        "leaf", explode_outer(assign_leaves("embedding"))
    )
    index = SubtreeIndex.grow(leaf_assignments, settings.leaf_rows, settings.seed)
    if index.levels:
        num_probes = _retune_probe_count(
            forest, index, vectors, ground_truth, num_probes, settings.recall
        )
    _log.info("Each query visits %d leaves.", num_probes)

    part_counts = index.sizes.select(
        "leaf", ceil(col("count") / PART_ROWS).alias("parts")
    )
    salted_vectors = join_skewed(index.filed, part_counts, "leaf").withColumn(
        "part", pmod(xxhash64("vec_id"), "parts")
    )
    routed_queries = join_skewed(
        _route_queries(forest, index, queries, num_probes), part_counts, "leaf"
    )
    replicated_queries = routed_queries.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    colocated = (
        salted_vectors.withColumn("asks", lit(False))
        .unionByName(replicated_queries.withColumn("asks", lit(True)))
        .drop("parts")
        .repartition("leaf", "part")
        .sortWithinPartitions("leaf", "part", "asks")
    )
    return colocated.mapInArrow(
        lambda batches: _combine_task_matches(_rerank(batches, k), k), _MATCH_SCHEMA
    )


def _route_queries(
    forest: ProjectionForest, index: SubtreeIndex, queries: DataFrame, num_probes: int
) -> DataFrame:
    """Return one row per query and probed ``leaf``."""

    @arrow_udf("array<struct<leaf: long, detour: double>>")
    def select_probe_leaves(embeddings: pa.Array) -> pa.Array:
        probes = [
            list(islice(forest.detours(query), num_probes))
            for query in embeddings_to_matrix(embeddings)
        ]
        return pa.array(
            probes, pa.list_(pa.struct({"leaf": pa.int64(), "detour": pa.float64()}))
        )

    return index.follow(
        queries.select("*", inline_outer(select_probe_leaves("embedding"))), num_probes
    )


def _retune_probe_count(
    forest: ProjectionForest,
    index: SubtreeIndex,
    vectors: DataFrame,
    ground_truth: DataFrame,
    num_probes: int,
    recall: float,
) -> int:
    """Double the probe count tuned on the forest's top levels until it reaches the target recall in the subtrees too."""
    neighbour_leaves = stored(
        index.filed.drop("embedding").join(broadcast(ground_truth), "vec_id")
    )
    tuning_queries = stored(
        vectors.join(
            broadcast(ground_truth.selectExpr("query_id AS vec_id")), "vec_id", "semi"
        )
    )
    required_hits = recall * ground_truth.count()
    while True:
        probed_leaves = _route_queries(
            forest, index, tuning_queries, num_probes
        ).selectExpr("vec_id AS query_id", "leaf")
        if (
            neighbour_leaves.join(probed_leaves, ["query_id", "leaf"], "semi")
            .drop("leaf")
            .distinct()
            .count()
            >= required_hits
        ):
            return num_probes
        num_probes *= 2


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding.

    No split can separate identical vectors, and only these ids can ever appear in a result.
    """
    duplicate_rank = dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("place", duplicate_rank)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _fit_forest(
    vectors: DataFrame, k: int, settings: IndexSettings
) -> tuple[ProjectionForest, DataFrame, int]:
    """Return the forest's top levels, the tuning queries' true neighbours, and the probe count for the target recall."""
    sample = (
        vectors.orderBy(xxhash64("vec_id", lit(settings.seed)))
        .limit(settings.sample_rows)
        .toArrow()
    )
    ids = sample["vec_id"].to_numpy()
    points = embeddings_to_matrix(sample["embedding"].combine_chunks())
    leaves_per_tree = max(
        1, min(vectors.count() // settings.leaf_rows, len(points) // 8)
    )
    forest = ProjectionForest.grow(
        points, settings.trees, leaves_per_tree.bit_length() - 1, settings.seed
    )

    tuning_queries = _VectorBlock(
        ids[: settings.tuning_queries], points[: settings.tuning_queries]
    )
    ground_truth = stored(
        _rank_matches(
            vectors.mapInArrow(
                partial(_brute_force_search, tuning_queries, k), _MATCH_SCHEMA
            ),
            k,
        )
    )
    neighbours = vectors.join(broadcast(ground_truth), "vec_id").toArrow()
    if len(neighbours) == 0:
        return forest, ground_truth, settings.trees
    neighbour_leaves = forest.leaves(
        embeddings_to_matrix(neighbours["embedding"].combine_chunks())
    )
    query_ids = neighbours["query_id"].to_numpy()
    probe_counts = [
        num_probes
        for query_id, point in zip(tuning_queries.ids, tuning_queries.points)
        for num_probes in _count_required_probes(
            forest.nearest_leaves(point), neighbour_leaves[query_ids == query_id]
        )
    ]
    return (
        forest,
        ground_truth,
        max(
            2 * settings.trees,
            int(np.quantile(probe_counts, settings.recall, method="higher")),
        ),
    )


def _count_required_probes(leaves: Iterator[int], homes: np.ndarray) -> Iterator[int]:
    """Yield the number of probes needed to find each neighbour. ``homes`` has one row of leaves per neighbour."""
    remaining = [set(leaf_ids) for leaf_ids in homes.tolist()]
    for num_probes, leaf in enumerate(leaves, 1):
        yield from (num_probes for leaf_ids in remaining if leaf in leaf_ids)
        remaining = [leaf_ids for leaf_ids in remaining if leaf not in leaf_ids]
        if not remaining:
            return


@dataclass(frozen=True)
class _VectorBlock:
    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _VectorBlock:
        return cls(batch["vec_id"].to_numpy(), embeddings_to_matrix(batch["embedding"]))

    def nearest_to(self, queries: _VectorBlock, k: int) -> Iterator[np.ndarray]:
        """Yield a superset of each query's top ``k`` matches, with exact distances.

        A matrix product selects the candidates, allowing for rounding error, and only those are scored exactly.
        """
        squared_norms = (self.points**2).sum(axis=1)
        kth = min(k + len(self.ids) - len(np.unique(self.ids)), len(self.ids) - 1)
        for start in range(0, len(queries.ids), _QUERY_BLOCK_SIZE):
            ids, points = (
                values[start : start + _QUERY_BLOCK_SIZE]
                for values in (queries.ids, queries.points)
            )
            estimates = squared_norms - 2 * points @ self.points.T
            tolerance = 1e-12 * (squared_norms.max() + (points**2).sum(axis=1))
            thresholds = np.partition(estimates, kth)[:, kth] + tolerance
            query_idx, vector_idx = np.nonzero(
                (estimates <= thresholds[:, None]) & (ids[:, None] != self.ids)
            )
            scores = np.sqrt(
                np.cumsum((points[query_idx] - self.points[vector_idx]) ** 2, axis=1)[
                    :, -1
                ]
            )
            yield np.rec.fromarrays(
                [ids[query_idx], scores, self.ids[vector_idx]], _MATCH_DTYPE
            )


def _brute_force_search(
    queries: _VectorBlock, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _combine_task_matches(
        (
            matches
            for batch in batches
            for matches in _VectorBlock.of(batch).nearest_to(queries, k)
        ),
        k,
    )


def _rerank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[np.ndarray]:
    """Buffer the vectors of each leaf part and score them against the queries that follow in the sorted stream."""
    current_key, buffer = None, []
    for batch in batches:
        leaves, parts, is_query = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("leaf", "part", "asks")
        )
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(leaves, parts, is_query)), len(batch)]
        ):
            if (leaves[start], parts[start]) != current_key:
                current_key = (leaves[start], parts[start])
                buffer = []
            if not is_query[start]:
                buffer.append(batch[start:end])
            elif buffer:
                yield from _VectorBlock.of(pa.concat_batches(buffer)).nearest_to(
                    _VectorBlock.of(batch[start:end]), k
                )


def _combine_task_matches(
    matches: Iterator[np.ndarray], k: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's matches to each query's top ``k`` before the shuffle, in bounded memory."""
    buffer, num_buffered = [], 0
    for chunk in matches:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= _MAX_BUFFERED_MATCHES:
            yield _select_top_k(np.concatenate(buffer), k)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _select_top_k(np.concatenate(buffer), k)


def _select_top_k(matches: np.ndarray, k: int) -> pa.RecordBatch:
    matches = matches[
        np.lexsort((matches["score"], matches["vec_id"], matches["query_id"]))
    ]
    matches = matches[is_run_start(matches["query_id"], matches["vec_id"])]
    matches = matches[np.lexsort((matches["score"], matches["query_id"]))]
    _, ranks = expand_group_indices(
        np.unique(matches["query_id"], return_counts=True)[1]
    )
    return pa.record_batch(
        {name: matches[name][ranks < k] for name in _MATCH_DTYPE.names}
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    top_k = top_n_per_key(deduplicated, "query_id", ["score", "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")
