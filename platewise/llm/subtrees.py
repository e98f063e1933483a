"""Extend a projection forest on the executors where fitting on a bounded sample left oversized leaves.

Each oversized leaf is split by a small subtree fitted to a sample of its vectors, one level at a time.
Subtrees are stored as DataFrame rows, so the forest can be of any size. Vectors and queries are shuffled to them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from platewise.llm.projection_forest import ProjectionForest, embeddings_to_matrix
from platewise.operators.keyed import join_skewed, union_by_name, top_n_per_key
from platewise.session import stored

# A leaf is oversized when it exceeds this multiple of the target leaf size.
LEAF_OVERFLOW_FACTOR = 4
SAMPLE_ROWS = 1000
MAX_DEPTH = 7
GROUP_ROWS = 4096

_ENTRY_COLUMNS = ("vec_id", "embedding", "leaf", "detour")

# Maps a tree and a matrix of vectors to the row index, leaf and detour cost of each leaf assignment.
RoutingFunction = Callable[[ProjectionForest, np.ndarray], tuple]


@dataclass(frozen=True)
class SubtreeIndex:
    """Subtrees by level (``levels``), vector-to-leaf assignments (``filed``) and per-leaf counts (``sizes``)."""

    levels: list[DataFrame]
    filed: DataFrame
    sizes: DataFrame

    @classmethod
    def grow(cls, entries: DataFrame, leaf_rows: int, seed: int) -> SubtreeIndex:
        """Split oversized leaves until none can be split further.

        ``entries`` must have the columns ``vec_id``, ``embedding`` and ``leaf``.
        """
        levels = []
        entries = entries.withColumns(
            {"detour": lit(0.0), "parent_count": lit(None).cast("long")}
        )
        while True:
            sizes = stored(
                entries.groupBy("leaf", col("parent_count").alias("before")).count()
            )
            oversized = sizes.filter(
                f"count > {LEAF_OVERFLOW_FACTOR * leaf_rows} AND count IS DISTINCT FROM before"
            ).drop("before")
            if oversized.isEmpty():
                return cls(
                    levels,
                    entries.select("vec_id", "embedding", "leaf"),
                    sizes.drop("before"),
                )
            oversized_entries = join_skewed(entries, oversized, "leaf")
            sample = top_n_per_key(
                oversized_entries, "leaf", [xxhash64("vec_id", "leaf")], SAMPLE_ROWS
            )
            trees = sample.groupBy("leaf").applyInArrow(
                lambda rows: _fit_subtree(leaf_rows, seed, rows),
                "leaf long, count long, directions array<double>, thresholds array<double>",
            )
            levels.append(stored(trees))
            entries = stored(
                _route_into_subtrees(entries, levels[-1], _route_to_own_leaf)
            )

    def follow(self, probes: DataFrame, visits: int) -> DataFrame:
        """Continue each query's priority search into the subtrees of its selected leaves, ranked by ``detour``.

        After each level, a query keeps the ``visits`` entries with the lowest detour cost across all trees.
        """
        for trees in self.levels:
            entries = _route_into_subtrees(
                stored(probes), trees, partial(_route_to_nearest_leaves, visits)
            )
            probes = top_n_per_key(
                entries, "vec_id", ["detour", "leaf"], visits
            ).select(*_ENTRY_COLUMNS)
        return probes.drop("detour")


def _fit_subtree(leaf_rows: int, seed: int, sample: pa.Table) -> pa.Table:
    leaf = sample["leaf"][0].as_py()
    count = sample["count"][0].as_py()
    depth = min((count // leaf_rows).bit_length() - 1, MAX_DEPTH)
    tree = ProjectionForest.grow(
        embeddings_to_matrix(sample.sort_by("position")["embedding"].combine_chunks()),
        1,
        depth,
        abs(leaf) + seed,
    )
    splits = {
        "directions": [tree.directions.ravel()],
        "thresholds": [tree.thresholds.ravel()],
    }
    return pa.table({"leaf": [leaf], "count": [count], **splits})


def _route_into_subtrees(
    entries: DataFrame, trees: DataFrame, route_fn: RoutingFunction
) -> DataFrame:
    """Route entries into their leaf's subtree, if it has one. Skewed leaves are salted into multiple groups."""

    def route_group(group: pa.Table) -> pa.Table:
        is_tree = group["thresholds"].is_valid()
        splits = group.filter(is_tree)
        rows = group.filter(group["vec_id"].is_valid())
        directions, thresholds = (
            splits[name][0].values.to_numpy() for name in ("directions", "thresholds")
        )
        tree = ProjectionForest(
            directions.reshape(1, len(thresholds), -1), thresholds[None]
        )
        points = embeddings_to_matrix(rows["embedding"].combine_chunks()).reshape(
            len(rows), tree.directions.shape[2]
        )
        indices, children, costs = route_fn(tree, points)
        new_cols = {
            "child": np.int64(children),
            "further": np.float64(costs),
            "count": splits["count"].take(0 * indices),
        }
        return pa.table(
            {name: rows[name].take(indices) for name in _ENTRY_COLUMNS} | new_cols
        )

    groups = (
        entries.groupBy("leaf")
        .agg(ceil(F.count("*") / GROUP_ROWS).alias("groups"))
        .join(trees, "leaf")
    )
    joined = join_skewed(entries, groups.select("leaf", "groups"), "leaf", "left")
    salted = joined.filter(isnotnull("groups")).withColumn(
        "group", pmod(xxhash64("vec_id"), "groups")
    )
    replicated_trees = groups.withColumn(
        "group", explode(sequence(lit(0), col("groups") - 1))
    )
    schema = f"{entries.select(*_ENTRY_COLUMNS).schema.toNullable().toDDL()}, child long, further double, count long"
    routed = (
        union_by_name([salted, replicated_trees])
        .groupBy("leaf", "group")
        .applyInArrow(route_group, schema)
    )
    child_exprs = [
        "xxhash64(leaf, child) AS leaf",
        "detour + further AS detour",
        "count AS parent_count",
    ]
    return union_by_name(
        [
            routed.selectExpr("vec_id", "embedding", *child_exprs),
            joined.filter(isnull("groups")).drop("groups"),
        ]
    )


def _route_to_own_leaf(tree: ProjectionForest, points: np.ndarray) -> tuple:
    return np.arange(len(points)), tree.leaves(points)[:, 0], np.zeros(len(points))


def _route_to_nearest_leaves(
    visits: int, tree: ProjectionForest, points: np.ndarray
) -> tuple:
    entries = [
        (row, *entry)
        for row, point in enumerate(points)
        for entry in islice(tree.detours(point), visits)
    ]
    indices, children, costs = np.array(entries).reshape(-1, 3).T
    return indices.astype(np.int64), children, costs
