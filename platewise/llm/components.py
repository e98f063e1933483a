"""Connected components of a document graph, each labelled with its smallest id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from platewise.operators.keyed import join_skewed
from platewise.session import materialize


def find_connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every id connected to a smaller one through the given pairs.

    Each iteration attaches every node to its smallest neighbour, redirects the node's other edges there and
    applies pointer jumping (after Liu and Tarjan, 2019), until every component is a star. The edge count never
    grows and no task collects a node's adjacency list, so one huge component is distributed like many small ones.
    """
    edges = _canonicalize_edges(id_pairs, *map(col, id_pairs.columns), moved=lit(True))
    while edges.filter("moved").count():
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        edges_with_parents = join_skewed(edges.drop("moved"), parents, "node")
        edges_with_parents = join_skewed(
            edges_with_parents, parents.toDF("target", "onward"), "target", "left"
        )
        is_parent_edge = col("target") == col("parent")
        edges = _canonicalize_edges(
            edges_with_parents,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("onward", "target"),
            moved=~is_parent_edge | isnotnull("onward"),
        )
    return edges.select(
        col("node").alias("doc_id"), col("target").alias("component_id")
    )


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Drop self-loops, direct each edge from the larger id to the smaller, and deduplicate."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("target")
    return materialize(
        df.filter(src != dst).groupBy(*endpoints).agg(bool_or(moved).alias("moved"))
    )
