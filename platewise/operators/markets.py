"""Markets: groups of restaurants that are connected through shared regular customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from platewise.operators.keyed import join_skewed
from platewise.session import materialize


def find_markets(orders: DataFrame, min_orders: int) -> DataFrame:
    """Return each restaurant's market and regular customer count. A market's id is its smallest restaurant id."""
    restaurant_customers = materialize(
        orders.groupBy("restaurant_id", "user_id").agg(
            (count("*") >= min_orders).alias("is_regular")
        )
    )
    regulars = restaurant_customers.filter("is_regular")
    # Linking a customer's restaurants to a single anchor gives the same components as linking all pairs.
    anchors = regulars.groupBy("user_id").agg(F.min("restaurant_id").alias("anchor"))
    edges = join_skewed(regulars, anchors, "user_id").select("restaurant_id", "anchor")
    restaurants = materialize(
        restaurant_customers.groupBy("restaurant_id")
        .agg(count_if("is_regular").alias("regulars"))
        .join(
            connected_components(edges).toDF("restaurant_id", "component"),
            "restaurant_id",
            "left",
        )
        .withColumn("component", coalesce("component", "restaurant_id"))
    )
    markets = restaurants.groupBy("component").agg(
        F.min("restaurant_id").alias("market_id"), count("*").alias("market_size")
    )
    return join_skewed(restaurants, markets, "component").select(
        "restaurant_id", "market_id", "market_size", "regulars"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), which shrinks any graph by a
    constant factor per iteration, so even a long chain takes a logarithmic number of iterations.
    """
    remaining_edges = _deduplicate_edges(edges)
    merge_maps: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        merge_map = materialize(_choose_merge_targets(remaining_edges, len(merge_maps)))
        merge_maps.append(merge_map)
        contracted = remaining_edges.join(merge_map, "node").join(
            merge_map.toDF("neighbour", "other"), "neighbour"
        )
        remaining_edges = _deduplicate_edges(contracted.select("component", "other"))

    labels = (
        merge_maps.pop() if merge_maps else remaining_edges.toDF("node", "component")
    )
    for merge_map in reversed(merge_maps):
        resolved = merge_map.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours, salted by ``iteration``.

    On even iterations, a leaf node always merges into its only neighbour. This collapses all leaves of a
    high-degree restaurant at once, while odd iterations merge isolated pairs that would otherwise just swap labels.
    """
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    candidates = [
        struct(xxhash64(lit(iteration), endpoint), col(endpoint).alias("id"))
        for endpoint in symmetric_edges.columns
    ]
    target = F.min(least(*candidates)).id
    if iteration % 2 == 0:
        target = when(count("*") == 1, F.min("neighbour")).otherwise(target)
    return symmetric_edges.groupBy("node").agg(target.alias("component"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.select(
        least(*edges.columns).alias("node"), greatest(*edges.columns).alias("neighbour")
    )
    return materialize(normalized.filter("node != neighbour").distinct())
