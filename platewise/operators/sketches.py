"""Approximate dashboard metrics from mergeable sketches, each computed in one pass with bounded memory per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from platewise.functions.times import utc_month
from platewise.operators.finance import ALL

# 2 ** 14 registers give HyperLogLog a standard error of about 0.8%.
HLL_REGISTER_BITS = 14
# The rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a food's count is below COUNT_ERROR as a fraction of all order lines.
MAX_TRACKED_FOODS = 10_000
COUNT_ERROR = 4 / MAX_TRACKED_FOODS
# Per-task sketches are first merged into this many groups so that no single task has to read them all.
MERGE_GROUPS = 256


def estimate_distinct_customers(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per restaurant and month. Totals use restaurant ALL and month 0."""
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_REGISTER_BITS)
    monthly_sketches = orders.groupBy(
        "restaurant_id", utc_month("created_at").alias("month")
    ).agg(count("*").alias("orders"), sketch.alias("sketch"))
    return (
        monthly_sketches.cube("restaurant_id", "month")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .fillna({"restaurant_id": ALL, "month": 0})
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order totals per restaurant and overall (ALL)."""
    quantiles = approx_percentile("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.rollup("restaurant_id")
        .agg(
            count("*").alias("order_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ],
        )
        .fillna({"restaurant_id": ALL})
    )


def estimate_frequent_foods(items: DataFrame, min_share: float) -> DataFrame:
    """Return every food with at least ``min_share`` of all order lines. Foods just below it may be included."""
    # Fewer than 1 / min_share foods can reach the threshold; doubling that allows for sketch error.
    num_candidates = math.ceil(2 / min_share)
    max_tracked = max(num_candidates, MAX_TRACKED_FOODS)
    sketches = items.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(food_id, {max_tracked})").alias("sketch"),
        count("*").alias("lines"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {num_candidates})"
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    return (
        sketches.groupBy(lit(ALL))
        .agg(top_k.alias("top"), F.sum("lines").alias("total_lines"))
        .select(inline("top").alias("food_id", "estimated_lines"), "total_lines")
        .filter(
            col("estimated_lines") >= col("total_lines") * (min_share - COUNT_ERROR)
        )
    )
