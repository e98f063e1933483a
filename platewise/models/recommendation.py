"""Recommend foods that a customer has not ordered before.

Customers tend to reorder from a few restaurants and choose the popular foods there. A food's score for
a customer is their order count at its restaurant times the food's share of that restaurant's buyers,
plus its share of all buyers, which acts as a prior worth one order. Foods are ranked once per restaurant
and once overall. Each customer is joined only to the top ``limit`` rows of a ranking plus one row per
food they have already bought from it, which avoids a cross join of customers with the full catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    sequence,
    some,
    struct,
)

from platewise.operators.keyed import join_skewed, union_by_name, top_n_per_key
from platewise.operators.sequences import with_position
from platewise.session import materialize

PURCHASE_KEY = ["user_id", "food_id"]


def build_purchase_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join each order item to its order's customer, restaurant and creation time."""
    headers = orders.selectExpr(
        "id AS order_id", "user_id", "restaurant_id", "created_at"
    )
    return join_skewed(items.select("order_id", "food_id"), headers, "order_id")


def generate_candidates(lines: DataFrame, limit: int) -> DataFrame:
    """Return scored candidate foods that each customer has not bought, guaranteed to include their top ``limit``.

    ``ranking`` is the id of the restaurant whose ranking produced the row, or null for the overall ranking.
    """
    purchases = materialize(
        lines.groupBy(*PURCHASE_KEY).agg(F.min("restaurant_id").alias("restaurant_id"))
    )
    food_stats = materialize(_compute_food_stats(purchases))
    rankings = with_position(
        _explode_rankings(food_stats), "ranking", [-col("buyers"), "food_id"], "rank"
    )

    order_counts = lines.groupBy("user_id", col("restaurant_id").alias("ranking")).agg(
        count_distinct("order_id").alias("visits")
    )
    purchased_foods = _explode_rankings(purchases.join(food_stats, "food_id")).select(
        *PURCHASE_KEY, "ranking"
    )
    candidate_ranks = (
        union_by_name([order_counts, purchased_foods])
        .groupBy("user_id", "ranking")
        .agg(
            coalesce(F.sum("visits"), lit(0)).alias("visits"),
            count("food_id").alias("owned"),
        )
        .withColumn("rank", explode(sequence(lit(1), col("owned") + limit)))
    )
    score = col("visits") * col("home_share") + col("overall_share")
    return (
        join_skewed(candidate_ranks, rankings, ["ranking", "rank"])
        .join(purchases, PURCHASE_KEY, "left_anti")
        .select(*PURCHASE_KEY, "ranking", "rank", score.alias("score"))
    )


def recommend_personalized(candidates: DataFrame, limit: int) -> DataFrame:
    """Return each customer's top ``limit`` candidates by score."""
    max_scores = candidates.groupBy(*PURCHASE_KEY).agg(F.max("score").alias("score"))
    top_candidates = top_n_per_key(
        max_scores, "user_id", [desc("score"), "food_id"], limit
    )
    return top_candidates.select("user_id", "position", "food_id", "score")


def recommend_popular(candidates: DataFrame, limit: int) -> DataFrame:
    """Return the popularity baseline: each customer's top ``limit`` candidates by overall buyer count."""
    return top_n_per_key(
        candidates.filter(isnull("ranking")), "user_id", ["rank"], limit
    )


def compute_hit_rates(
    personalized: DataFrame, popular: DataFrame, lines: DataFrame, is_training: Column
) -> DataFrame:
    """Compute the hit rates of the personalized recommendations and the popularity baseline.

    Only customers with a first-time purchase in the holdout set, of a food seen in training, are evaluated.
    """
    known_foods = lines.filter(is_training).select("food_id").distinct()
    new_purchases = (
        lines.groupBy(*PURCHASE_KEY)
        .agg(some(is_training).alias("had_it"))
        .filter("NOT had_it")
    )
    return (
        join_skewed(new_purchases, known_foods, "food_id")
        .join(
            personalized.select(*PURCHASE_KEY, lit(1).alias("hit")),
            PURCHASE_KEY,
            "left",
        )
        .join(
            popular.select(*PURCHASE_KEY, lit(1).alias("baseline_hit")),
            PURCHASE_KEY,
            "left",
        )
        .groupBy("user_id")
        .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit"))
        .selectExpr(
            "count(*) AS customers",
            "try_divide(count(hit), count(*)) AS hit_rate",
            "try_divide(count(baseline_hit), count(*)) AS baseline_hit_rate",
        )
    )


def _compute_food_stats(purchases: DataFrame) -> DataFrame:
    """Compute each food's buyer count, ``home`` (the restaurant with most of its buyers) and buyer shares."""
    foods = (
        purchases.groupBy("food_id", "restaurant_id")
        .count()
        .groupBy("food_id")
        .agg(
            F.sum("count").alias("buyers"),
            max_by("restaurant_id", struct("count", "restaurant_id")).alias("home"),
        )
    )
    restaurant_totals = foods.groupBy("home").agg(F.sum("buyers").alias("home_buyers"))
    return join_skewed(foods, restaurant_totals, "home").withColumns(
        {
            "home_share": col("buyers") / col("home_buyers"),
            "overall_share": col("buyers") / purchases.agg(count("*")).scalar(),
        }
    )


def _explode_rankings(df: DataFrame) -> DataFrame:
    return df.withColumn("ranking", explode(array("home", lit(None))))
