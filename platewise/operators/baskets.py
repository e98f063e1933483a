"""Market basket analysis of foods ordered together. Results are exact and include baskets of every size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    some,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platewise.operators.keyed import join_skewed, union_by_name, top_n_per_key
from platewise.session import materialize

TILE_SIZE = 128


def get_distinct_basket_items(items: DataFrame) -> DataFrame:
    """Return the distinct (``order_id``, ``food_id``) pairs."""
    return items.select("order_id", "food_id").distinct()


def find_top_food_pairs(
    basket_items: DataFrame, limit: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each food's top ``limit`` co-occurring foods (at least two shared baskets), with confidence and lift."""
    basket_items = materialize(basket_items)
    basket_sizes = basket_items.groupBy("order_id").agg(count("*").alias("size"))
    food_stats = materialize(
        join_skewed(basket_items, basket_sizes, "order_id")
        .groupBy("food_id")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "order_id")).alias("largest"),
        )
    )
    directed_pairs = _find_frequent_pairs(
        basket_items, food_stats, tile_size
    ).selectExpr(
        "stack(2, one, other, other, one) AS (food_id, partner_id)", "pair_orders"
    )
    top_pairs = top_n_per_key(
        directed_pairs, "food_id", [desc("pair_orders"), "partner_id"], limit
    )
    partner_stats = food_stats.selectExpr(
        "food_id AS partner_id", "baskets AS partner_baskets"
    )
    confidence = col("pair_orders") / col("baskets")
    partner_support = col("partner_baskets") / basket_sizes.agg(count("*")).scalar()
    return (
        top_pairs.join(food_stats, "food_id")
        .join(partner_stats, "partner_id")
        .select(
            "food_id",
            "position",
            "partner_id",
            "pair_orders",
            confidence.alias("confidence"),
            (confidence / partner_support).alias("lift"),
        )
    )


def find_frequent_itemsets(
    basket_items: DataFrame, max_size: int, min_support: int, min_percent: int
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` foods that meet both support thresholds, per ``restaurant_id``.

    Itemsets are extended one food at a time, as in pattern growth. Each basket is projected onto the
    frequent extensions of the current prefix and identical suffixes are merged, so even a very large
    basket only generates candidates that extend itemsets already known to be frequent.
    """
    basket_items = materialize(basket_items)
    basket_counts = basket_items.groupBy("restaurant_id").agg(
        count_distinct("order_id").alias("basket_count")
    )
    support = col("support")
    is_frequent = (support >= min_support) & (
        support * 100 >= col("basket_count") * min_percent
    )
    item_counts = basket_items.groupBy("restaurant_id", "food_id").agg(
        count("*").alias("support")
    )
    frequent_items = join_skewed(item_counts, basket_counts, "restaurant_id").filter(
        is_frequent
    )
    projected_baskets = (
        join_skewed(basket_items, frequent_items, ["restaurant_id", "food_id"])
        .groupBy("restaurant_id", "basket_count", "order_id")
        .agg(sort_array(collect_list("food_id")).alias("rest"))
        .withColumns({"chosen": array().cast("array<string>"), "weight": lit(1)})
    )
    prefix_key = ["restaurant_id", "basket_count", "chosen"]
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        projected_baskets = materialize(_extend_itemsets(projected_baskets))
        extensions = materialize(
            projected_baskets.select(
                *prefix_key, "weight", explode("rest").alias("food_id")
            )
            .groupBy(*prefix_key, "food_id")
            .agg(F.sum("weight").alias("support"))
            .filter(is_frequent)
        )
        itemsets_by_size.append(extensions.withColumn("set_size", lit(size)))
        extensions_by_prefix = extensions.groupBy(*prefix_key).agg(
            collect_list("food_id").alias("followers")
        )
        projected_baskets = join_skewed(
            projected_baskets, extensions_by_prefix, prefix_key
        ).withColumn("rest", sort_array(array_intersect("rest", "followers")))
    food_ids = concat_ws(",", "chosen", "food_id").alias("food_ids")
    return union_by_name(itemsets_by_size).select(
        "restaurant_id", food_ids, "set_size", "support", "basket_count"
    )


def _extend_itemsets(projected_baskets: DataFrame) -> DataFrame:
    """Extend the prefix ``chosen`` with each food in ``rest``, keeping the foods after it as the new suffix."""
    return (
        projected_baskets.select("*", posexplode("rest").alias("index", "food_id"))
        .filter(col("index") + 1 < F.size("rest"))
        .groupBy(
            "restaurant_id",
            "basket_count",
            concat("chosen", array("food_id")).alias("chosen"),
            F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _find_frequent_pairs(
    basket_items: DataFrame, food_stats: DataFrame, tile_size: int
) -> DataFrame:
    """Find the food id pairs ``one < other`` that share at least two baskets, counted in ``pair_orders``.

    Uses prefix filtering: each food is excluded from its largest basket, so a single huge basket generates
    no pairs. A pair can lose at most one shared basket, the smaller of the two foods' largest baskets. Every
    recurring pair is therefore still generated as a candidate, and one lookup corrects its count.
    """
    filtered_items = materialize(
        basket_items.join(food_stats, "food_id")
        .filter("order_id != largest.order_id")
        .select("order_id", struct("food_id", "largest").alias("food"))
    )
    candidate_counts = (
        _generate_candidate_pairs(filtered_items, tile_size)
        .groupBy("one", "other")
        .count()
    )
    pairs_to_verify = candidate_counts.selectExpr(
        "one.food_id AS one",
        "other.food_id AS other",
        "count",
        "least(one.largest, other.largest).order_id AS order_id",
        "if(one.largest < other.largest, other.food_id, one.food_id) AS food_id",
    )
    pair_orders = col("count") + coalesce("missed", lit(0))
    return (
        pairs_to_verify.join(
            basket_items.withColumn("missed", lit(1)), ["order_id", "food_id"], "left"
        )
        .select("one", "other", pair_orders.alias("pair_orders"))
        .filter("pair_orders >= 2")
    )


def _generate_candidate_pairs(filtered_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate each basket's candidate pairs ``one < other`` in tiles of about ``tile_size`` items per side."""
    band_counts = filtered_items.groupBy("order_id").agg(
        ceil(count("*") / tile_size).alias("bands")
    )
    band = col("band")
    other_band = col("other_band")
    tiles = (
        join_skewed(filtered_items, band_counts, "order_id")
        .withColumn("band", pmod(xxhash64("food.food_id"), col("bands")))
        .withColumn("other_band", explode(sequence(lit(0), col("bands") - 1)))
        .groupBy("order_id", least(band, other_band), greatest(band, other_band))
        .agg(
            collect_list(when(band <= other_band, col("food"))).alias("across"),
            collect_list(when(band >= other_band, col("food"))).alias("down"),
            some(band == other_band).alias("is_diagonal"),
        )
    )
    return (
        tiles.select("down", "is_diagonal", explode("across").alias("a"))
        .select("a", "is_diagonal", explode("down").alias("b"))
        .filter("NOT is_diagonal OR a.food_id < b.food_id")
        .select(least("a", "b").alias("one"), greatest("a", "b").alias("other"))
    )
