"""Tests for basket analysis, restaurant markets and approximate aggregates against brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

from platewise.operators import baskets
from platewise.plans.analytics import insights
from platewise.sources.export import Export
from tests.comparison import assert_matches_statement
from tests.rows import at, order, order_item, uid, values


def test_itemset_counts_are_exact_across_basket_sizes(spark, export):
    rng = random.Random(1)
    sizes = [*rng.choices(range(1, 6), k=120), 18, 18, 20, 22]
    items = [
        order_item(f"order{number}", f"food{food}")
        for number, size in enumerate(sizes)
        for food in rng.sample(range(8 if size < 6 else 24), size)
    ]
    orders = [order(f"order{n}", restaurant_id=uid(n < 40)) for n in range(len(sizes))]
    data_dir = export(
        order_items=[*items, items[0] | {"id": "repeated line"}], food_orders=orders
    )

    basket_items_df = baskets.get_distinct_basket_items(
        Export(spark, data_dir).read("order_items")
    )
    assert_matches_statement(
        baskets.find_top_food_pairs(basket_items_df, 5, tile_size=4),
        "foods_ordered_together",
        data_dir,
    )
    itemsets_df = insights.frequent_food_sets(spark, data_dir)
    assert set(values(itemsets_df, "set_size")) == {2, 3, 4}
    assert_matches_statement(itemsets_df, "frequent_food_sets", data_dir)


def test_counts_full_catalog_basket_without_generating_all_pairs(spark):
    num_foods = 100_000
    basket_items_df = spark.range(num_foods).selectExpr(
        "explode(array('everything', string(id div 2))) AS order_id",
        "string(id) AS food_id",
    )
    pairs_df = baskets.find_top_food_pairs(basket_items_df, 5)
    assert values(pairs_df, "position", "pair_orders") == [(1, 2)] * num_foods


def test_markets_match_brute_force_connected_components(spark, export):
    rng = random.Random(2)
    chain_edges = [
        (f"link{n}", f"chain{n + step:03}") for n in range(60) for step in (0, 1)
    ]
    star_edges = [("office", f"spoke{n}") for n in range(30)]
    random_edges = [
        (f"guest{rng.randrange(40)}", f"place{rng.randrange(40)}") for _ in range(900)
    ]
    edge_counts = Counter(
        (chain_edges + star_edges) * 3 + random_edges + [("passer-by", "lonely")] * 2
    )
    orders = [
        order(str(n), user_id=user, restaurant_id=restaurant)
        for n, (user, restaurant) in enumerate(edge_counts.elements())
    ]

    frequent_edges = [edge for edge, count in edge_counts.items() if count >= 3]
    markets = {restaurant: {restaurant} for _, restaurant in edge_counts}
    for (user, restaurant), (other_user, other_restaurant) in product(
        frequent_edges, frequent_edges
    ):
        if user == other_user:
            merged = markets[restaurant] | markets[other_restaurant]
            markets |= dict.fromkeys(merged, merged)
    degrees = Counter(restaurant for _, restaurant in frequent_edges)
    expected = sorted(
        (restaurant, min(market), len(market), degrees[restaurant])
        for restaurant, market in markets.items()
    )

    markets_df = insights.restaurant_markets(spark, export(food_orders=orders))
    assert values(markets_df, *markets_df.columns) == expected


def test_approx_distinct_customers_and_quantiles_are_within_error_bounds(spark, export):
    rng = random.Random(3)
    orders = [
        order(
            str(n),
            user_id=rng.choice(["", *[str(rng.randrange(30_000))] * 9]),
            restaurant_id=str(int(rng.paretovariate(1))),
            total_amount=Decimal(int(rng.lognormvariate(7, 2)) % 10**10) / 100,
            created_at=at(rng.choice([-1e-6, 0])),
        )
        for n in range(40_000)
    ]
    data_dir = export(food_orders=orders)
    groups = defaultdict(list)
    for row in orders:
        for key in product(
            [row["restaurant_id"], "ALL"], [int(f"{row['created_at']:%Y%m}"), 0]
        ):
            groups[key].append(row)

    estimates = insights.approx_distinct_customers(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for restaurant, month, order_count, approx_customers in estimates:
        exact_customers = len({row["user_id"] for row in groups[restaurant, month]})
        assert order_count == len(groups[restaurant, month])
        assert abs(approx_customers - exact_customers) <= 0.03 * exact_customers

    for restaurant, count, *quantiles in insights.approx_order_value_quantiles(
        spark, data_dir
    ).collect():
        amounts = [row["total_amount"] for row in groups[restaurant, 0]]
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (probability + 0.005) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (probability - 0.005) * count
            )


def test_finds_frequent_foods_when_cardinality_exceeds_sketch_capacity(spark, export):
    counts = {"hot": 20_000, "on the line": 300, "too rare": 239}
    food_ids = [
        *Counter(counts).elements(),
        *map(str, range(60_000 - sum(counts.values()))),
    ]
    random.Random(4).shuffle(food_ids)
    item = order_item("a", "b")
    top_foods_df = insights.approx_top_foods(
        spark, export(order_items=[item | {"food_id": food_id} for food_id in food_ids])
    )
    assert values(top_foods_df, "food_id", "total_lines") == [
        ("hot", 60_000),
        ("on the line", 60_000),
    ]
    assert all(
        abs(row.estimated_lines - counts[row.food_id]) <= 60
        for row in top_foods_df.collect()
    )
