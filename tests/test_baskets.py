"""Test co-occurrence counts and connected components against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.builders import make_df, collect_sorted_rows
from tillhouse.operators.cooccurrence import frequent_pairs, frequent_sets
from tillhouse.operators.graph import connected_components

ITEMS_SCHEMA = {"order_id": "string", "product_id": "string"}


def random_baskets(seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    products = [f"P{i}" for i in range(40)]
    weights = [1 / (rank + 1) for rank in range(40)]
    return [
        sorted(set(rng.choices(products, weights, k=size)))
        for size in [1, 2, 3, 5] * 20 + [20, 20, 30, 30, 40, 60, 90, 200]
    ]


def make_items_df(spark, baskets):
    return make_df(
        spark,
        ITEMS_SCHEMA,
        [(f"B{i}", product) for i, basket in enumerate(baskets) for product in basket],
    )


def brute_force(baskets, sizes, min_baskets):
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize(
    ("min_baskets", "block_products"), [(3, 500), (1, 6), (3, 6), (5, 4)]
)
def test_frequent_pairs_match_brute_force_across_block_sizes(
    spark, min_baskets, block_products
):
    baskets = random_baskets(min_baskets)
    item_counts = brute_force(baskets, [1], 1)
    expected = [
        (a, b, item_counts[(a,)], item_counts[(b,)], count)
        for (a, b), count in brute_force(baskets, [2], min_baskets).items()
    ]
    assert collect_sorted_rows(
        frequent_pairs(make_items_df(spark, baskets), min_baskets, block_products)
    ) == sorted(expected)


def test_counts_oversized_baskets_without_enumerating_pairs(spark):
    """Every product is frequent, so enumerating pairs in the oversized baskets would produce five billion rows."""
    skewed_df = spark.range(50_000).selectExpr(
        "explode(array('G1', 'G2', 'G3', 'G4', string(id))) AS order_id",
        "string(id) AS product_id",
    )
    items_df = skewed_df.union(make_items_df(spark, [["7", "8"]]))
    assert collect_sorted_rows(frequent_pairs(items_df, 5)) == [("7", "8", 6, 6, 5)]


def test_finds_itemsets_in_oversized_basket_without_enumerating_pairs(
    spark, many_partitions
):
    """Each of the 20,000 products is in a pair that reaches minimum support only if the oversized basket is counted."""
    items_df = spark.range(20_000).selectExpr(
        "explode(array('GIANT', concat('X', id DIV 2), concat('Y', id DIV 2))) AS order_id",
        "string(id) AS product_id",
    )
    itemsets_df = frequent_sets(
        items_df.union(make_items_df(spark, [["0", "2", "4"]] * 2)), 3, 4
    )
    pairs = [sorted([str(i), str(i + 1)]) for i in range(0, 20_000, 2)]
    expected = [*pairs, ["0", "2"], ["0", "4"], ["2", "4"], ["0", "2", "4"]]
    assert collect_sorted_rows(itemsets_df) == [
        (products, 3) for products in sorted(expected)
    ]


@pytest.mark.parametrize(
    ("min_baskets", "max_size", "block_products"), [(5, 4, 8), (7, 5, 500)]
)
def test_frequent_itemsets_match_brute_force(
    spark, min_baskets, max_size, block_products
):
    baskets = random_baskets(max_size)
    actual = frequent_sets(
        make_items_df(spark, baskets), min_baskets, max_size, block_products
    ).collect()
    expected = brute_force(baskets, range(2, max_size + 1), min_baskets)
    assert sorted((tuple(row.products), row.baskets) for row in actual) == sorted(
        expected.items()
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(8)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:380]
    cycle = nodes[380:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(cycle + cycle),
    ]
    components_df = connected_components(
        make_df(spark, {"a": "int", "b": "int"}, edges), "a", "b"
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )
