"""Exact product co-occurrence counts and frequent itemsets, for baskets of any size.

`items` has one row per basket (`order_id`) and product. It is read several times, so it should be
materialised. Products below the minimum support are pruned before candidates are generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import (
    append_rows,
    flag_matches,
    find_hot_keys,
    salted_join,
)
from tillhouse.operators.ordered import top_n_rows
from tillhouse.operators.repeating import repartition_for_explode
from tillhouse.sources.scratch import stage

BLOCK_PRODUCTS = 500

_PAIR_COLUMNS = ("product_a", "product_b", "baskets_a", "baskets_b")


def baskets_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(count("*").alias("baskets"))


def frequent_pairs(
    items: DataFrame, min_baskets: int, block_size: int = BLOCK_PRODUCTS
) -> DataFrame:
    """Return pairs (`product_a` < `product_b`) in at least `min_baskets` baskets, with pair and product basket counts.

    Pairs are generated in blocks of about `block_size` products and partially aggregated before the
    shuffle. Prefix filtering avoids most pair generation for larger baskets: each product defers its
    `min_baskets` - 1 largest oversized baskets. A frequent pair must co-occur in at least one non-deferred
    basket, so the deferred baskets only need a lookup for the candidate pairs found elsewhere.
    """
    products = stage(baskets_per_product(items).filter(col("baskets") >= min_baskets))
    hot_products = find_hot_keys(products, "product_id", "baskets")
    frequent_items = salted_join(
        items, products, ["product_id"], "left_semi", hot_products
    )
    basket_sizes = items.groupBy("order_id").agg(count("*").alias("size"))
    oversized_baskets = stage(basket_sizes.filter(col("size") > block_size))
    if oversized_baskets.isEmpty():
        pairs = _count_in_whole_baskets(frequent_items).filter(
            col("pair_baskets") >= min_baskets
        )
        return _join_pair_products(pairs, products, hot_products).select(
            *_PAIR_COLUMNS, "pair_baskets"
        )

    hot_orders = find_hot_keys(oversized_baskets, "order_id", "size")
    regular_items = salted_join(
        frequent_items, oversized_baskets, ["order_id"], "left_anti", hot_orders
    )
    oversized_items = stage(
        salted_join(frequent_items, oversized_baskets, ["order_id"], hot=hot_orders)
    )
    products = stage(
        products.join(
            _select_largest_baskets(oversized_items, min_baskets - 1),
            "product_id",
            "left",
        )
    )
    with_deferred_baskets = salted_join(
        oversized_items, products, ["product_id"], hot=hot_products
    )
    prefix_items = with_deferred_baskets.filter("NOT array_contains(aside, order_id)")
    candidate_pairs = (
        append_rows(
            _count_in_whole_baskets(regular_items),
            _count_in_blocks(prefix_items, block_size),
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
    )
    return _add_deferred_basket_counts(
        _join_pair_products(candidate_pairs, products, hot_products),
        oversized_items,
        min_baskets,
    )


def _pairs_in_whole_baskets(items: DataFrame) -> DataFrame:
    return (
        items.groupBy("order_id")
        .agg(sort_array(collect_list("product_id")).alias("products"))
        .selectExpr(
            "order_id", "products", "posexplode(products) AS (place, product_b)"
        )
        .selectExpr(
            "order_id", "explode(slice(products, 1, place)) AS product_a", "product_b"
        )
    )


def _count_in_whole_baskets(items: DataFrame) -> DataFrame:
    return (
        _pairs_in_whole_baskets(items)
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("pair_baskets"))
    )


def _count_in_blocks(items: DataFrame, block_size: int) -> DataFrame:
    """Count pairs by splitting each basket into blocks by product hash, with one group per pair of blocks."""
    num_blocks = ceil(col("size") / block_size)
    block_assignments = items.select(
        "order_id",
        "product_id",
        pmod(xxhash64("product_id"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    ).selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
    return (
        repartition_for_explode(block_assignments, "order_id", "low", "high")
        .groupBy("order_id", "low", "high")
        .agg(
            expr("collect_list(product_id) FILTER (WHERE block = low)").alias(
                "low_products"
            ),
            expr("collect_list(product_id) FILTER (WHERE block = high)").alias(
                "high_products"
            ),
        )
        .selectExpr(
            "low = high AS same_block", "explode(low_products) AS one", "high_products"
        )
        .selectExpr("same_block", "one", "explode(high_products) AS another")
        .filter("NOT same_block OR one < another")
        .groupBy(
            least("one", "another").alias("product_a"),
            greatest("one", "another").alias("product_b"),
        )
        .agg(count("*").alias("pair_baskets"))
    )


def _select_largest_baskets(oversized_items: DataFrame, limit: int) -> DataFrame:
    """Return each product's `limit` largest baskets (`aside`) and whether it has other oversized ones (`has_more`)."""
    ranked = top_n_rows(
        oversized_items, ["product_id"], [desc("size"), "order_id"], limit + 1, "place"
    )
    return ranked.groupBy("product_id").agg(
        collect_list(when(col("place") <= limit, col("order_id"))).alias("aside"),
        (F.max("place") > limit).alias("has_more"),
    )


def _join_pair_products(
    pairs: DataFrame, products: DataFrame, hot_products: list
) -> DataFrame:
    for side in "ab":
        column_mapping = {
            name: f"{name.removesuffix('_id')}_{side}" for name in products.columns
        }
        pairs = salted_join(
            pairs,
            products.withColumnsRenamed(column_mapping),
            [f"product_{side}"],
            hot=hot_products,
        )
    return pairs


def _add_deferred_basket_counts(
    pairs: DataFrame, oversized_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add deferred baskets to the pair counts. Those deferred by both products count directly; the rest need a lookup."""

    def build_lookup_keys(side: str, other_side: str) -> Column:
        baskets = expr(
            f"if(has_more_{other_side}, array_except(aside_{side}, aside_{other_side}), array())"
        )
        product = col(f"product_{other_side}").alias("product_id")
        return transform(
            baskets, lambda basket: struct(basket.alias("order_id"), product)
        )

    confirmed_count = col("pair_baskets") + zero_if_null(
        array_size(array_intersect("aside_a", "aside_b"))
    )
    lookups = (
        pairs.select(
            *_PAIR_COLUMNS,
            confirmed_count.alias("known"),
            concat(build_lookup_keys("a", "b"), build_lookup_keys("b", "a")).alias(
                "open"
            ),
        )
        .filter(col("known") + zero_if_null(array_size("open")) >= min_baskets)
        .select(*_PAIR_COLUMNS, "known", inline_outer("open"))
    )
    return (
        flag_matches(lookups, oversized_items, ["order_id", "product_id"], "is_shared")
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("known") + count_if("is_shared")).alias("pair_baskets"))
        .filter(col("pair_baskets") >= min_baskets)
    )


def frequent_sets(
    items: DataFrame, min_baskets: int, max_size: int, block_size: int = BLOCK_PRODUCTS
) -> DataFrame:
    """Return frequent itemsets of 2 to `max_size` products as sorted arrays, with their support count (`baskets`).

    Itemsets grow one product at a time, as in Eclat: each candidate is the union of two frequent itemsets with
    the same parent. Each level therefore reuses `frequent_pairs`, treating the previous level's itemsets as
    products and each (order, parent) combination as a basket. Row size stays bounded by the block size.
    FP-growth is avoided because it has no itemset size limit and would enumerate every subset of a few bulk orders.
    """
    frequent_products = baskets_per_product(items).filter(col("baskets") >= min_baskets)
    itemsets = _assign_itemset_ids(
        frequent_products.select(
            "product_id", array("product_id").alias("products"), "baskets"
        )
    )
    encoded_items = salted_join(
        items,
        itemsets,
        ["product_id"],
        hot=find_hot_keys(itemsets, "product_id", "baskets"),
    )
    level_items = encoded_items.selectExpr("order_id", "code AS product_id")
    levels = []
    for _ in range(2, max_size + 1):
        level_items = stage(level_items)
        hot_itemsets = find_hot_keys(itemsets, "code", "baskets")
        pairs = frequent_pairs(level_items, min_baskets, block_size)
        pairs = _join_pair_products(
            pairs, itemsets.selectExpr("code AS product_id", "products"), hot_itemsets
        )
        union_expr = "array_sort(array_union(products_a, products_b)) AS products"
        itemsets = _assign_itemset_ids(
            pairs.selectExpr(
                "product_a", "product_b", union_expr, "pair_baskets AS baskets"
            )
        )
        levels.append(itemsets.select("products", "baskets"))
        if itemsets.isEmpty():
            break
        occurrences = _find_pair_occurrences(
            level_items,
            itemsets.select("product_a", "product_b", "code"),
            block_size,
            hot_itemsets,
        )
        level_items = occurrences.selectExpr(
            "concat(order_id, ':', product_a) AS order_id", "code AS product_id"
        )
    return append_rows(*levels)


def _assign_itemset_ids(itemsets: DataFrame) -> DataFrame:
    """Assign each itemset a unique id (`code`) and materialise the result."""
    return stage(itemsets.withColumn("code", monotonically_increasing_id()))


def _find_pair_occurrences(
    items: DataFrame, pairs: DataFrame, block_size: int, hot_products: list
) -> DataFrame:
    """Return the baskets in which each of the `pairs` occurs.

    Pairs are enumerated directly for regular baskets. Items in oversized baskets are joined to `pairs` instead,
    so the cost scales with the number of frequent pairs rather than quadratically with basket size.
    """
    oversized_baskets = stage(
        items.groupBy("order_id").count().filter(col("count") > block_size)
    )
    hot_orders = find_hot_keys(oversized_baskets, "order_id", "count")
    regular_items, oversized_items = (
        salted_join(items, oversized_baskets, ["order_id"], how, hot_orders)
        for how in ("anti", "semi")
    )
    regular_matches = salted_join(
        _pairs_in_whole_baskets(regular_items),
        pairs,
        ["product_a", "product_b"],
        hot=hot_products,
    )
    candidates = salted_join(
        oversized_items.withColumnRenamed("product_id", "product_a"),
        pairs,
        ["product_a"],
        hot=hot_products,
    )
    product_b_items = oversized_items.withColumnRenamed("product_id", "product_b")
    return regular_matches.unionByName(
        candidates.join(product_b_items, ["order_id", "product_b"], "semi")
    )
