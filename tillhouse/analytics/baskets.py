"""Market basket analysis. A basket is the set of products on a cleaned order's valid lines."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, size, try_divide

from tillhouse.analytics.products import product_lines
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.cooccurrence import frequent_pairs, frequent_sets
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import salted_join
from tillhouse.schemas import ORDER_KEY, SNAPSHOT_COLUMN, Snapshot
from tillhouse.sources.scratch import checkpoint, stage


def basket_items(sales: Snapshot) -> DataFrame:
    """Materialize one row per basket and product."""
    # Keep the full join key until after `distinct` so it can reuse the join's partitioning.
    return stage(
        product_lines(sales)
        .select(*ORDER_KEY, "product_id")
        .distinct()
        .drop(SNAPSHOT_COLUMN)
    )


def count_baskets(items: DataFrame) -> int:
    """Count the distinct baskets in `items`."""
    return items.select("order_id").distinct().count()


def basket_pairs(sales: Snapshot, min_baskets: int = 5) -> DataFrame:
    """Return product pairs in at least `min_baskets` baskets, with confidence in both directions and lift."""
    items = basket_items(sales)
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("pair_baskets", "baskets_a", "baskets_b")
    )
    return frequent_pairs(items, min_baskets).select(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count * count_baskets(items) / (count_a * count_b)).alias("lift"),
    )


def frequent_product_sets(
    sales: Snapshot,
    min_baskets: int = 5,
    min_support: Decimal = Decimal("0.0005"),
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets that meet both the `min_baskets` and `min_support` thresholds."""
    items = basket_items(sales)
    basket_count = count_baskets(items)
    itemsets = frequent_sets(
        items, max(min_baskets, math.ceil(min_support * basket_count)), max_size
    )
    support = try_divide("baskets", lit(basket_count))
    return itemsets.select(
        "products",
        size("products").alias("set_size"),
        "baskets",
        support.alias("support"),
    )


def product_families(
    sales: Snapshot, min_baskets: int = 3, min_jaccard: Decimal = Decimal("0.1")
) -> DataFrame:
    """Group products into families using the connected components of the co-purchase graph.

    An edge requires at least `min_baskets` shared baskets and a Jaccard similarity of at least
    `min_jaccard`. A product with no edges forms its own family.
    """
    items = basket_items(sales)
    union_count = expr("baskets_a + baskets_b - pair_baskets")
    pairs = frequent_pairs(items, min_baskets).filter(
        col("pair_baskets") >= union_count * min_jaccard
    )
    edges = checkpoint(pairs.select("product_a", "product_b"))

    components = connected_components(edges, "product_a", "product_b").toDF(
        "product_id", "family_id"
    )
    family_sizes = components.groupBy("family_id").agg(count("*").alias("family_size"))
    degrees = (
        edges.selectExpr("explode(array(product_a, product_b)) AS product_id")
        .groupBy("product_id")
        .count()
    )
    connected_products = salted_join(components, family_sizes, ["family_id"]).join(
        degrees, "product_id"
    )
    products = items.select("product_id").distinct()
    return products.join(connected_products, "product_id", "left").select(
        "product_id",
        coalesce("family_id", "product_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
        zero_if_null("count").alias("link_count"),
    )
