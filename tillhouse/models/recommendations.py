"""Recommend products that a customer has not purchased yet but is likely to.

A product's score is its overall popularity plus its basket association with the customer's past purchases.
Without an association, only the most popular products can rank highest, so scoring just the popular and
associated candidates gives the exact top N without a cross join of customers and products.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, lit, try_divide

from tillhouse.analytics.baskets import count_baskets
from tillhouse.functions.months import order_date
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.joins import (
    append_rows,
    flag_matches,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tillhouse.operators.marts import filter_known_products, lines_with_orders
from tillhouse.operators.ordered import top_n_rows, with_row_number
from tillhouse.operators.repeating import repeat_rows
from tillhouse.schemas import ORDER_KEY, SNAPSHOT_COLUMN, Snapshot, Table
from tillhouse.sources.scratch import checkpoint, stage

RECOMMENDATIONS = Table(
    "product_recommendations",
    {
        SNAPSHOT_COLUMN: "date",
        "customer_id": "string",
        "slot": "int",
        "product_id": "string",
    },
    (SNAPSHOT_COLUMN, "customer_id", "slot"),
    "gold/product_recommendations",
)

_TOP_SELLERS_LIMIT = 200
_PURCHASE_KEY = ["customer_id", "product_id"]


class AssociationParams(NamedTuple):
    """Association rule thresholds: minimum support (`min_baskets`) and confidence above the base rate (`min_pull`).

    Confidence is smoothed by assuming `prior_baskets` extra baskets that contain the source but not the target.
    """

    min_baskets: int = 3
    min_pull: float = 0.05
    prior_baskets: int = 5


class HitCounts(NamedTuple):
    """Counts of customers who later bought a product new to them, and of those with a hit under each strategy."""

    testable_customers: int
    recommended: int
    best_sellers: int


def purchases(sales: Snapshot, holdout_start: date) -> DataFrame:
    """Materialize one row per order and product, with its customer and an `is_training` flag."""
    lines = lines_with_orders(filter_known_products(sales), "customer_id", "order_ts")
    return stage(
        lines.select(
            *ORDER_KEY,
            *_PURCHASE_KEY,
            (order_date() < holdout_start).alias("is_training"),
        ).distinct()
    )


@dataclass(frozen=True)
class Recommender:
    """Model returned by `fit_recommender`. `best_sellers` holds the most popular unpurchased products per customer."""

    slots: int
    bought: DataFrame
    customers: DataFrame
    pulls: DataFrame
    best_sellers: DataFrame
    busy_customers: list[str]
    common_products: list[str]

    def recommend(self) -> DataFrame:
        """Return each customer's highest-scoring unpurchased products, ranked by a 1-based `slot`."""
        history = salted_join(
            self.bought, self.customers, ["customer_id"], hot=self.busy_customers
        )
        history = history.withColumnRenamed("product_id", "source")
        # Divide by sqrt(purchases) so that association scores grow sublinearly with history length.
        candidates = salted_join(
            history, self.pulls, ["source"], hot=self.common_products
        ).selectExpr(
            *_PURCHASE_KEY, "popularity", "pull * times / sqrt(purchases) AS pull"
        )
        scored = (
            append_rows(candidates, self.best_sellers, self.bought)
            .groupBy(*_PURCHASE_KEY)
            .agg(
                expr("round(max(popularity) + coalesce(sum(pull), 0), 12) AS score"),
                F.max("times").alias("times"),
            )
            .filter("times IS NULL")
        )
        top_products = top_n_rows(
            scored, ["customer_id"], [desc("score"), "product_id"], self.slots, "slot"
        )
        return top_products.select("customer_id", "slot", "product_id")

    def hits(
        self, recommendations: DataFrame, holdout_purchases: DataFrame
    ) -> HitCounts:
        """Evaluate materialized recommendations and the best-seller baseline on known customers' holdout purchases."""
        known_customer_purchases = salted_join(
            holdout_purchases,
            self.customers,
            ["customer_id"],
            "left_semi",
            self.busy_customers,
        )
        new_purchases = (
            known_customer_purchases.select(*_PURCHASE_KEY)
            .distinct()
            .join(self.bought, _PURCHASE_KEY, "left_anti")
        )
        new_purchases = flag_matches(
            new_purchases, recommendations, _PURCHASE_KEY, "recommended"
        )
        new_purchases = flag_matches(
            new_purchases, self.best_sellers, _PURCHASE_KEY, "popular"
        )
        customer_hits = new_purchases.groupBy("customer_id").agg(
            bool_or("recommended").alias("recommended"),
            bool_or("popular").alias("popular"),
        )
        return HitCounts(
            *customer_hits.selectExpr(
                "count(*)", "count_if(recommended)", "count_if(popular)"
            ).first()
        )


def fit_recommender(
    train_df: DataFrame, top_n: int = 5, params: AssociationParams = AssociationParams()
) -> Recommender:
    """Fit a recommender on rows from `purchases`."""
    purchase_counts = checkpoint(
        train_df.groupBy(*_PURCHASE_KEY).agg(count("*").alias("times"))
    )
    customers = stage(
        purchase_counts.groupBy("customer_id").agg(
            count("*").alias("products"), F.sum("times").alias("purchases")
        )
    )
    popularity = purchase_counts.groupBy("product_id").agg(
        try_divide(count("*"), lit(customers.count())).alias("popularity")
    )
    ranked_products = stage(
        with_row_number(popularity, [desc("popularity"), "product_id"], "place")
    )
    associations = stage(
        lookup_join(
            _compute_associations(train_df, params),
            ranked_products.drop("place"),
            ["product_id"],
        )
    )
    best_sellers = checkpoint(
        _top_unpurchased_products(purchase_counts, customers, ranked_products, top_n)
    )
    hot_keys = find_hot_keys(customers, "customer_id", "purchases"), find_hot_keys(
        purchase_counts, "product_id", "times"
    )
    return Recommender(
        top_n, purchase_counts, customers, associations, best_sellers, *hot_keys
    )


def _compute_associations(train_df: DataFrame, params: AssociationParams) -> DataFrame:
    """Compute the increase in the probability that a basket contains `product_id`, given that it contains `source`."""
    bidirectional_expr = "stack(2, product_a, baskets_a, product_b, baskets_b, product_b, baskets_b, product_a, baskets_a)"
    strength_expr = f"pair_baskets / (source_baskets + {params.prior_baskets}) - try_divide(baskets, {count_baskets(train_df)})"
    return (
        frequent_pairs(train_df, params.min_baskets)
        .selectExpr(
            "pair_baskets",
            f"{bidirectional_expr} AS (source, source_baskets, product_id, baskets)",
        )
        .selectExpr("source", "product_id", f"{strength_expr} AS pull")
        .filter(col("pull") >= params.min_pull)
    )


def _top_unpurchased_products(
    purchase_counts: DataFrame,
    customers: DataFrame,
    ranked_products: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return the `top_n` most popular products that each customer has not purchased.

    For a customer who has purchased k products, only the first k + `top_n` ranks need to be checked.
    """
    search_depths = customers.select(
        "customer_id", (col("products") + top_n).alias("depth")
    )
    # Nearly every customer joins to the top ranks, so treat them as hot keys and replicate them to all tasks.
    candidates = salted_join(
        repeat_rows(search_depths, "depth", "place"),
        ranked_products,
        ["place"],
        hot=range(1, _TOP_SELLERS_LIMIT + 1),
    )
    unpurchased = candidates.join(purchase_counts, _PURCHASE_KEY, "left_anti")
    return top_n_rows(unpurchased, ["customer_id"], ["place"], top_n, "slot").select(
        *_PURCHASE_KEY, "popularity"
    )
