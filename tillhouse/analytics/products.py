"""Product-level sales analytics. Window partitions by product hold one row per day or month."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    inline,
    lag,
    lit,
    unix_date,
    when,
)

from tillhouse import rules
from tillhouse.functions.conditions import is_false_or_null, first_matching_condition
from tillhouse.functions.money import line_net, line_totals, total
from tillhouse.functions.months import month_number, order_date
from tillhouse.functions.sketches import lane
from tillhouse.operators.cleaning import remove_orphans
from tillhouse.operators.marts import filter_known_products, lines_with_orders
from tillhouse.operators.ordered import with_dense_rank, with_running_aggregates
from tillhouse.schemas import MONTH_COLUMNS, NET_REVENUE_TYPE, Snapshot
from tillhouse.sources.scratch import checkpoint

# With this many counters, the frequent-items sketch's count error is below 0.05% of the total.
_MAX_TRACKED_PRODUCTS = 12_000


def product_lines(sales: Snapshot) -> DataFrame:
    """Return the order lines that have a known product and a matching order."""
    return remove_orphans(filter_known_products(sales).lines, sales.orders)


def rolling_sales(sales: Snapshot) -> DataFrame:
    """Return daily sales per product, with rolling totals over the trailing 7 and 28 calendar days."""

    def rolling_sum(column: str, days: int) -> Column:
        return F.sum(column).over(
            Window.partitionBy("product_id").orderBy("day_no").rangeBetween(1 - days, 0)
        )

    daily_sales = (
        lines_with_orders(filter_known_products(sales), "order_ts")
        .groupBy("product_id", order_date().alias("order_date"))
        .agg(*line_totals())
        .withColumn("day_no", unix_date("order_date"))
    )
    return daily_sales.select(
        "product_id",
        "order_date",
        "items_sold",
        "net_revenue",
        rolling_sum("items_sold", 7).alias("items_7d"),
        rolling_sum("items_sold", 28).alias("items_28d"),
        rolling_sum("net_revenue", 28).cast(NET_REVENUE_TYPE).alias("net_28d"),
    )


def rank_movement(
    product_months: DataFrame, top_n: int = rules.TOP_PRODUCT_RANKS
) -> DataFrame:
    """Return each product's monthly rank, its previous calendar month's rank, and its streak in the `top_n`."""
    totals = checkpoint(
        product_months.select("product_id", *MONTH_COLUMNS, "items_sold", "net_revenue")
    )
    ranked = with_dense_rank(
        totals, MONTH_COLUMNS, "net_revenue", "rank_by_net_revenue"
    ).withColumn("month_no", month_number())
    product_window = Window.partitionBy("product_id").orderBy("month_no")
    month = col("month_no")
    rank = col("rank_by_net_revenue")
    previous_rank = when(
        lag(month).over(product_window) == month - 1, lag(rank).over(product_window)
    )
    streak_start = F.max(
        when(is_false_or_null(col("previous_rank") <= top_n), month)
    ).over(product_window)
    return (
        ranked.withColumn("previous_rank", previous_rank)
        .withColumn(
            "top_ten_streak", when(rank <= top_n, month - streak_start + 1).otherwise(0)
        )
        .drop("month_no")
    )


def abc_classes(
    sales: Snapshot,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Assign each product an ABC class from the cumulative net revenue share of higher-ranked products."""
    totals = checkpoint(
        product_lines(sales)
        .groupBy("product_id")
        .agg(total(line_net(), NET_REVENUE_TYPE).alias("net_revenue"))
    )
    grand_total = totals.agg(F.sum("net_revenue")).scalar()
    net_before = col("net_before")
    class_conditions = {
        "A": net_before < grand_total * a_share,
        "B": net_before < grand_total * b_share,
        "C": lit(True),
    }
    running_sums = {"products_before": lit(1), "net_before": "net_revenue"}
    return with_running_aggregates(
        totals, [desc("net_revenue"), "product_id"], sums=running_sums
    ).select(
        "product_id",
        "net_revenue",
        (col("products_before") + 1).alias("sales_position"),
        (net_before + col("net_revenue"))
        .cast(NET_REVENUE_TYPE)
        .alias("cumulative_net"),
        first_matching_condition(class_conditions).alias("abc_class"),
    )


def best_sellers(sales: Snapshot, min_share: float = 0.0015) -> DataFrame:
    """Return products whose estimated units are at least `min_share` of total units.

    Estimates are within 0.05% of that total. Tasks hold and shuffle fixed-size sketches regardless of
    product cardinality. Spark's sketch does not support weighted counts, so each quantity is decomposed
    into powers of two, with a separate sketch per power.
    """
    quantity_bits = (
        product_lines(sales)
        .selectExpr(
            "product_id",
            "quantity",
            "explode(sequence(0, length(bin(quantity)) - 1)) AS power",
        )
        .filter("getbit(quantity, power) = 1")
    )
    sketches = checkpoint(
        quantity_bits.select("*", lane())
        .groupBy("lane", expr("shiftleft(1L, power)").alias("weight"))
        .agg(
            count("*").alias("lines"),
            expr(
                f"approx_top_k(product_id, {_MAX_TRACKED_PRODUCTS}, {_MAX_TRACKED_PRODUCTS})"
            ).alias("frequent"),
        )
    )
    return (
        sketches.select("weight", inline("frequent"))
        .groupBy(col("item").alias("product_id"))
        .agg(expr("sum(weight * count)").alias("estimated_units"))
        .withColumn("total_units", sketches.selectExpr("sum(weight * lines)").scalar())
        .filter(col("estimated_units") >= col("total_units") * min_share)
    )
