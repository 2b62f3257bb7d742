"""Price analytics: median prices, outliers, inflation and discount response."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    struct,
)

from tillhouse.analytics.products import product_lines
from tillhouse.functions.literals import lookup_by_key
from tillhouse.functions.money import sum_columns
from tillhouse.functions.months import month_number, year_and_month
from tillhouse.operators.joins import find_hot_keys, lookup_join, salted_join
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.schemas import MONTH_COLUMNS, ORDER_KEY, Snapshot
from tillhouse.sources.scratch import checkpoint, stage


def median_prices(sales: Snapshot) -> DataFrame:
    """Compute each product's exact `median_price` and its line count, `product_lines`.

    The median is derived from cumulative line counts per price, so no single task has to hold
    all the lines, or even all the distinct prices, of a high-volume product.
    """
    price_counts = checkpoint(
        product_lines(sales)
        .groupBy("product_id", "unit_price")
        .agg(count("*").alias("lines"))
    )
    product_counts = stage(
        price_counts.groupBy("product_id").agg(F.sum("lines").alias("product_lines"))
    )
    cumulative_counts = with_running_aggregates(
        price_counts, ["unit_price"], ["product_id"], sums={"cheaper": "lines"}
    )
    return (
        lookup_join(cumulative_counts, product_counts, ["product_id"])
        .filter(
            "2 * cheaper <= product_lines AND product_lines <= 2 * (cheaper + lines)"
        )
        .groupBy("product_id", "product_lines")
        .agg(
            expr(
                "CAST((min(unit_price) + max(unit_price)) / 2 AS decimal(13,3)) AS median_price"
            )
        )
    )


def price_outliers(sales: Snapshot, factor: int = 3) -> DataFrame:
    """Return cleaned lines priced above `median * factor` or below `median / factor` for their product."""
    price = col("unit_price")
    median = col("median_price")
    medians = stage(median_prices(sales))
    hot_keys = find_hot_keys(medians, "product_id", "product_lines")
    lines_with_median = salted_join(sales.lines, medians, ["product_id"], hot=hot_keys)
    outliers = lines_with_median.filter(
        (price > median * factor) | (price * factor < median)
    )
    return lookup_join(outliers, sales.orders, ORDER_KEY, "left_semi").select(
        "order_id",
        "line_id",
        "product_id",
        "quantity",
        "unit_price",
        "median_price",
        "product_lines",
    )


def price_index(product_months: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute a Geary-Khamis price index normalized to a mean of 1, and gross revenue at constant prices.

    Base prices and monthly indexes are estimated alternately, which handles products that are not
    sold every month. Each product's months are collected into one row up front, so an iteration
    shuffles only one partial sum per month and task.
    """
    month_struct = struct(
        month_number().alias("month_no"), "items_sold", "gross_revenue"
    )
    products = checkpoint(
        product_months.groupBy("product_id").agg(
            collect_list(month_struct).alias("months"), *sum_columns("items_sold")
        )
    )
    monthly_revenue = (
        products.select(inline("months"))
        .groupBy("month_no")
        .agg(*sum_columns("gross_revenue"))
    )

    gross_by_month = {
        row.month_no: float(row.gross_revenue) for row in monthly_revenue.collect()
    }
    index_by_month = dict.fromkeys(gross_by_month, 1.0)
    for _ in range(iterations):
        base_price_revenue = (
            products.select(
                _base_price_expr(index_by_month).alias("base_price"), "months"
            )
            .select("base_price", inline("months"))
            .groupBy("month_no")
            .agg(expr("sum(base_price * items_sold)"))
        )
        index_by_month = {
            month_no: gross_by_month[month_no] / revenue
            for month_no, revenue in base_price_revenue.collect()
        }

    mean_index = fmean(index_by_month.values()) if index_by_month else 1.0
    normalized_index = lookup_by_key(col("month_no"), index_by_month) / mean_index
    return monthly_revenue.withColumns(year_and_month("month_no")).select(
        *MONTH_COLUMNS,
        "gross_revenue",
        normalized_index.alias("price_index"),
        (col("gross_revenue") / normalized_index).alias("real_revenue"),
    )


def _base_price_expr(index_by_month: dict[int, float]) -> Column:
    """Return a product's base price: deflated gross revenue across all months divided by units sold."""

    def add_deflated_revenue(acc: Column, month: Column) -> Column:
        return acc + month.gross_revenue / lookup_by_key(month.month_no, index_by_month)

    return aggregate("months", lit(0.0), add_deflated_revenue) / col("items_sold")


def discount_response(sales: Snapshot) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per product with at least two distinct discounts."""
    return (
        product_lines(sales)
        .filter("discount_pct IS NOT NULL")
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            avg("quantity").alias("mean_quantity"),
            regr_slope("quantity", "discount_pct").alias("slope"),
            regr_intercept("quantity", "discount_pct").alias("intercept"),
            expr("min(discount_pct) < max(discount_pct)").alias("varies"),
        )
        .filter("varies")
        .drop("varies")
    )
