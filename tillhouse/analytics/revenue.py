"""Revenue analytics beyond the two marts: order-level metrics, a sales cube and trends over time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    get,
    grouping,
    lag,
    percentile_approx,
    when,
)

from tillhouse.functions.conditions import all_matching_conditions
from tillhouse.functions.draws import RandomDraws
from tillhouse.functions.money import growth_rate, rounded_ratio, sum_columns, total
from tillhouse.functions.months import month_number, year_and_month
from tillhouse.operators.cleaning import remove_orphans
from tillhouse.operators.marts import order_totals, with_calendar
from tillhouse.operators.sampling import stratified_sample
from tillhouse.schemas import MONTH_COLUMNS, NET_REVENUE_TYPE, ORDER_KEY, Snapshot
from tillhouse.sources.scratch import stage

CUBE_DIMENSIONS = ("year", "region", "payment_method", "order_status")


def basket_totals(sales: Snapshot) -> DataFrame:
    """Return each order's size and value. Empty orders are included because they lower the average order value."""
    return order_totals(
        sales, count_distinct("product_id").alias("product_count")
    ).selectExpr(
        "order_id",
        "order_ts",
        "customer_id",
        "region",
        "order_status",
        "line_count",
        "coalesce(product_count, 0) AS product_count",
        "items_sold",
        "gross_revenue",
        "net_revenue",
    )


def sales_cube(sales: Snapshot) -> DataFrame:
    """Aggregate orders, distinct customers, units and net revenue for every grouping set of the cube.

    `grouped_by` names the grouping set, which distinguishes a rolled-up column from a null status. Orders are
    pre-aggregated by customer and dimensions, so the cube expands one row per cell even for a very active customer.
    """
    customer_totals = (
        order_totals(sales)
        .groupBy(*CUBE_DIMENSIONS, "customer_id")
        .agg(
            count("*").alias("orders_count"), *sum_columns("items_sold", "net_revenue")
        )
    )
    grouping_set = all_matching_conditions(
        {name: grouping(name) == 0 for name in CUBE_DIMENSIONS}
    )
    cube = customer_totals.cube(*CUBE_DIMENSIONS).agg(
        when(grouping_set == "", "total").otherwise(grouping_set).alias("grouped_by"),
        count_distinct("customer_id").alias("customers"),
        *sum_columns("orders_count", "items_sold", "net_revenue"),
    )
    return cube.select(
        "grouped_by",
        *CUBE_DIMENSIONS,
        "orders_count",
        "customers",
        "items_sold",
        "net_revenue",
    )


def yoy_growth(sales_mart: DataFrame) -> DataFrame:
    """Compute year-over-year growth and year-to-date revenue for each region and month."""
    ytd_window = Window.partitionBy("region", "year").orderBy("month")
    prev_year_window = (
        Window.partitionBy("region").orderBy(month_number()).rangeBetween(-12, -12)
    )
    return (
        sales_mart.withColumn(
            "prev_year_revenue", F.max("net_revenue").over(prev_year_window)
        )
        .withColumn(
            "ytd_revenue", F.sum("net_revenue").over(ytd_window).cast(NET_REVENUE_TYPE)
        )
        .select(
            "region", *MONTH_COLUMNS, "net_revenue", "ytd_revenue", "prev_year_revenue"
        )
        .withColumn(
            "yoy_growth_rate", growth_rate(col("net_revenue"), col("prev_year_revenue"))
        )
    )


def revenue_change_bridge(product_months: DataFrame) -> DataFrame:
    """Decompose each month's net revenue change into new-product, lost-product, volume and price effects.

    Each month is compared with the latest earlier month that has sales. Products are grouped by the month
    in which they last sold; those last sold in the comparison month are the continuing products.
    """
    product_window = Window.partitionBy("product_id").orderBy("month_no")
    lag_columns = {
        "last_sold": "month_no",
        "units_before": "items_sold",
        "net_before": "net_revenue",
    }
    volume_effect = rounded_ratio(
        expr("(items_sold - units_before) * net_before"), col("units_before"), 4
    )
    measures = {
        "net": col("net_revenue"),
        "net_before": col("net_before"),
        "volume": volume_effect,
    }
    totals_by_last_sold = (
        product_months.withColumn("month_no", month_number())
        .withColumns(
            {
                name: lag(source).over(product_window)
                for name, source in lag_columns.items()
            }
        )
        .groupBy("month_no", "last_sold")
        .agg(
            *(
                total(measure, NET_REVENUE_TYPE).alias(name)
                for name, measure in measures.items()
            )
        )
    )

    month_window = Window.orderBy("month_no")
    previous_month = F.max("month_no").over(
        month_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    continuing_aggs = (
        total(expr(f"if(continues, {name}, 0)"), NET_REVENUE_TYPE).alias(
            f"continuing_{name}"
        )
        for name in measures
    )
    monthly_totals = (
        totals_by_last_sold.withColumn("continues", col("last_sold") == previous_month)
        .groupBy("month_no")
        .agg(total("net", NET_REVENUE_TYPE).alias("net"), *continuing_aggs)
        .withColumn("previous_net", lag("net").over(month_window))
        .filter("previous_net IS NOT NULL")
    )
    effects = {
        "net_change": "net - previous_net",
        "new_effect": "net - continuing_net",
        "lost_effect": "continuing_net_before - previous_net",
        "volume_effect": "continuing_volume",
        "price_effect": "continuing_net - continuing_net_before - continuing_volume",
    }
    return monthly_totals.withColumns(year_and_month("month_no")).select(
        *MONTH_COLUMNS,
        *(
            expr(effect).cast(NET_REVENUE_TYPE).alias(name)
            for name, effect in effects.items()
        ),
    )


def order_value_quantiles(sales: Snapshot, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 order value per region and month, with a relative rank error of 1/`accuracy`."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("net_revenue", list(quantiles.values()), accuracy)
    quantile_columns = (
        get(estimates, index).alias(name) for index, name in enumerate(quantiles)
    )
    return (
        order_totals(sales)
        .groupBy("region", *MONTH_COLUMNS)
        .agg(count("*").alias("orders_count"), *quantile_columns)
    )


def audit_sample(
    sales: Snapshot, fraction: Decimal = Decimal("0.01"), seed: int = 42
) -> DataFrame:
    """Return a deterministic order sample, stratified by region and month and weighted to scale up to the mart.

    Orders are sampled first, so only their lines are aggregated.
    """
    orders = with_calendar(sales.orders).select(
        *ORDER_KEY, "order_ts", "region", *MONTH_COLUMNS
    )
    sampled_orders = stage(
        stratified_sample(
            orders,
            ["region", *MONTH_COLUMNS],
            RandomDraws(seed, ["order_id"]).ticket("audit"),
            fraction,
        )
    )
    return order_totals(
        Snapshot(
            sampled_orders, remove_orphans(sales.lines, sampled_orders, most_stay=False)
        )
    ).selectExpr(
        "order_id",
        "region",
        *MONTH_COLUMNS,
        "net_revenue",
        "population AS stratum_orders",
        "population / sample_size AS weight",
    )
