"""Revenue aggregations at each grain, from order lines up to the two gold marts.

A `sales` argument holds clean orders and valid lines, from stored silver tables or `cleaning.prepare_for_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnull, try_divide, when

from tillhouse import rules
from tillhouse.functions.money import (
    line_gross,
    line_net,
    line_totals,
    zero_if_null,
    rolled_up_totals,
    sum_columns,
)
from tillhouse.functions.months import order_month
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ordered import top_n_with_ties
from tillhouse.schemas import (
    MONTH_COLUMNS,
    ORDER_KEY,
    PRICED_LINES,
    PRODUCT_MART,
    PRODUCT_MONTH_KEY,
    REGION_MONTH_KEY,
    SALES_MART,
    SNAPSHOT_COLUMN,
    Marts,
    Snapshot,
)
from tillhouse.sources.scratch import stage

ORDER_MEASURES = ("line_count", "items_sold", "gross_revenue", "net_revenue")


def with_calendar(orders: DataFrame) -> DataFrame:
    """Add the `year` and `month` in which each order was placed."""
    return orders.withColumns(order_month())


def lines_with_orders(
    sales: Snapshot, *order_columns: str, **join_options
) -> DataFrame:
    """Join `order_columns`, which may include `year` and `month`, onto each line. `join_options` go to `salted_join`."""
    orders = with_calendar(sales.orders).select(*ORDER_KEY, *order_columns)
    return salted_join(sales.lines, orders, ORDER_KEY, **join_options)


def with_line_revenue(lines: DataFrame) -> DataFrame:
    """Add unrounded gross and net revenue to each line. Net revenue is null if the discount is null."""
    return lines.withColumns(
        {"gross_line_revenue": line_gross(), "net_line_revenue": line_net()}
    )


def priced_lines(sales: Snapshot) -> DataFrame:
    """Return each line with its region, month, and gross and net revenue."""
    return PRICED_LINES.conform(
        with_line_revenue(lines_with_orders(sales, "region", *MONTH_COLUMNS))
    )


def totals_per_order(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ORDER_MEASURES and any `extra_aggs` for each order id that has lines."""
    return lines.groupBy(*ORDER_KEY).agg(
        count("*").alias("line_count"), *line_totals(), *extra_aggs
    )


def order_totals(sales: Snapshot, *extra_aggs: Column) -> DataFrame:
    """Return each order with its month and totals. Orders without lines get zero totals and null `extra_aggs`.

    Lines are pre-aggregated before the shuffle, so the join is one-to-one and even a heavily skewed
    order id shuffles only one row per task. Both sides are already partitioned for the join.
    """
    joined = with_calendar(sales.orders).join(
        totals_per_order(sales.lines, *extra_aggs), list(ORDER_KEY), "left"
    )
    return joined.withColumns({name: zero_if_null(name) for name in ORDER_MEASURES})


def with_average_order_value(monthly_totals: DataFrame) -> DataFrame:
    """Add `aov_net`, the unrounded net revenue per order."""
    return monthly_totals.withColumn(
        "aov_net", try_divide("net_revenue", "orders_count").cast("double")
    )


def roll_up_order_totals(orders_with_totals: DataFrame) -> DataFrame:
    """Aggregate `order_totals` by region and month, including months that have no lines."""
    return orders_with_totals.groupBy(*REGION_MONTH_KEY).agg(
        count("*").alias("orders_count"),
        F.sum("line_count").alias("line_count"),
        *rolled_up_totals(),
    )


def finalize_sales_mart(region_months: DataFrame) -> DataFrame:
    """Filter to region-months with at least one line and add their average order value."""
    return SALES_MART.conform(
        with_average_order_value(region_months.filter("line_count > 0"))
    )


def sales_mart(sales: Snapshot) -> DataFrame:
    """Compute units, revenue, order count and average order value per region and month.

    Orders without lines are counted, which lowers the average. Region-months without lines are omitted.
    """
    return finalize_sales_mart(roll_up_order_totals(order_totals(sales)))


def orders_per_region_month(orders: DataFrame) -> DataFrame:
    """Count orders per region and month. Expects clean orders with unique ids, not order lines."""
    return (
        with_calendar(orders)
        .groupBy(*REGION_MONTH_KEY)
        .agg(count("*").alias("orders_count"))
    )


def product_region_months(sales: Snapshot) -> DataFrame:
    """Aggregate by product, region and month, the coarsest grain that rolls up to both marts."""
    return (
        lines_with_orders(sales, "region", *MONTH_COLUMNS)
        .groupBy(*REGION_MONTH_KEY, "product_id")
        .agg(*line_totals())
    )


def region_month_totals(finer_totals: DataFrame) -> DataFrame:
    """Sum units, gross revenue and net revenue per region and month."""
    return finer_totals.groupBy(*REGION_MONTH_KEY).agg(*rolled_up_totals())


def attach_order_counts(region_months: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each region-month's `orders_count`, which includes orders without lines."""
    return region_months.join(
        orders_per_region_month(orders), list(REGION_MONTH_KEY), "left"
    )


def filter_known_products(sales: Snapshot) -> Snapshot:
    """Drop lines with a null `product_id`. They count toward regional totals but cannot be ranked."""
    return sales._replace(lines=sales.lines.filter("product_id IS NOT NULL"))


def product_month_totals(sales: Snapshot) -> DataFrame:
    """Sum units, gross revenue and net revenue per product and month across all regions."""
    return (
        lines_with_orders(filter_known_products(sales), *MONTH_COLUMNS)
        .groupBy(*PRODUCT_MONTH_KEY)
        .agg(*line_totals())
    )


def roll_up_product_months(finer_totals: DataFrame) -> DataFrame:
    """Sum units and net revenue per product and month."""
    return finer_totals.groupBy(*PRODUCT_MONTH_KEY).agg(
        *sum_columns("items_sold", "net_revenue")
    )


def top_products(
    product_months: DataFrame, ranks: int = rules.TOP_PRODUCT_RANKS
) -> DataFrame:
    """Return each month's top products by dense rank of unrounded net revenue, including ties."""
    ranked = top_n_with_ties(
        product_months,
        [SNAPSHOT_COLUMN, *MONTH_COLUMNS],
        "net_revenue",
        ranks,
        "rank_by_net_revenue",
    )
    return PRODUCT_MART.conform(ranked)


def product_mart(sales: Snapshot, ranks: int = rules.TOP_PRODUCT_RANKS) -> DataFrame:
    """Build the mart of each month's top products by net revenue."""
    return top_products(product_month_totals(sales), ranks)


def build_marts(
    sales: Snapshot,
    ranks: int = rules.TOP_PRODUCT_RANKS,
    totals: DataFrame | None = None,
) -> Marts:
    """Build `sales_mart` and `product_mart` with a single scan and shuffle of the lines.

    To skip reading the lines, pass the `totals` staged by `totals_and_orphans` for the same `sales` and `ranks`.
    """
    if totals is None:
        totals = _mart_totals(lines_with_orders(sales, "region", *MONTH_COLUMNS), ranks)
    region_months = attach_order_counts(totals.filter("is_region"), sales.orders)
    product_months = totals.filter("NOT is_region")
    return Marts(
        SALES_MART.conform(with_average_order_value(region_months)),
        top_products(product_months, ranks),
    )


def totals_and_orphans(
    sales: Snapshot, ranks: int = rules.TOP_PRODUCT_RANKS
) -> tuple[DataFrame, DataFrame]:
    """Return the totals for `build_marts` and the orphan order keys with their line `count`, using one join."""
    non_null_sales = sales._replace(lines=sales.lines.dropna(subset=list(ORDER_KEY)))
    lines = lines_with_orders(non_null_sales, "region", *MONTH_COLUMNS, how="left")
    # Clean orders always have a timestamp, so only orphans have a null month. Count each as one unpriced unit with
    # its order id in the region column, since dedicated columns would widen every group in the aggregation.
    is_orphan = isnull("month")
    overrides = {
        "region": col("order_id"),
        "quantity": 1,
        "unit_price": None,
        "product_id": None,
    }
    lines = lines.withColumns(
        {
            name: when(is_orphan, overrides[name]).otherwise(col(name))
            for name in overrides
        }
    )
    totals = _mart_totals(lines, ranks)
    orphans = totals.filter(is_orphan).selectExpr(
        "region AS order_id", SNAPSHOT_COLUMN, "items_sold AS count"
    )
    return totals.filter(~is_orphan), orphans


def _mart_totals(lines: DataFrame, ranks: int) -> DataFrame:
    """Compute and stage the totals for each region-month and for each month's top products.

    A single aggregation computes both grains. Product totals can have nearly as many rows as the input, so they
    are filtered by rank before staging.
    """
    grouped = lines.groupingSets(
        [REGION_MONTH_KEY, PRODUCT_MONTH_KEY], *REGION_MONTH_KEY, "product_id"
    )
    totals = grouped.agg((grouping("region") == 0).alias("is_region"), *line_totals())
    rankable = totals.filter("is_region OR product_id IS NOT NULL")
    # Each region-month is the only row in its window partition, so it ranks first and is always kept.
    return stage(
        top_n_with_ties(
            rankable,
            [*REGION_MONTH_KEY, "is_region"],
            "net_revenue",
            max(ranks, 1),
            "rank",
        ).drop("rank")
    )
