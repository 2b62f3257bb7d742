"""KPI reports for the dashboard.

`sales` is the sales fact with the natural keys a report needs: either `facts.star_join` applied to a stored
warehouse, or `facts.round_to_cents` applied to a mart. In both cases, reports sum values already rounded to cents.
Window partitions here contain one row per month, so their size is bounded by the number of months.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    explode,
    format_string,
    lag,
    lit,
    row_number,
)

from tillhouse import rules
from tillhouse.functions.money import growth_rate, rounded_ratio, total
from tillhouse.operators.facts import star_join
from tillhouse.operators.joins import append_rows
from tillhouse.operators.ordered import top_n_with_ties
from tillhouse.schemas import MONEY_TYPE, FACT_PRODUCTS, MONTH_COLUMNS, StarSchema


def _net_revenue() -> Column:
    return total("net_revenue", MONEY_TYPE).alias("net_revenue")


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Return monthly net revenue in chronological order. Months without sales are omitted."""
    return sales.groupBy(*MONTH_COLUMNS).agg(_net_revenue()).orderBy(*MONTH_COLUMNS)


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Return net revenue per region across all months, highest first."""
    return (
        sales.groupBy("region")
        .agg(_net_revenue())
        .orderBy(desc("net_revenue"), "region")
    )


def revenue_by_region_month(sales: DataFrame) -> DataFrame:
    """Return net revenue at the fact table's region-month grain, in chronological order."""
    return sales.select("region", *MONTH_COLUMNS, "net_revenue").orderBy(
        *MONTH_COLUMNS, "region"
    )


def orders_items_by_month(sales: DataFrame) -> DataFrame:
    """Return orders and units by month, chronologically. The fact omits orders in region-months without sales."""
    counts = (total(name).alias(name) for name in ("orders_count", "items_sold"))
    return sales.groupBy(*MONTH_COLUMNS).agg(*counts).orderBy(*MONTH_COLUMNS)


def rank_region_months(sales: DataFrame) -> DataFrame:
    """Rank each region's months by descending net revenue as `position`, breaking ties by earliest month."""
    window = Window.partitionBy("region").orderBy(desc("net_revenue"), *MONTH_COLUMNS)
    return sales.select(
        "region",
        *MONTH_COLUMNS,
        "net_revenue",
        row_number().over(window).alias("position"),
    )


def sort_by_region_and_position(ranked: DataFrame) -> DataFrame:
    """Sort the output of `rank_region_months` for display and drop `position`."""
    return ranked.orderBy("region", "position").drop("position")


def top_months_per_region(
    sales: DataFrame, num_months: int = rules.TOP_MONTHS
) -> DataFrame:
    """Return each region's top months by net revenue. Unlike in product rankings, ties never add rows."""
    return sort_by_region_and_position(
        rank_region_months(sales).filter(col("position") <= num_months)
    )


def with_previous_month(sales: DataFrame) -> DataFrame:
    """Return monthly revenue with `prev_month_revenue` from the latest earlier month with sales, skipping gaps."""
    previous_revenue = lag("net_revenue").over(Window.orderBy(*MONTH_COLUMNS))
    return (
        sales.groupBy(*MONTH_COLUMNS)
        .agg(_net_revenue())
        .withColumn("prev_month_revenue", previous_revenue)
    )


def mom_growth(sales: DataFrame) -> DataFrame:
    """Return month-over-month growth as a fraction; null for the first month and after a zero-revenue month."""
    rate = growth_rate(col("net_revenue"), col("prev_month_revenue"))
    return (
        with_previous_month(sales)
        .withColumn("mom_growth_rate", rate)
        .orderBy(*MONTH_COLUMNS)
    )


def aov_rollup(sales: DataFrame) -> DataFrame:
    """Compute average order value per month and per region as a ratio of sums, not an average of averages."""
    members = sales.select(
        format_string("%04d-%02d", *MONTH_COLUMNS).alias("month"),
        "region",
        "net_revenue",
        "orders_count",
    )
    return (
        members.unpivot(
            ["net_revenue", "orders_count"], ["month", "region"], "grain", "member"
        )
        .groupBy("grain", "member")
        .agg(_net_revenue(), total("orders_count").alias("orders_count"))
        .withColumn(
            "aov_net",
            rounded_ratio(col("net_revenue"), col("orders_count"), 2).cast(MONEY_TYPE),
        )
    )


def top_sellers(
    product_months: DataFrame, ranks: int = rules.TOP_PRODUCT_RANKS
) -> DataFrame:
    """Return each month's top products by revenue and by units sold.

    Requires totals for all products; the product fact is already filtered to the top products by revenue.
    """
    measures = create_map(
        lit("net_revenue"), "net_revenue", lit("items_sold"), "items_sold"
    )
    unpivoted = product_months.select(
        "*", explode(measures).alias("ranked_by", "measure")
    )
    ranked = top_n_with_ties(
        unpivoted, ["ranked_by", *MONTH_COLUMNS], "measure", ranks, "product_rank"
    )
    return ranked.select(
        "ranked_by",
        *MONTH_COLUMNS,
        "product_id",
        "items_sold",
        "net_revenue",
        "product_rank",
    )


def standard_reports(star: StarSchema) -> dict[str, DataFrame]:
    """Build the five reports published after every load. Each joins only the dimensions it needs."""
    by_month = star_join(star.fact_sales, star.dim_time)
    return {
        "revenue_by_month": revenue_by_month(by_month),
        "revenue_by_region": revenue_by_region(
            star_join(star.fact_sales, dim_region=star.dim_region)
        ),
        "orders_items_by_month": orders_items_by_month(by_month),
        "top_months_per_region": top_months_per_region(
            star_join(by_month, dim_region=star.dim_region)
        ),
        "mom_growth": mom_growth(by_month),
    }


def dashboard_reports(star: StarSchema) -> dict[str, DataFrame]:
    """Build the standard reports plus the additional reports available from a stored warehouse."""
    sales = star_join(star.fact_sales, star.dim_time, star.dim_region)
    products = star_join(star.fact_products, star.dim_time).select(
        *MONTH_COLUMNS, "product_id", *FACT_PRODUCTS.values
    )
    return standard_reports(star) | {
        "revenue_by_region_month": revenue_by_region_month(sales),
        "aov_rollup": aov_rollup(sales).orderBy("grain", "member"),
        "top_products_monthly": products.orderBy(
            *MONTH_COLUMNS, "rank_by_net_revenue", "product_id"
        ),
    }


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the published reports into one long-format table for BI tools, with one row per metric value."""
    aov_df = reports["aov_rollup"]
    sellers_df = reports["top_sellers"]
    month_exprs = (
        "int(substring_index(member, '-', 1)) AS year",
        "int(substring_index(member, '-', -1)) AS month",
    )
    ranking_exprs = *MONTH_COLUMNS, "product_id AS member", "product_rank"
    metrics = {
        "monthly_net": (reports["revenue_by_month"], "net_revenue", MONTH_COLUMNS),
        "monthly_growth": (reports["mom_growth"], "mom_growth_rate", MONTH_COLUMNS),
        "monthly_orders": (
            reports["orders_items_by_month"],
            "orders_count",
            MONTH_COLUMNS,
        ),
        "monthly_items": (
            reports["orders_items_by_month"],
            "items_sold",
            MONTH_COLUMNS,
        ),
        "monthly_aov": (aov_df.filter("grain = 'month'"), "aov_net", month_exprs),
        "region_net": (
            reports["revenue_by_region"],
            "net_revenue",
            ["region AS member"],
        ),
        "region_aov": (aov_df.filter("grain = 'region'"), "aov_net", ["member"]),
        "top_by_revenue": (
            sellers_df.filter("ranked_by = 'net_revenue'"),
            "net_revenue",
            ranking_exprs,
        ),
        "top_by_quantity": (
            sellers_df.filter("ranked_by = 'items_sold'"),
            "items_sold",
            ranking_exprs,
        ),
    }
    metric_dfs = (
        df.selectExpr(
            f"'{report}' AS report", f"CAST({measure} AS decimal(24,4)) AS value", *keys
        )
        for report, (df, measure, keys) in metrics.items()
    )
    return append_rows(*metric_dfs).select(
        "report", *MONTH_COLUMNS, "member", "value", "product_rank"
    )
