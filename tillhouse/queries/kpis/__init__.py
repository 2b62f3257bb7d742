"""Dashboard KPI reports for a single snapshot, matching the results from a freshly loaded warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import kpis
from tillhouse.operators.marts import product_month_totals
from tillhouse.queries import inputs
from tillhouse.queries.inputs import DEFAULT_DAY


def revenue_by_month(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return net revenue per month in chronological order."""
    return kpis.revenue_by_month(inputs.sales_in_cents(spark, folder, day))


def revenue_by_region(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return net revenue per region, highest first."""
    return kpis.revenue_by_region(inputs.sales_in_cents(spark, folder, day))


def orders_items_by_month(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return order counts and units sold per month in chronological order."""
    return kpis.orders_items_by_month(inputs.sales_in_cents(spark, folder, day))


def top_months_per_region(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return each region's top five months by net revenue."""
    return kpis.top_months_per_region(inputs.sales_in_cents(spark, folder, day))


def mom_growth(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """The change in net revenue from each month with sales to the next."""
    return kpis.mom_growth(inputs.sales_in_cents(spark, folder, day))


def aov_rollup(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Compute average order value per month and per region."""
    return kpis.aov_rollup(inputs.sales_in_cents(spark, folder, day))


def top_sellers(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Return the products in each month's top ten ranks, ranked separately by revenue and by units."""
    return kpis.top_sellers(product_month_totals(inputs.sales(spark, folder, day)))
