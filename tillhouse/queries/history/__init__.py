"""Change data capture, version history and incremental loads across all snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import changes
from tillhouse.operators.marts import sales_mart
from tillhouse.plans import history
from tillhouse.queries import inputs
from tillhouse.sources.scratch import scratch_folder


def snapshot_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return a change feed of inserted, late-arriving, updated and deleted orders per snapshot."""
    return changes.order_changes(
        inputs.orders(spark, folder), inputs.order_dates(spark, folder)
    )


def mart_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return closed region-months whose published metrics were restated in the next snapshot."""
    return changes.mart_restatements(
        sales_mart(inputs.sales(spark, folder)), inputs.order_dates(spark, folder)
    )


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each order with its effective date range (SCD Type 2)."""
    days = inputs.order_dates(spark, folder)
    return history.update_order_history(
        spark, scratch_folder(spark), days, partial(inputs.orders, spark, folder)
    )


def incremental_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update product-month totals incrementally, writing only the changes from each snapshot."""
    days = inputs.order_dates(spark, folder)
    return history.update_product_totals(
        spark, scratch_folder(spark), days, partial(inputs.sales, spark, folder)
    )


def load_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension one snapshot at a time, with stable surrogate keys."""
    days = inputs.order_dates(spark, folder)
    return history.load_customers(
        spark, scratch_folder(spark), days, partial(inputs.orders, spark, folder)
    )


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product dimension one snapshot at a time, with stable surrogate keys and the latest prices."""
    days = inputs.order_dates(spark, folder)
    return history.load_products(
        spark, scratch_folder(spark), days, partial(inputs.sales, spark, folder)
    )
