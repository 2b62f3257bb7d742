"""Detect duplicate orders and order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.conditions import all_matching_conditions
from tillhouse.functions.money import line_net, total
from tillhouse.operators.cleaning import drop_missing_required
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.schemas import (
    NET_REVENUE_TYPE,
    ORDER_ATTRIBUTES,
    ORDER_KEY,
    SNAPSHOT_COLUMN,
    Snapshot,
)
from tillhouse.sources.scratch import stage


def _filter_orders_with_duplicates(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows with non-null keys that belong to orders containing a duplicate key.

    Duplicates are rare, so they are detected using only the key columns before full rows are compared.
    """
    non_null_df = drop_missing_required(df, key_columns)
    affected_order_keys = (
        non_null_df.groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select(*ORDER_KEY)
        .distinct()
    )
    return salted_join(non_null_df, stage(affected_order_keys), ORDER_KEY, "left_semi")


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate expression that checks for multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)


def find_order_conflicts(orders: DataFrame) -> DataFrame:
    """Return the number of distinct versions and the conflicting columns for each duplicated raw order."""
    versions = (
        _filter_orders_with_duplicates(orders, ORDER_KEY)
        .groupBy(*ORDER_KEY, *ORDER_ATTRIBUTES)
        .agg(
            count("*").alias("copies"),
            F.min("row_seq").alias("first"),
            F.max("row_seq").alias("last"),
        )
    )
    return versions.groupBy(SNAPSHOT_COLUMN, "order_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        all_matching_conditions(
            {name: _has_multiple_values(name) for name in ORDER_ATTRIBUTES}
        ).alias("differing_columns"),
        F.min("first").alias("first_row_seq"),
        F.max("last").alias("last_row_seq"),
    )


def find_duplicate_lines(sales: Snapshot) -> DataFrame:
    """Return line IDs duplicated within an order, with the net revenue overcounted by exact duplicates."""
    key_columns = [*ORDER_KEY, "line_id"]
    versions = (
        _filter_orders_with_duplicates(sales.lines, key_columns)
        .groupBy(*key_columns, "product_id", "quantity", "unit_price", "discount_pct")
        .agg(count("*").alias("copies"))
    )
    net_revenue = line_net().cast(NET_REVENUE_TYPE)
    copies = col("copies")
    line_stats = versions.groupBy(*key_columns).agg(
        F.sum(copies).alias("copies"),
        count("*").alias("versions"),
        total(net_revenue * copies, NET_REVENUE_TYPE).alias("net_revenue"),
        total(net_revenue * (copies - 1), NET_REVENUE_TYPE).alias("repeated_net"),
    )
    return lookup_join(
        line_stats.filter("copies > 1"), sales.orders, ORDER_KEY, "left_semi"
    )
