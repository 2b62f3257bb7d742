"""Dimension tables with stable surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
)

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.cleaning import is_complete
from tillhouse.operators.joins import append_rows, lookup_join
from tillhouse.operators.marts import filter_known_products, lines_with_orders
from tillhouse.operators.ordered import with_row_number
from tillhouse.schemas import MONTH_COLUMNS, SNAPSHOT_COLUMN, Snapshot, Table
from tillhouse.sources.scratch import checkpoint


def distinct_members(df: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Return the distinct natural keys in `df`."""
    return df.select(*natural_key).distinct()


def assign_surrogate_keys(
    members: DataFrame, existing: DataFrame, id_column: str, natural_key: Sequence[str]
) -> DataFrame:
    """Assign new members consecutive ids in natural key order, after the maximum existing id. Gaps are not reused."""
    max_id = existing.agg(zero_if_null(F.max(id_column))).scalar()
    if tuple(natural_key) == MONTH_COLUMNS:
        # Months have low cardinality, so a single-partition window is safe.
        numbered = members.withColumn(
            id_column, row_number().over(Window.orderBy(*MONTH_COLUMNS))
        )
    else:
        numbered = with_row_number(members, natural_key, id_column)
    return numbered.withColumn(id_column, col(id_column) + max_id)


def extend_dimension(dimension: Table, existing: DataFrame, df: DataFrame) -> DataFrame:
    """Return the existing members of a time or region dimension, plus any new members found in `df`."""
    (id_column,) = dimension.key
    new_members = distinct_members(df, dimension.values).join(
        existing, dimension.values, "left_anti"
    )
    return append_rows(
        existing,
        assign_surrogate_keys(new_members, existing, id_column, dimension.values),
    )


def resolve_ids(df: DataFrame, dimension: Table, members: DataFrame) -> DataFrame:
    """Look up the dimension's surrogate key for each row. An unmatched natural key fails the job."""
    (id_column,) = dimension.key
    resolved = lookup_join(df, members, dimension.values, "left")
    return resolved.withColumn(
        id_column, require_id(id_column, dimension, dimension.values)
    )


def require_id(id_column: str, dimension: Table, natural_key: Sequence[str]) -> Column:
    """Return a surrogate key expression that fails the job if the id is null for a non-null natural key."""
    error_message = concat(
        lit(f"{dimension.name} has no row for "), to_json(struct(*natural_key))
    )
    return coalesce(
        id_column, when(is_complete(natural_key), raise_error(error_message))
    )


def customer_profiles(orders: DataFrame) -> DataFrame:
    """Aggregate clean orders into one profile per snapshot and customer, using the latest order's region."""
    return orders.groupBy(SNAPSHOT_COLUMN, "customer_id").agg(
        count("*").alias("orders_count"),
        F.min("order_ts").alias("first_order_ts"),
        max_by("region", struct("order_ts", "order_id")).alias("region"),
    )


def product_profiles(sales: Snapshot, hot_orders: Sequence | None = None) -> DataFrame:
    """Return each product's first and last sale timestamps per snapshot, and its latest price (highest on ties).

    If `hot_orders` is not provided, hot keys are detected by sampling the lines.
    """
    return (
        lines_with_orders(filter_known_products(sales), "order_ts", hot=hot_orders)
        .groupBy(SNAPSHOT_COLUMN, "product_id")
        .agg(
            F.min("order_ts").alias("first_sold_ts"),
            F.max(struct("order_ts", "unit_price")).alias("last_sale"),
        )
        .withColumns(
            {
                "last_sold_ts": col("last_sale.order_ts"),
                "latest_price": col("last_sale.unit_price"),
            }
        )
        .drop("last_sale")
    )


def merge_profiles(
    dimension: Table, id_column: str, existing: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Upsert one snapshot's profiles into a customer or product dimension (SCD Type 1).

    Existing members keep their id and `first_seen`, and their other attributes are updated. New members
    are assigned the next ids. Members missing from the snapshot are left unchanged.
    """
    incoming = profiles.withColumns(
        {"first_seen": col(SNAPSHOT_COLUMN), "last_seen": col(SNAPSHOT_COLUMN)}
    )
    preserved_columns = (id_column, "first_seen")
    latest_attributes = max_by(
        struct(*(name for name in dimension.values if name not in preserved_columns)),
        "last_seen",
    )
    members = checkpoint(
        append_rows(existing, incoming)
        .groupBy(*dimension.key)
        .agg(
            *(F.min(name).alias(name) for name in preserved_columns),
            latest_attributes.alias("newest"),
        )
        .select(*dimension.key, *preserved_columns, "newest.*")
    )
    new_members = assign_surrogate_keys(
        members.filter(isnull(id_column)).drop(id_column),
        existing,
        id_column,
        dimension.key,
    )
    return dimension.conform(
        append_rows(members.filter(isnotnull(id_column)), new_members)
    )
