"""Cleaning rules that transform raw orders and order lines into the silver layer.

Only null counts as missing, and strings are not normalised: 'North' and 'north ' are distinct regions.
There is no filtering on status or currency, so cancelled and returned orders are retained.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tillhouse import rules
from tillhouse.operators.joins import drop_unmatched, salted_join
from tillhouse.operators.ordered import top_n_rows
from tillhouse.schemas import ORDER_KEY, Snapshot


def is_complete(columns: Sequence[str] = rules.REQUIRED_ORDER_COLUMNS) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def has_positive_quantity() -> Column:
    return col("quantity") > 0


def has_positive_price() -> Column:
    return col("unit_price") > 0


def drop_missing_required(
    orders: DataFrame, columns: Sequence[str] = rules.REQUIRED_ORDER_COLUMNS
) -> DataFrame:
    """Drop orders with nulls in required columns. Unlike `dropna`, these filters are pushed down to the Parquet scan."""
    return orders.filter(is_complete(columns))


def fill_unknown(
    orders: DataFrame, columns: Sequence[str] = rules.IMPUTED_ORDER_COLUMNS
) -> DataFrame:
    """Fill null categories with a placeholder so that their orders still appear in grouped reports."""
    return orders.fillna(rules.UNKNOWN, list(columns))


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep each order's first row by `row_seq`. Each task emits at most one row per order, however many it reads."""
    return top_n_rows(orders, ORDER_KEY, ["row_seq"], 1, "_copy_no").drop("_copy_no")


def clean_orders(orders: DataFrame) -> DataFrame:
    """Return one clean row per order. Incomplete rows are dropped first, so a later complete duplicate is kept."""
    return (
        orders.transform(drop_missing_required)
        .transform(deduplicate_orders)
        .transform(fill_unknown)
    )


def clean_order_keys(orders: DataFrame) -> DataFrame:
    """Return the keys that `clean_orders` would produce, without ranking duplicates."""
    return drop_missing_required(orders).select(*ORDER_KEY).distinct()


def filter_positive_quantity(lines: DataFrame) -> DataFrame:
    """Drop lines whose quantity is null, zero or negative. There is no upper bound."""
    return lines.filter(has_positive_quantity())


def filter_positive_price(lines: DataFrame) -> DataFrame:
    """Drop lines whose price is null, zero or negative."""
    return lines.filter(has_positive_price())


def clamp_discount(
    lines: DataFrame,
    low: Decimal = rules.MIN_DISCOUNT,
    high: Decimal = rules.MAX_DISCOUNT,
) -> DataFrame:
    """Clamp discounts to the range [`low`, `high`], preserving nulls."""
    discount = col("discount_pct")
    return lines.withColumn(
        "discount_pct",
        when(discount < low, low).when(discount > high, high).otherwise(discount),
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Apply the row-level cleaning rules. Lines are not deduplicated."""
    return (
        lines.transform(filter_positive_quantity)
        .transform(filter_positive_price)
        .transform(clamp_discount)
    )


def remove_orphans(
    lines: DataFrame,
    orders: DataFrame,
    most_stay: bool = True,
    orphans: DataFrame | None = None,
) -> DataFrame:
    """Filter the materialised `lines` to those with a matching order in the same snapshot.

    `most_stay` affects only the query plan. Set it to False when `orders` is a small subset.
    `orphans` optionally provides the precomputed keys and row counts of the unmatched lines.
    """
    if most_stay:
        return drop_unmatched(lines, orders, ORDER_KEY, orphans)
    return salted_join(lines, orders.select(*ORDER_KEY), ORDER_KEY, "left_semi")


def clean_lines(
    lines: DataFrame, valid_orders: DataFrame, orphans: DataFrame | None = None
) -> DataFrame:
    """Return the silver lines: valid lines whose order passed cleaning."""
    return remove_orphans(valid_lines(lines), valid_orders, orphans=orphans)


def prepare_for_join(raw: Snapshot) -> Snapshot:
    """Return the clean orders and valid lines of a raw snapshot.

    Orphan lines are not removed here. Every operator that takes a Snapshot joins lines to orders,
    which drops orphans without an extra join.
    """
    return Snapshot(clean_orders(raw.orders), valid_lines(raw.lines))
