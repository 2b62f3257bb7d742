"""Data profiling for raw snapshots before cleaning. Metrics include duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_union_agg,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse import rules
from tillhouse.functions.conditions import count_by_condition, is_false_or_null
from tillhouse.functions.money import zero_if_null, total
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch, lane
from tillhouse.operators.cleaning import (
    has_positive_price,
    has_positive_quantity,
    is_complete,
)
from tillhouse.schemas import ORDER_KEY, SNAPSHOT_COLUMN, Snapshot


def profile_snapshots(
    raw: Snapshot, placeholder: str = rules.PLACEHOLDER_ORDER_ID
) -> DataFrame:
    """Compute row counts, time range, null rates and placeholder line counts for each snapshot in either table."""
    order_stats = raw.orders.groupBy(SNAPSHOT_COLUMN).agg(
        count("*").alias("order_rows"),
        F.min("order_ts").alias("min_order_ts"),
        F.max("order_ts").alias("max_order_ts"),
        _null_percentage("region").alias("null_region_pct"),
        _null_percentage("payment_method").alias("null_payment_pct"),
    )
    line_stats = raw.lines.groupBy(SNAPSHOT_COLUMN).agg(
        count("*").alias("item_rows"),
        count_if(col("order_id") == placeholder).alias("placeholder_lines"),
    )
    return order_stats.join(line_stats, SNAPSHOT_COLUMN, "full").select(
        SNAPSHOT_COLUMN,
        zero_if_null("order_rows").alias("order_rows"),
        zero_if_null("item_rows").alias("item_rows"),
        "min_order_ts",
        "max_order_ts",
        "null_region_pct",
        "null_payment_pct",
        zero_if_null("placeholder_lines").alias("placeholder_lines"),
    )


def _null_percentage(column: str) -> Column:
    scaled_null_count = (count_if(isnull(column)) * 100).cast("decimal(20,0)")
    return bround(scaled_null_count / count("*"), 2).cast("decimal(5,2)")


def order_violation_conditions() -> dict[str, Column]:
    """Return the row-level violation conditions for orders, keyed by rule name."""
    return {
        "missing_required": ~is_complete(),
        "missing_payment": isnull("payment_method"),
        "bad_region": is_false_or_null(col("region").isin(*rules.REGIONS)),
        "bad_status": is_false_or_null(col("order_status").isin(*rules.ORDER_STATUSES)),
        "bad_currency": is_false_or_null(col("currency") == rules.CURRENCY),
    }


def line_violation_conditions() -> dict[str, Column]:
    """Return the row-level violation conditions for order lines, keyed by rule name."""
    return {
        "bad_quantity": is_false_or_null(has_positive_quantity()),
        "bad_price": is_false_or_null(has_positive_price()),
        "bad_discount": is_false_or_null(
            col("discount_pct").between(rules.MIN_DISCOUNT, rules.MAX_DISCOUNT)
        ),
    }


def count_rule_violations(raw: Snapshot) -> DataFrame:
    """Count violations of each of the eleven data quality rules per snapshot.

    Each table is scanned once and aggregated to one row per order key before the join.
    """
    order_conditions = order_violation_conditions()
    line_conditions = line_violation_conditions()
    order_counts = raw.orders.groupBy(*ORDER_KEY).agg(
        count("*").alias("copies"), *count_by_condition(order_conditions)
    )
    line_counts = raw.lines.groupBy(*ORDER_KEY).agg(
        count("*").alias("lines"), *count_by_condition(line_conditions)
    )
    order_exists = expr("order_id IS NOT NULL AND copies IS NOT NULL")
    has_valid_line_count = col("lines").between(
        rules.MIN_LINES_PER_ORDER, rules.MAX_LINES_PER_ORDER
    )
    return (
        order_counts.join(line_counts, list(ORDER_KEY), "full")
        .groupBy(SNAPSHOT_COLUMN)
        .agg(
            *(
                total(rule).alias(rule)
                for rule in [*order_conditions, *line_conditions]
            ),
            total(when(order_exists, col("copies") - 1)).alias("duplicate_order_id"),
            count_if(order_exists & is_false_or_null(has_valid_line_count)).alias(
                "bad_line_count"
            ),
            total(when(isnull("copies"), col("lines"))).alias("orphan_line"),
        )
        .unpivot(SNAPSHOT_COLUMN, None, "rule", "violations")
    )


def count_line_violations_per_product(
    lines: DataFrame, placeholder: str = rules.PLACEHOLDER_ORDER_ID
) -> DataFrame:
    """Count invalid order lines per snapshot and product. Supports batch and streaming DataFrames."""
    conditions = line_violation_conditions() | {
        "no_order": is_false_or_null(col("order_id") != placeholder)
    }
    return lines.groupBy(SNAPSHOT_COLUMN, "product_id").agg(
        count("*").alias("line_count"),
        *count_by_condition(
            {f"{name}_lines": condition for name, condition in conditions.items()}
        ),
        count_if(greatest(*conditions.values())).alias("bad_lines"),
    )


def profile_columns(table_name: str, rows: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per business column and snapshot in one scan."""
    columns = [
        name for name in rows.columns if name not in ("row_seq", SNAPSHOT_COLUMN)
    ]
    partial_aggregates = (
        rows.select("*", lane())
        .groupBy(SNAPSHOT_COLUMN, "lane")
        .agg(
            count("*").alias("row_count"),
            *(count_if(isnull(name)).alias(f"{name}_nulls") for name in columns),
            *(distinct_sketch(name).alias(name) for name in columns),
        )
    )
    summaries = (
        struct(
            F.sum(f"{name}_nulls").alias("null_count"),
            hll_union_agg(name).alias("sketch"),
        ).alias(name)
        for name in columns
    )
    return (
        partial_aggregates.groupBy(SNAPSHOT_COLUMN)
        .agg(F.sum("row_count").alias("row_count"), *summaries)
        .unpivot([SNAPSHOT_COLUMN, "row_count"], columns, "column_name", "summary")
        .select(
            lit(table_name).alias("table_name"),
            SNAPSHOT_COLUMN,
            "column_name",
            "row_count",
            "summary.null_count",
            distinct_estimate("summary.sketch").alias("distinct_estimate"),
        )
    )
