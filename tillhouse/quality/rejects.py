"""Identify the raw records rejected during cleaning and their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit, when

from tillhouse import rules
from tillhouse.functions.conditions import is_false_or_null, first_matching_condition
from tillhouse.functions.money import line_gross, total
from tillhouse.operators.cleaning import (
    clean_order_keys,
    has_positive_price,
    has_positive_quantity,
    is_complete,
)
from tillhouse.operators.joins import salted_join
from tillhouse.schemas import GROSS_REVENUE_TYPE, ORDER_KEY, SNAPSHOT_COLUMN, Snapshot


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Return rejected orders with their `reason` and the `kept_row_seq` of the row deduplication retained, if any."""
    duplicate_keys = (
        orders.groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("copies"),
            F.min(when(is_complete(), col("row_seq"))).alias("kept_row_seq"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    reasons = {f"missing_{name}": isnull(name) for name in rules.REQUIRED_ORDER_COLUMNS}
    reasons["duplicate"] = col("row_seq") != col("kept_row_seq")
    flagged = salted_join(orders, duplicate_keys, ORDER_KEY, "left").withColumn(
        "reason", first_matching_condition(reasons)
    )
    return flagged.filter("reason IS NOT NULL")


def rejected_lines(raw: Snapshot) -> DataFrame:
    """Return rejected order lines with their original values and the first matching `reason`."""
    reasons = {
        "bad_quantity": is_false_or_null(has_positive_quantity()),
        "bad_price": is_false_or_null(has_positive_price()),
        "orphan": isnull("has_order"),
    }
    valid_order_keys = clean_order_keys(raw.orders).withColumn("has_order", lit(True))
    flagged = salted_join(raw.lines, valid_order_keys, ORDER_KEY, "left")
    return flagged.select(
        *raw.lines.columns, first_matching_condition(reasons).alias("reason")
    ).filter("reason IS NOT NULL")


def orphan_order_ids(raw: Snapshot) -> DataFrame:
    """Return order IDs that have lines but no valid order, with the affected gross revenue and likely cause.

    The cause is `dropped` (removed during cleaning), `late` (present in a later snapshot), `erased`
    (present only in earlier snapshots) or `unknown` (absent from all snapshots).
    """
    is_valid_line = has_positive_quantity() & has_positive_price()
    line_stats = (
        raw.lines.filter("order_id IS NOT NULL")
        .groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("line_count"),
            total(when(is_valid_line, line_gross()), GROSS_REVENUE_TYPE).alias(
                "gross_at_stake"
            ),
        )
    )
    order_validity = raw.orders.groupBy(*ORDER_KEY).agg(
        bool_or(is_complete()).alias("is_clean")
    )
    seen_dates = raw.orders.groupBy("order_id").agg(
        F.min(SNAPSHOT_COLUMN).alias("first_seen"),
        F.max(SNAPSHOT_COLUMN).alias("last_seen"),
    )
    causes = {
        "dropped": isnotnull("is_clean"),
        "late": col("last_seen") > col(SNAPSHOT_COLUMN),
        "erased": col("first_seen") < col(SNAPSHOT_COLUMN),
        "unknown": lit(True),
    }
    orphans = line_stats.join(order_validity, list(ORDER_KEY), "left").filter(
        is_false_or_null(col("is_clean"))
    )
    return orphans.join(seen_dates, "order_id", "left").select(
        SNAPSHOT_COLUMN,
        "order_id",
        "line_count",
        "gross_at_stake",
        first_matching_condition(causes).alias("cause"),
    )
