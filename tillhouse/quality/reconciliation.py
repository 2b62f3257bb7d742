"""Reconcile row counts and revenue across pipeline stages, from bronze to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillhouse import rules
from tillhouse.functions.conditions import count_by_condition
from tillhouse.functions.money import line_net, line_totals, rolled_up_totals, total
from tillhouse.operators.cleaning import prepare_for_join
from tillhouse.operators.joins import append_rows
from tillhouse.operators.marts import lines_with_orders
from tillhouse.schemas import MONTH_COLUMNS, NET_REVENUE_TYPE, Snapshot

# Downstream stages only aggregate silver data. Net revenue is excluded because the warehouse rounds it.
RECONCILED_MEASURES = ("items_sold", "gross_revenue")


def stage_totals(
    bronze: Snapshot, silver: Snapshot, sales_mart: DataFrame, fact_sales: DataFrame
) -> DataFrame:
    """Compute order, row, unit and revenue totals independently from the output of each of the four stages."""
    totals_by_stage = {
        "bronze": _line_level_totals(bronze),
        "silver": _line_level_totals(silver),
        "gold": _month_level_totals(sales_mart),
        "warehouse": _month_level_totals(fact_sales),
    }
    return append_rows(
        *(
            totals.select(lit(name).alias("stage"), "*")
            for name, totals in totals_by_stage.items()
        )
    )


def _line_level_totals(snapshot: Snapshot) -> DataFrame:
    orders_count = snapshot.orders.agg(count("*")).scalar().alias("orders_count")
    return snapshot.lines.agg(count("*").alias("row_count"), *line_totals()).select(
        orders_count, "*"
    )


def _month_level_totals(df: DataFrame) -> DataFrame:
    return df.agg(
        total("orders_count").alias("orders_count"),
        count("*").alias("row_count"),
        *rolled_up_totals(),
    )


def find_mismatches(totals: DataFrame) -> list[str]:
    """Return a message for each reconciled measure where gold or the warehouse differs from silver."""
    totals_by_stage = {row.stage: row for row in totals.collect()}
    return [
        f"{measure} is {totals_by_stage[stage][measure]} in {stage} but {totals_by_stage['silver'][measure]} in silver"
        for stage in ("gold", "warehouse")
        for measure in RECONCILED_MEASURES
        if totals_by_stage[stage][measure] != totals_by_stage["silver"][measure]
    ]


def discount_clamp_impact(raw: Snapshot) -> DataFrame:
    """Compare monthly net revenue with clamped discounts, raw discounts and invalid-discount lines excluded."""
    sales = prepare_for_join(
        raw._replace(lines=raw.lines.withColumn("raw_discount", col("discount_pct")))
    )
    discount = col("raw_discount")
    conditions = {
        "raised_lines": discount < rules.MIN_DISCOUNT,
        "lowered_lines": discount > rules.MAX_DISCOUNT,
        "invalid_lines": discount > rules.INVALID_DISCOUNT,
        "null_lines": discount.isNull(),
    }
    return (
        lines_with_orders(sales, *MONTH_COLUMNS)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            *count_by_condition(conditions),
            total(line_net(), NET_REVENUE_TYPE).alias("net_revenue"),
            total(line_net("raw_discount"), NET_REVENUE_TYPE).alias("net_unclamped"),
            total(
                when(~conditions["invalid_lines"], line_net()), NET_REVENUE_TYPE
            ).alias("net_without_invalid"),
        )
    )
