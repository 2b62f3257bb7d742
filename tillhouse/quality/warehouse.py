"""Post-load data quality checks for the warehouse. Violations are reported without failing the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tillhouse.functions.conditions import count_by_condition
from tillhouse.operators.joins import append_rows, flag_matches
from tillhouse.schemas import FACT_SALES, StarSchema


def _flag_missing_dimensions(star: StarSchema) -> DataFrame:
    with_time_flag = flag_matches(
        star.fact_sales, star.dim_time, ["time_id"], "has_time"
    )
    flagged = flag_matches(with_time_flag, star.dim_region, ["region_id"], "has_region")
    return flagged.withColumns(
        {"missing_time": ~col("has_time"), "missing_region": ~col("has_region")}
    )


def facts_without_dimension(star: StarSchema) -> DataFrame:
    """Return the orphan sales facts that a star join would drop, with a flag for each missing dimension."""
    orphans = _flag_missing_dimensions(star).filter("missing_time OR missing_region")
    return orphans.select(
        *FACT_SALES.key, "missing_time", "missing_region", "orders_count", "net_revenue"
    )


def row_counts(star: StarSchema) -> DataFrame:
    """Return the row count of each warehouse table."""
    return append_rows(
        *(
            df.select(
                lit(table.name).alias("table_name"), count("*").alias("row_count")
            )
            for table, df in star.by_table().items()
        )
    )


def count_fact_violations(star: StarSchema) -> DataFrame:
    """Count the sales facts that fail each check in one scan. Returns a single row; all counts should be 0."""
    conditions = {
        "missing_time_dim": col("missing_time"),
        "missing_region_dim": col("missing_region"),
        "negative_revenue_rows": expr("net_revenue < 0"),
        # Check the underlying measures, because a corrected row may still have a stale average order value.
        "negative_aov_rows": expr("orders_count > 0 AND net_revenue < 0"),
        "negative_items_sold_rows": expr("items_sold < 0"),
        "negative_orders_rows": expr("orders_count < 0"),
    }
    return _flag_missing_dimensions(star).agg(*count_by_condition(conditions))


def warehouse_checks(star: StarSchema) -> DataFrame:
    """Return ten check results: four informational row counts and six pass/fail violation counts."""
    table_counts = row_counts(star).selectExpr(
        "concat(table_name, '_rows') AS check_name", "row_count"
    )
    violation_counts = count_fact_violations(star).unpivot(
        [], None, "check_name", "row_count"
    )
    return append_rows(
        table_counts, violation_counts.withColumn("passed", col("row_count") == 0)
    )
