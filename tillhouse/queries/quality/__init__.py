"""Data profiling, data quality checks and quarantine queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import rules
from tillhouse.operators.joins import append_rows
from tillhouse.operators.snapshots import snapshot_dates
from tillhouse.plans import end_to_end, silver
from tillhouse.quality import (
    labels,
    profiles,
    reconciliation,
    rejects,
    repeats,
    warehouse,
)
from tillhouse.queries import inputs, sandbox
from tillhouse.queries.inputs import DEFAULT_DAY
from tillhouse.schemas import BRONZE_LINES, BRONZE_ORDERS, SNAPSHOT_COLUMN, STAR_TABLES
from tillhouse.sources.ledger import RunLedger
from tillhouse.sources.tables import InputTableReader


def warehouse_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten checks on the existing warehouse: row counts, missing dimension rows and negative measures."""
    return warehouse.warehouse_checks(
        sandbox.seeded_warehouse(spark, folder, STAR_TABLES).star()
    )


def facts_without_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return existing sales facts that are excluded from reports because a dimension row is missing."""
    return warehouse.facts_without_dimension(
        InputTableReader(spark, folder).extracted_star()
    )


def bronze_profile(
    spark: SparkSession, folder: str, placeholder_id: str = rules.PLACEHOLDER_ORDER_ID
) -> DataFrame:
    """Profile each raw snapshot: row counts, time range, null rates and lines with the placeholder order id."""
    return profiles.profile_snapshots(inputs.raw(spark, folder), placeholder_id)


def bronze_contract_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count data contract violations per raw snapshot and rule."""
    return profiles.count_rule_violations(inputs.raw(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls and approximate distinct counts per raw column and snapshot to detect drift."""
    table_names = BRONZE_ORDERS.name, BRONZE_LINES.name
    return append_rows(
        *map(profiles.profile_columns, table_names, inputs.raw(spark, folder))
    )


def stage_reconciliation(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Load a snapshot into an empty warehouse and reconcile counts and totals across the four stages."""
    lake = sandbox.new_lake(spark)
    target_warehouse = sandbox.new_warehouse(spark)
    raw = inputs.raw(spark, folder, day)
    list(
        end_to_end.build_tables(
            lake, target_warehouse, day, lambda: raw, RunLedger(lake, day)
        )
    )
    return end_to_end.reconcile(lake, target_warehouse, day, raw)


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine orders dropped by cleaning in any snapshot, with the reason and the row kept by deduplication."""
    lake = sandbox.new_lake(spark)
    days = inputs.order_dates(spark, folder)
    silver.quarantine_orders(lake, days, inputs.read_raw_orders(spark, folder))
    quarantined = lake.read_dates(silver.REJECTED_ORDERS, days)
    return quarantined.select(
        "row_seq",
        SNAPSHOT_COLUMN,
        *rules.REQUIRED_ORDER_COLUMNS,
        "reason",
        "kept_row_seq",
    )


def rejected_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine order lines dropped by cleaning in any snapshot, with the rejection reason."""
    lake = sandbox.new_lake(spark)
    raw = inputs.raw(spark, folder)
    days = snapshot_dates(raw.lines)
    silver.quarantine_lines(lake, days, raw)
    return lake.read_dates(silver.REJECTED_LINES, days)


def orphan_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the missing orders of orphan lines (dropped, late, erased or unknown), with the affected revenue."""
    return rejects.orphan_order_ids(inputs.raw(spark, folder))


def duplicate_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify duplicate orders as identical or conflicting, and report the conflicting columns."""
    return repeats.find_order_conflicts(inputs.read_raw_orders(spark, folder))


def repeated_order_lines(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return duplicate order lines in the silver layer and the revenue they double-count."""
    return repeats.find_duplicate_lines(inputs.sales(spark, folder, day)).drop(
        SNAPSHOT_COLUMN
    )


def discount_clamp_impact(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compare monthly revenue when out-of-range discounts are clamped, left unchanged or rejected."""
    return reconciliation.discount_clamp_impact(inputs.raw(spark, folder, day))


def standardize_order_labels(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Normalize case and whitespace in the categorical columns of cleaned orders."""
    standardized = labels.standardize_labels(inputs.orders(spark, folder, day))
    return standardized.select(
        "order_id", *labels.KNOWN_LABELS, "repaired", "unrecognized"
    )
