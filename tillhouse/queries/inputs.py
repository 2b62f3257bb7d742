"""Input readers for queries. Pass `day` to read a single snapshot, or omit it to read all snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import clean_orders, prepare_for_join
from tillhouse.operators.facts import round_to_cents
from tillhouse.operators.marts import sales_mart
from tillhouse.operators.snapshots import snapshot_dates
from tillhouse.schemas import BRONZE_LINES, BRONZE_ORDERS, Snapshot
from tillhouse.sources.tables import InputTableReader

# Default snapshot date for queries.
DEFAULT_DAY = date(2026, 1, 12)


def read_raw_orders(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    return InputTableReader(spark, folder).snapshot(BRONZE_ORDERS, day)


def read_raw_lines(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    return InputTableReader(spark, folder).snapshot(BRONZE_LINES, day)


def raw(spark: SparkSession, folder: str, day: date | None = None) -> Snapshot:
    return InputTableReader(spark, folder).raw(day)


def order_dates(spark: SparkSession, folder: str) -> list[date]:
    """Return the snapshot dates of the orders table."""
    return snapshot_dates(read_raw_orders(spark, folder))


def orders(spark: SparkSession, folder: str, day: date | None = None) -> DataFrame:
    """Return cleaned orders."""
    return clean_orders(read_raw_orders(spark, folder, day))


def sales(spark: SparkSession, folder: str, day: date | None = None) -> Snapshot:
    """Return cleaned orders and valid order lines."""
    return prepare_for_join(raw(spark, folder, day))


def sales_in_cents(spark: SparkSession, folder: str, day: date) -> DataFrame:
    """Return the sales fact rows that loading this snapshot would produce, with their natural keys."""
    return round_to_cents(sales_mart(sales(spark, folder, day)))
