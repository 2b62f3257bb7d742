"""Helpers for assigning, filtering and listing snapshot (ingestion) dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.schemas import SNAPSHOT_COLUMN


def with_snapshot_date(df: DataFrame, day: date) -> DataFrame:
    """Set the snapshot date of every row to `day`, overwriting any existing value."""
    return df.withColumn(SNAPSHOT_COLUMN, lit(day))


def select_snapshot(df: DataFrame, day: date) -> DataFrame:
    """Filter to one ingestion date. The predicate is pushed down to the scan."""
    return df.filter(col(SNAPSHOT_COLUMN) == day)


def snapshot_dates(*tables: DataFrame) -> list[date]:
    """Return the sorted, distinct ingestion dates across all tables. Collects at most one row per day."""
    dates = tables[0].select(SNAPSHOT_COLUMN)
    for table in tables[1:]:
        dates = dates.union(table.select(SNAPSHOT_COLUMN))
    return sorted(row[SNAPSHOT_COLUMN] for row in dates.distinct().collect())
