"""Temporary lakes and warehouses in scratch storage for queries that write data."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.marts import build_marts
from tillhouse.plans.gold import write_marts
from tillhouse.plans.load import import_tables, load_star_schema
from tillhouse.queries import inputs
from tillhouse.schemas import STAR_TABLES, Table
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import InputTableReader
from tillhouse.sources.warehouse import Warehouse


class SimulatedFailure(Exception):
    """Raised to simulate a pipeline failure."""


class FailingLake(Lake):
    """A lake wrapper that fails after writing a given table's files but before publishing them."""

    def __init__(self, lake: Lake, failing_table: Table):
        super().__init__(lake.spark, lake.root)
        self._stop_in = failing_table

    def write(self, table: Table, day: date, df: DataFrame) -> int:
        if table is not self._stop_in:
            return super().write(table, day, df)
        df.write.parquet(self.snapshots(table).new_draft())
        raise SimulatedFailure(table.name)


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_folder(spark))


def new_namespace() -> str:
    return f"tillhouse_{uuid.uuid4().hex}"


def new_warehouse(spark: SparkSession, by_month: bool = False) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark), new_namespace(), by_month)


def seeded_warehouse(
    spark: SparkSession, folder: str, tables: Sequence[Table], by_month: bool = False
) -> Warehouse:
    """Create a warehouse containing only the given tables, copied from the extracts in `folder`."""
    warehouse = new_warehouse(spark, by_month)
    import_tables(
        warehouse,
        {table: InputTableReader(spark, folder).extract(table) for table in tables},
    )
    return warehouse


def refreshed_warehouse(spark: SparkSession, folder: str, day: date) -> Warehouse:
    """Seed a warehouse with all star schema tables, then run a full refresh from one snapshot's persisted marts."""
    lake = new_lake(spark)
    warehouse = seeded_warehouse(spark, folder, STAR_TABLES)
    write_marts(lake, day, build_marts(inputs.sales(spark, folder, day)))
    load_star_schema(lake, warehouse, day)
    return warehouse
