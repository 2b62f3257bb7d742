"""Load the gold marts into the star schema.

All incoming rows are computed and validated against the constraints before any are written.
Dimensions are written before facts, and each table or month is overwritten in full, so an interrupted
load preserves referential integrity and can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame

from tillhouse.concurrency import map_concurrently
from tillhouse.operators import constraints, facts
from tillhouse.operators.dimensions import extend_dimension
from tillhouse.plans.gold import read_marts
from tillhouse.schemas import (
    DIMENSIONS,
    FACTS,
    MONTH_COLUMNS,
    STAR_TABLES,
    Marts,
    StarSchema,
    Table,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.warehouse import Warehouse


class LoadMode(StrEnum):
    """How a load handles existing fact rows."""

    REFRESH = "refresh"  # Overwrite all rows.
    UPSERT = "upsert"  # Upsert by key. Unmatched rows are retained, including stale rankings.
    MONTHS = "months"  # Overwrite only the months present in the sales mart.


def load_marts(
    warehouse: Warehouse,
    marts: Marts,
    mode: LoadMode = LoadMode.REFRESH,
    tables: Sequence[Table] = STAR_TABLES,
) -> StarSchema:
    """Load materialized marts into the selected tables and return the dimensions and incoming facts."""
    spark = warehouse.spark
    existing = warehouse.create().star().by_table()

    def prepare_dimension(dimension: Table) -> DataFrame:
        if dimension not in tables:
            return existing[dimension]
        return checkpoint(extend_dimension(dimension, existing[dimension], marts.sales))

    dfs_by_table = facts.build_star_schema(
        marts, *map_concurrently(spark, prepare_dimension, DIMENSIONS)
    ).by_table()
    facts_to_load = [fact for fact in FACTS if fact in tables]
    dfs_by_table |= zip(
        facts_to_load,
        map_concurrently(spark, checkpoint, map(dfs_by_table.get, facts_to_load)),
    )
    incoming = StarSchema(*dfs_by_table.values())
    constraints.enforce_constraints(incoming, tables)

    def write_table(table: Table) -> None:
        df = incoming.by_table()[table]
        if table in DIMENSIONS:
            warehouse.replace(table, df)
        elif mode == LoadMode.MONTHS:
            warehouse.replace_months(
                table, df, covered_time_ids(marts.sales, incoming.dim_time)
            )
        elif mode == LoadMode.UPSERT:
            upsert_fact(warehouse, table, df)
        else:
            refresh_fact(warehouse, table, df)

    for group in (DIMENSIONS, FACTS):
        map_concurrently(
            spark, write_table, (table for table in group if table in tables)
        )
    return incoming


def load_star_schema(
    lake: Lake, warehouse: Warehouse, day: date, mode: LoadMode = LoadMode.REFRESH
) -> None:
    """Load the gold marts for `day` into the warehouse."""
    load_marts(warehouse, read_marts(lake, day), mode)


def covered_time_ids(sales_mart: DataFrame, dim_time: DataFrame) -> list[int]:
    """Collect the time IDs of the months in the sales mart (at most one per calendar month)."""
    return [
        row.time_id
        for row in dim_time.join(sales_mart, list(MONTH_COLUMNS), "left_semi").collect()
    ]


def refresh_fact(warehouse: Warehouse, fact: Table, df: DataFrame) -> None:
    """Overwrite a fact table with already validated rows."""
    warehouse.replace(fact, facts.cluster_by_key(fact, df))


def upsert_fact(warehouse: Warehouse, fact: Table, df: DataFrame) -> None:
    """Upsert already validated rows into a fact table by key."""
    refresh_fact(warehouse, fact, facts.upsert(fact, warehouse.read(fact), df))


def cluster_facts(warehouse: Warehouse) -> None:
    """Rewrite both fact tables in key order to enable data skipping on month and region filters."""
    map_concurrently(
        warehouse.spark,
        lambda fact: refresh_fact(warehouse, fact, warehouse.read(fact)),
        FACTS,
    )


def import_tables(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Import tables from an existing warehouse as is, including any invalid rows."""
    warehouse.create(tables)
    map_concurrently(
        warehouse.spark, lambda table: warehouse.replace(table, tables[table]), tables
    )
