"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from tillhouse.schemas import (
    BRONZE_LINES,
    BRONZE_ORDERS,
    FACT_BATCHES,
    RAW_LINES,
    RAW_ORDERS,
    STAR_TABLES,
    Snapshot,
    Table,
)
from tillhouse.sources.tables import get_extract_table

DAY = date(2026, 1, 12)
INPUT_TABLES = (
    BRONZE_ORDERS,
    BRONZE_LINES,
    RAW_ORDERS,
    RAW_LINES,
    FACT_BATCHES,
    *map(get_extract_table, STAR_TABLES),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def order(
    order_id,
    ts="2025-01-15 10:00:00",
    customer="C1",
    region="North",
    payment="Card",
    status="Completed",
    day=DAY,
) -> tuple:
    """Build a raw order row without the `row_seq` column."""
    return (
        order_id,
        ts and datetime.fromisoformat(ts),
        customer,
        region,
        payment,
        status,
        "EUR",
        day,
    )


def line(
    order_id,
    product="P1",
    quantity=1,
    price="10.00",
    discount="0.00",
    line_id=1,
    day=DAY,
) -> tuple:
    return (
        order_id,
        line_id,
        product,
        quantity,
        price and Decimal(price),
        discount and Decimal(discount),
        day,
    )


def add_row_numbers(rows: Iterable[tuple]) -> list[tuple]:
    return [(row_seq, *row) for row_seq, row in enumerate(rows, 1)]


def make_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[tuple]
) -> pa.Table:
    def to_arrow_type(dtype: str) -> pa.DataType:
        return _ARROW_TYPES.get(dtype) or pa.decimal128(
            *map(int, dtype.removeprefix("decimal(")[:-1].split(","))
        )

    schema = pa.schema(
        {name: to_arrow_type(dtype) for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, column_types: Mapping[str, str], rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(column_types, rows), Table("rows", column_types).ddl
    )


def snapshot(
    spark: SparkSession, orders: Iterable[tuple], lines: Iterable[tuple]
) -> Snapshot:
    return Snapshot(
        make_df(spark, BRONZE_ORDERS.types, add_row_numbers(orders)),
        make_df(spark, BRONZE_LINES.types, lines),
    )


def write_file(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table.types, rows), path)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        write_file(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows
    return str(folder)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, result.select(*columns or result.columns).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator incremented each time a job reads a row."""
    read_counter = rows.sparkSession.sparkContext.accumulator(0)

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return (
        rows.filter(udf(increment_counter, "boolean").asNondeterministic()()),
        read_counter,
    )


def get_parquet_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder.removeprefix("file:")).rglob("*.parquet")
    }
