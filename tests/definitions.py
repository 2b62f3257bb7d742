"""Helpers for comparing Spark results with reference SQL evaluated in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillhouse.queries.catalog import sql_definition

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def get_expected_rows(
    data_dir: str, query_name: str, select_sql: str = "SELECT * FROM result"
) -> list[tuple]:
    """Return the rows of a reference query, or of `select_sql` run against it as the CTE `result`."""
    with connect(data_dir) as connection:
        return connection.execute(
            f"WITH result AS ({sql_definition(query_name)}) {select_sql}"
        ).fetchall()


def assert_matches_definition(
    actual_df: DataFrame, data_dir: str, query_name: str
) -> None:
    assert_matches_statement(actual_df, data_dir, sql_definition(query_name))


def assert_matches_statement(
    actual_df: DataFrame, data_dir: str, statement: str
) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        expected_types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets. Floats use a 1e-9 tolerance; other values must match exactly."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(map(tuple, actual), key=sort_key),
        sorted(map(tuple, expected), key=sort_key),
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
