"""Spark catalog database that exposes stored tables to SQL queries by name."""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from tillhouse.schemas import Table
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.partitions import PartitionValue

DEFAULT_NAMESPACE = "retail"


class TableLocationConflictError(ValueError):
    """The table name is already registered with a location under a different root."""


class Namespace:
    """Manages the external tables in database `name` that are located under `root`."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A namespace consists of letters, digits and underscores: {name!r}"
            )
        self._spark = spark
        self._name = name
        self._files = HadoopFileSystem(spark, root)
        self._root = self._files.qualified(root)
        self._checked: set[str] = set()

    def name(self, table: Table) -> str:
        return f"`{self._name}`.{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table is registered. Raise if its location is under a different root."""
        if not self._spark.catalog.tableExists(self.name(table)):
            return False
        if table.name not in self._checked:
            details = self._spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name(table)}"
            ).collect()
            location = next(
                (
                    row.data_type
                    for row in reversed(details)
                    if row.col_name == "Location"
                ),
                "",
            )
            if not _normalize_location(location).startswith(
                f"{_normalize_location(self._root)}/"
            ):
                raise TableLocationConflictError(
                    f"{self.name(table)} lies at {location}; use another namespace for {self._root}"
                )
            self._checked.add(table.name)
        return True

    def register(
        self, table: Table, path: str, partition_column: str | None = None
    ) -> None:
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self._name}` LOCATION {self._location(self._root)}"
        )
        self._files.make_folder(path)
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self._spark.sql(
            f"CREATE TABLE {self.name(table)} ({table.ddl}) USING parquet {partition_clause} LOCATION {self._location(path)}"
        )
        self._checked.add(table.name)

    def relocate(self, table: Table, path: str) -> None:
        self._spark.sql(
            f"ALTER TABLE {self.name(table)} SET LOCATION {self._location(path)}"
        )

    def show_partitions(
        self, table: Table, column: str, values: Collection[PartitionValue]
    ) -> None:
        """Register the partitions and refresh the table so readers see their current files."""
        if values:
            partition_specs = " ".join(
                f"PARTITION ({column} = '{value}')" for value in values
            )
            self._spark.sql(
                f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {partition_specs}"
            )
            self._spark.catalog.refreshTable(self.name(table))

    def _location(self, path: str) -> str:
        return (
            "'"
            + self._files.qualified(path).replace("\\", "\\\\").replace("'", "\\'")
            + "'"
        )


def _normalize_location(location: str) -> str:
    """Normalize a location URI, since Hadoop and the catalog format slashes and escapes differently."""
    return urlsplit(unquote(location)).geturl()
