"""Dated Parquet snapshots under one root: `<root>/<layer>/<table>/ingestion_date=<date>`.

Writing a date again replaces what readers get for that date, and leaves other dates alone.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.snapshots import with_snapshot_date
from tillhouse.schemas import SNAPSHOT_COLUMN, Table
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.namespace import Namespace
from tillhouse.sources.partitions import Partitions

log = logging.getLogger(__name__)


class MissingSnapshotError(FileNotFoundError):
    """A snapshot was never written, or its write was not committed."""


class Lake:
    """Reads and writes the date-partitioned tables under `root`. Uncommitted snapshots are never read.

    If `namespace` is set, each written table is also registered in that catalog namespace with all its partitions.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, root)
        self._catalog = Namespace(spark, namespace, root) if namespace else None

    def snapshots(self, table: Table) -> Partitions:
        if table.folder is None:
            raise ValueError(f"{table.name} is not a lake table")
        return Partitions(self.files, f"{self.root}/{table.folder}", SNAPSHOT_COLUMN)

    def finished_folder(self, table: Table, day: date) -> str:
        snapshots = self.snapshots(table)
        folder = snapshots.current(day)
        if folder is None:
            raise MissingSnapshotError(
                f"No finished snapshot at {snapshots.folder(day)}"
            )
        return folder

    def dates(self, table: Table) -> list[date]:
        """Return the sorted dates that have a committed snapshot."""
        return sorted(map(date.fromisoformat, self.snapshots(table).all_current()))

    def read(self, table: Table, day: date) -> DataFrame:
        """Read one date's snapshot without listing or opening other partitions."""
        return self.read_dates(table, [day])

    def read_dates(self, table: Table, days: Sequence[date]) -> DataFrame:
        if not days:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", self.snapshots(table).root
        )
        return reader.parquet(
            *(self.finished_folder(table, day) for day in days)
        ).select(*table.columns)

    def write(self, table: Table, day: date, df: DataFrame) -> int:
        """Overwrite one date's snapshot, even if `df` is empty, and return the row count."""
        output_df = table.conform(with_snapshot_date(df, day)).drop(SNAPSHOT_COLUMN)
        row_count = self.snapshots(table).write(day, output_df)
        self.register(table)
        log.info("%s %s: wrote %d rows", table.name, day, row_count)
        return row_count

    def write_dates(self, table: Table, days: Sequence[date], df: DataFrame) -> None:
        """Overwrite the snapshots of several dates in one Spark job."""
        self.snapshots(table).replace(days, table.conform(df))
        self.register(table)

    def register(self, table: Table) -> None:
        """Sync the table's catalog entry with its partition folders, if a namespace is configured."""
        if self._catalog:
            if not self._catalog.has(table):
                self._catalog.register(
                    table, self.snapshots(table).root, SNAPSHOT_COLUMN
                )
            self._catalog.show_partitions(table, SNAPSHOT_COLUMN, self.dates(table))
