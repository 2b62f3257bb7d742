"""The star schema as catalog tables, readable by name from any Spark SQL client."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.schemas import FACTS, STAR_TABLES, StarSchema, Table
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.namespace import DEFAULT_NAMESPACE, Namespace
from tillhouse.sources.partitions import Partitions
from tillhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Monthly fact partitions are small, so file-open overhead dominates the write. Spread it across this many tasks.
_MONTH_WRITERS = 8


class Warehouse:
    """Manages the four star schema tables in `namespace`, stored under `root`.

    A table is overwritten by writing a new directory and then updating its catalog location, so readers
    see either the old or the new data, and a failed write has no effect. The directories are the source
    of truth: `create` re-registers them if the catalog does not persist across sessions.

    With `by_month`, new fact tables are partitioned by `time_id` and each monthly partition is
    overwritten independently. Fact tables that already contain data keep their existing layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        by_month: bool = False,
    ):
        self.spark = spark
        self.namespace = namespace
        self._catalog = Namespace(spark, namespace, root)
        self._by_month = by_month
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)

    def name(self, table: Table) -> str:
        return self._catalog.name(table)

    def create(self, tables: Collection[Table] = STAR_TABLES) -> Warehouse:
        """Create the namespace and any missing tables, leaving existing tables unchanged.

        Raises if a table with the same name is located outside `root`, since it belongs to another warehouse.
        """
        for table in [table for table in tables if not self._catalog.has(table)]:
            self._register(table)
        return self

    def folder(self, table: Table) -> str:
        """Return the directory containing the table's current files."""
        versioned_table = self._versions(table)
        latest = versioned_table.latest()
        return latest.folder if latest else versioned_table.folder

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.name(table)).select(*table.columns)

    def star(self) -> StarSchema:
        return StarSchema(*map(self.read, STAR_TABLES))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table's current data."""
        if self._is_partitioned(table):
            incoming_time_ids = {
                row.time_id for row in df.select("time_id").distinct().collect()
            }
            self.replace_months(
                table,
                df,
                incoming_time_ids | set(map(int, self._months(table).all_current())),
            )
        else:
            row_count = self._versions(table).replace(df)
            self.show_latest(table)
            log.info("%s: stored %d rows", self.name(table), row_count)

    def show_latest(self, table: Table) -> None:
        """Update the table's catalog location to its latest version."""
        self._catalog.relocate(table, self.folder(table))

    def replace_months(
        self, fact_table: Table, df: DataFrame, time_ids: Collection[int]
    ) -> None:
        """Overwrite the given months with `df`.

        If the fact table is partitioned by month, other partitions are untouched. Otherwise it is fully rewritten.
        """
        if not self._is_partitioned(fact_table):
            self.replace(
                fact_table,
                self.read(fact_table)
                .filter(~col("time_id").isin(list(time_ids)))
                .union(fact_table.conform(df)),
            )
            return
        repartitioned_df = (
            fact_table.conform(df)
            .repartition(_MONTH_WRITERS, "time_id")
            .sortWithinPartitions(*fact_table.key)
        )
        self._months(fact_table).replace(time_ids, repartitioned_df)
        self._catalog.show_partitions(fact_table, "time_id", time_ids)
        log.info("%s: replaced %d months", self.name(fact_table), len(time_ids))

    def _register(self, table: Table) -> None:
        versioned_table = self._versions(table)
        month_partitions = self._months(table).all_current()
        if latest := versioned_table.latest():
            self._catalog.register(table, latest.folder)
        elif month_partitions or (self._by_month and table in FACTS):
            self._catalog.register(table, versioned_table.folder, "time_id")
            self._catalog.show_partitions(table, "time_id", month_partitions)
        else:
            self._catalog.register(table, f"{versioned_table.folder}/empty")

    def _is_partitioned(self, table: Table) -> bool:
        self.create([table])
        # The catalog lists partition columns last.
        return (
            table in FACTS
            and self.spark.table(self.name(table)).columns[-1] == "time_id"
        )

    def _versions(self, table: Table) -> VersionedTable:
        return VersionedTable(self.spark, self.root, table)

    def _months(self, fact_table: Table) -> Partitions:
        return Partitions(self._files, f"{self.root}/{fact_table.name}", "time_id")
