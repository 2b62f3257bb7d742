"""Reader for a directory of input tables, each a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.snapshots import select_snapshot
from tillhouse.schemas import (
    BRONZE_LINES,
    BRONZE_ORDERS,
    STAR_TABLES,
    Snapshot,
    StarSchema,
    Table,
)
from tillhouse.sources.delivery import Feed, ParsedCsv, parse_numbered_text
from tillhouse.sources.files import HadoopFileSystem, create_file_stream_reader


def get_extract_table(table: Table) -> Table:
    """Return the input table holding an extract of a previously loaded warehouse table, e.g. `wh_fact_sales`."""
    return replace(table, name=f"wh_{table.name.removesuffix('_monthly')}")


@dataclass(frozen=True)
class InputTableReader:
    """Reads input tables with their declared schemas, in batch or streaming mode."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        path = self.path(table)
        if not HadoopFileSystem(self.spark, path).is_folder(path):
            # The file stream source requires a directory or glob; braces turn a single file name into a glob.
            path = f"{self.folder}/{{{table.name}.parquet}}"
        return create_file_stream_reader(self.spark).schema(table.ddl).parquet(path)

    def snapshot(self, table: Table, snapshot_date: date | None = None) -> DataFrame:
        """Read the rows for one ingestion date, or all rows if no date is given."""
        df = self.read(table)
        return df if snapshot_date is None else select_snapshot(df, snapshot_date)

    def raw(self, snapshot_date: date | None = None) -> Snapshot:
        return Snapshot(
            self.snapshot(BRONZE_ORDERS, snapshot_date),
            self.snapshot(BRONZE_LINES, snapshot_date),
        )

    def delivery(self, feed: Feed) -> ParsedCsv:
        """Read and parse a feed's table of numbered CSV lines."""
        return parse_numbered_text(feed, self.read(feed.text))

    def extract(self, table: Table) -> DataFrame:
        return self.read(get_extract_table(table))

    def extracted_star(self) -> StarSchema:
        return StarSchema(*map(self.extract, STAR_TABLES))
