"""Raw snapshots stored as CSV in a format that round-trips.

Unlike in a delivery, values may span lines and 'NA' is not a null token. The only lossy case is an
empty string, which is read back as null.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.schemas import SNAPSHOT_COLUMN, Table
from tillhouse.sources.lake import Lake

log = logging.getLogger(__name__)

# Quotes are escaped by doubling, with no other escape character. Surrounding whitespace and newlines are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of records per file.
_WRITE_OPTIONS = {"format": "csv", "maxRecordsPerFile": 1_000_000, **_CSV_OPTIONS}

# Label that distinguishes a landed snapshot from CSV treated as a shop delivery, which needs the delivery parser.
_LANDED = "landed"


def write_csv(lake: Lake, table: Table, day: date, df: DataFrame) -> int:
    """Overwrite one date's snapshot with CSV files that are treated as a delivery, and return the row count."""
    return lake.snapshots(table).write(
        day, _format_for_csv(table, df), **_WRITE_OPTIONS
    )


def land(lake: Lake, table: Table, days: Sequence[date], df: DataFrame) -> int:
    """Overwrite the snapshots for the given dates in a single scan and return the row count."""
    row_count = lake.snapshots(table).replace(
        days, _format_for_csv(table, df), _LANDED, keep_column=True, **_WRITE_OPTIONS
    )
    log.info("%s: landed %d rows of %d dates", table.name, row_count, len(days))
    return row_count


def _format_for_csv(table: Table, df: DataFrame) -> DataFrame:
    """Cast non-partition columns to strings, so timestamps include fractional seconds only when nonzero."""
    string_columns = {
        name: col(name).cast("string")
        for name in table.columns
        if name != SNAPSHOT_COLUMN
    }
    return table.conform(df).withColumns(string_columns)


def is_landed(lake: Lake, table: Table, day: date) -> bool:
    """Return whether the date's current snapshot was written by `land`."""
    return lake.snapshots(table).label(day) == _LANDED


def landed_dates(lake: Lake, table: Table) -> list[date]:
    return [day for day in lake.dates(table) if is_landed(lake, table, day)]


def read_landed(lake: Lake, table: Table, day: date | None = None) -> DataFrame:
    """Read the landed snapshot for `day`, or all landed snapshots if it is omitted."""
    days = [day] if day else landed_dates(lake, table)
    if not days:
        return table.empty(lake.spark)
    reader = lake.spark.read.schema(table.ddl).options(
        multiLine=True, mode="FAILFAST", enforceSchema=False, **_CSV_OPTIONS
    )
    return reader.csv(
        [lake.finished_folder(table, snapshot_date) for snapshot_date in days]
    )
