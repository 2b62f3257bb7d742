"""Clean raw deliveries and write the date-partitioned silver and quarantine tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.cleaning import clean_lines, clean_orders
from tillhouse.operators.snapshots import select_snapshot, with_snapshot_date
from tillhouse.quality.rejects import rejected_lines, rejected_orders
from tillhouse.schemas import (
    BRONZE_LINES,
    BRONZE_ORDERS,
    SILVER_LINES,
    SILVER_ORDERS,
    Snapshot,
    Table,
)
from tillhouse.sources.delivery import (
    FEEDS,
    InvalidDeliveryError,
    FeedReader,
    Feed,
    ParsedCsv,
    HeaderMismatchError,
    read_csv_files,
)
from tillhouse.sources.headers import read_by_header
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import is_landed, read_landed
from tillhouse.sources.scratch import stage
from tillhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

REJECTED_ORDERS = Table(
    "rejected_orders",
    {**BRONZE_ORDERS.types, "reason": "string", "kept_row_seq": "bigint"},
    folder="quarantine/orders",
)
REJECTED_LINES = Table(
    "rejected_order_items",
    {**BRONZE_LINES.types, "reason": "string"},
    folder="quarantine/order_items",
)


class RowCounts(NamedTuple):
    """A table's row counts before and after cleaning."""

    before: int
    after: int


def quarantine_bad_records(
    lake: Lake, day: date, parsed: ParsedCsv, strict: bool = False
) -> DataFrame:
    """Quarantine malformed records and return the valid rows, using `day` as the snapshot date for both.

    If `strict` is set, any malformed record fails the run after the quarantine table is written.
    """
    quarantine = parsed.feed.quarantine
    malformed_count = lake.write(
        quarantine, day, _compact_partitions(parsed.bad_lines())
    )
    if malformed_count and strict:
        raise InvalidDeliveryError(
            f"{malformed_count} malformed lines in {parsed.feed.name}; see {lake.finished_folder(quarantine, day)}"
        )
    return with_snapshot_date(parsed.good_rows(), day)


def intake_root(lake: Lake, feed: Feed) -> str:
    """Return the root path of a feed's streaming ingestion tables."""
    return f"{lake.root}/intake/{feed.name}"


def raw_paths(lake: Lake, feed: Feed, day: date) -> list[str]:
    """Return the input paths that `read_feed` checks for `day`."""
    folder = lake.snapshots(feed.bronze).folder(day)
    intake = _intake_table(lake, feed)
    return [
        f"{folder}/{name}" for name in lake.files.names(folder)
    ] + intake.live_folders()


def read_feed(lake: Lake, feed: Feed, day: date, strict: bool = False) -> DataFrame:
    """Read a feed's valid rows for `day` from streaming ingestion, landed data or CSV files in its bronze folder."""
    folder = lake.snapshots(feed.bronze).folder(day)
    intake = _intake_table(lake, feed)
    if (
        intake.latest()
        and not (ingested_df := select_snapshot(intake.read(), day)).isEmpty()
    ):
        if lake.files.names(folder):
            raise InvalidDeliveryError(
                f"{feed.name} of {day} lie both in {folder} and in {intake.folder}"
            )
        return ingested_df
    if is_landed(lake, feed.bronze, day):
        return stage(read_landed(lake, feed.bronze, day))
    try:
        parsed = read_csv_files(lake.spark, feed, folder)
    except HeaderMismatchError:
        parsed = read_by_header(lake.spark, feed, folder)
    return quarantine_bad_records(lake, day, parsed, strict)


def read_raw(
    lake: Lake, day: date, delivery: FeedReader | None = None, strict: bool = False
) -> Snapshot:
    """Read the valid raw rows for `day` from `delivery` if given, otherwise from the lake."""

    def read_valid_rows(feed: Feed) -> DataFrame:
        return (
            quarantine_bad_records(lake, day, delivery(feed), strict)
            if delivery
            else read_feed(lake, feed, day, strict)
        )

    return Snapshot(*map_concurrently(lake.spark, read_valid_rows, FEEDS))


def _intake_table(lake: Lake, feed: Feed) -> VersionedTable:
    return VersionedTable(lake.spark, intake_root(lake, feed), feed.bronze)


def write_silver_orders(lake: Lake, day: date, orders: DataFrame) -> RowCounts:
    """Clean raw orders and overwrite the silver partition for `day`."""
    return _write_cleaned(lake, SILVER_ORDERS, day, orders, clean_orders(orders))


def write_silver_lines(
    lake: Lake, day: date, lines: DataFrame, valid_orders: DataFrame | None = None
) -> RowCounts:
    """Clean raw order lines and overwrite the silver partition for `day`.

    Orphan lines are detected against `valid_orders`, which defaults to the stored silver orders for `day`.
    """
    if valid_orders is None:
        valid_orders = lake.read(SILVER_ORDERS, day)
    return _write_cleaned(
        lake, SILVER_LINES, day, lines, clean_lines(lines, valid_orders)
    )


def _write_cleaned(
    lake: Lake, table: Table, day: date, raw_df: DataFrame, cleaned_df: DataFrame
) -> RowCounts:
    counts = RowCounts(
        *map_concurrently(
            lake.spark, call, [raw_df.count, lambda: lake.write(table, day, cleaned_df)]
        )
    )
    log.info("%s %s: %d rows before cleaning, %d after", table.name, day, *counts)
    return counts


def bronze_to_silver(
    spark: SparkSession,
    root: str,
    day: date,
    delivery: FeedReader | None = None,
    strict: bool = False,
) -> dict[str, RowCounts]:
    """Clean the delivery for `day` and overwrite that partition in both silver tables."""
    lake = Lake(spark, root)
    raw = read_raw(lake, day, delivery, strict)
    return {
        SILVER_ORDERS.name: write_silver_orders(lake, day, raw.orders),
        SILVER_LINES.name: write_silver_lines(lake, day, raw.lines),
    }


def read_silver(lake: Lake, day: date) -> Snapshot:
    return Snapshot(lake.read(SILVER_ORDERS, day), lake.read(SILVER_LINES, day))


def quarantine_orders(lake: Lake, days: Sequence[date], orders: DataFrame) -> None:
    """Quarantine the full order rows rejected during cleaning for `days`, with their rejection reasons."""
    lake.write_dates(
        REJECTED_ORDERS, days, _compact_partitions(rejected_orders(orders))
    )


def quarantine_lines(lake: Lake, days: Sequence[date], raw: Snapshot) -> None:
    """Quarantine the order lines rejected during cleaning for `days`, with their rejection reasons."""
    lake.write_dates(REJECTED_LINES, days, _compact_partitions(rejected_lines(raw)))


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance after a selective filter to avoid writing one small file per scan task."""
    return df.hint("rebalance")
