"""Bronze-layer jobs that ingest raw CSV snapshots into the lake."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.defects import (
    DEFAULT_DEFECT_RATES,
    DefectRates,
    LineDefectInjector,
    OrderDefectInjector,
)
from tillhouse.operators.snapshots import snapshot_dates
from tillhouse.operators.synthetic import (
    DEFAULT_SHOP_CONFIG,
    ShopConfig,
    generate_synthetic_lines,
    generate_synthetic_orders,
    sequential_order_ids,
)
from tillhouse.plans.silver import quarantine_bad_records
from tillhouse.schemas import BRONZE_LINES, BRONZE_ORDERS, Snapshot
from tillhouse.sources.delivery import FEEDS
from tillhouse.sources.headers import read_by_header
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import land, read_landed, write_csv
from tillhouse.sources.scratch import checkpoint


def land_snapshots(
    lake: Lake, raw: Snapshot, days: Sequence[date] | None = None
) -> dict[str, int]:
    """Write the given snapshot dates (default: all in `raw`) to bronze and return the row count per table."""
    days = snapshot_dates(*raw) if days is None else sorted(set(days))
    tables = {BRONZE_ORDERS: raw.orders, BRONZE_LINES: raw.lines}
    counts = map_concurrently(
        lake.spark, lambda table: land(lake, table, days, tables[table]), tables
    )
    return {table.name: count for table, count in zip(tables, counts)}


def ingest_delivery(
    spark: SparkSession, delivery_path: str, root: str, day: date, strict: bool = False
) -> dict[str, int]:
    """Ingest the CSV files in `<delivery_path>/orders` and `<delivery_path>/order_items` as the snapshot for `day`.

    Each file is parsed using its own header. Both feeds are validated before either snapshot is overwritten.
    """
    lake = Lake(spark, root)
    # Landing reads the validated rows in full, so staging them as Parquet first would gain nothing from pruning.
    read_feed = partial(read_by_header, spark, store=checkpoint)
    parsed_feeds = map_concurrently(
        spark, lambda feed: read_feed(feed, f"{delivery_path}/{feed.name}"), FEEDS
    )
    return land_snapshots(
        lake,
        Snapshot(
            *(
                quarantine_bad_records(lake, day, parsed, strict)
                for parsed in parsed_feeds
            )
        ),
        [day],
    )


def read_landed_snapshots(lake: Lake, day: date | None = None) -> Snapshot:
    """Read the data written by `land_snapshots` for `day`, or for all dates if omitted."""
    return Snapshot(
        read_landed(lake, BRONZE_ORDERS, day), read_landed(lake, BRONZE_LINES, day)
    )


def synthetic_snapshot(
    spark: SparkSession,
    num_orders: int,
    day: date,
    config: ShopConfig = DEFAULT_SHOP_CONFIG,
    defect_rates: DefectRates = DEFAULT_DEFECT_RATES,
) -> Snapshot:
    """Generate `num_orders` synthetic orders and their lines, and inject defects into both."""
    orphan_number = defect_rates.orphan_order_id.removeprefix("ORD-")
    if orphan_number.isdigit() and 0 < int(orphan_number) <= num_orders:
        raise ValueError(
            f"{defect_rates.orphan_order_id} would be a real order; choose another id for orphans"
        )
    order_keys = sequential_order_ids(spark, num_orders, day)
    return Snapshot(
        BRONZE_ORDERS.conform(
            OrderDefectInjector(
                generate_synthetic_orders(order_keys, config), defect_rates
            ).plant_all()
        ),
        BRONZE_LINES.conform(
            LineDefectInjector(
                generate_synthetic_lines(order_keys, config), defect_rates
            ).plant_all()
        ),
    )


def write_delivery(lake: Lake, day: date, raw: Snapshot) -> dict[str, int]:
    """Write a snapshot in the source CSV format, without `row_seq`, as input for the cleaning stage."""
    tables = (replace(feed.bronze, types=feed.fields, key=()) for feed in FEEDS)
    return {
        table.name: write_csv(lake, table, day, df) for table, df in zip(tables, raw)
    }
