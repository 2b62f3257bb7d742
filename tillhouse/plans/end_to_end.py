"""Resumable end-to-end pipeline for one snapshot, from raw data to quality checks and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.kpis import standard_reports
from tillhouse.operators.marts import build_marts
from tillhouse.plans.load import LoadMode, load_star_schema
from tillhouse.plans.silver import (
    raw_paths,
    read_raw,
    read_silver,
    write_silver_lines,
    write_silver_orders,
)
from tillhouse.quality.reconciliation import find_mismatches, stage_totals
from tillhouse.quality.warehouse import warehouse_checks
from tillhouse.schemas import (
    FACT_SALES,
    PRODUCT_MART,
    SALES_MART,
    SILVER_LINES,
    SILVER_ORDERS,
    SNAPSHOT_COLUMN,
    STAR_TABLES,
    Snapshot,
    Table,
)
from tillhouse.sources.delivery import FEEDS, FeedReader, ParsedCsv
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import TableOutput, RunLedger
from tillhouse.sources.namespace import DEFAULT_NAMESPACE
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A pipeline run's output tables, check results and reports in display order."""

    outputs: list[TableOutput]
    checks: list[Row]
    reports: dict[str, DataFrame]


def get_warehouse(
    lake: Lake, namespace: str = DEFAULT_NAMESPACE, mode: LoadMode = LoadMode.REFRESH
) -> Warehouse:
    """Return the warehouse under the lake root. The load mode determines a new warehouse's partition layout."""
    return Warehouse(
        lake.spark,
        f"{lake.root}/warehouse",
        namespace,
        by_month=mode == LoadMode.MONTHS,
    )


def build_tables(
    lake: Lake,
    warehouse: Warehouse,
    day: date,
    raw_loader: Callable[[], Snapshot],
    ledger: RunLedger,
    mode: LoadMode = LoadMode.REFRESH,
) -> Iterator[TableOutput]:
    """Write the silver, gold and warehouse tables, yielding each output as it completes.

    A table completed by an earlier attempt is reused unless an upstream table has since been
    rewritten. `raw_loader` is not called if both silver tables are reused.
    """
    get_raw = cache(raw_loader)
    get_marts = cache(lambda: build_marts(read_silver(lake, day)))
    steps: list[tuple[Sequence[Table], Callable[[], object]]] = [
        ([SILVER_ORDERS], lambda: write_silver_orders(lake, day, get_raw().orders)),
        ([SILVER_LINES], lambda: write_silver_lines(lake, day, get_raw().lines)),
        ([SALES_MART], lambda: lake.write(SALES_MART, day, get_marts().sales)),
        ([PRODUCT_MART], lambda: lake.write(PRODUCT_MART, day, get_marts().products)),
        (STAR_TABLES, lambda: load_star_schema(lake, warehouse, day, mode)),
    ]

    def get_table_path(table: Table) -> str | None:
        return (
            warehouse.folder(table)
            if table in STAR_TABLES
            else lake.snapshots(table).current(day)
        )

    upstream_attempt = 0
    for tables, write in steps:
        outputs = [
            ledger.finished(table.name, get_table_path(table)) for table in tables
        ]
        if all(output and output.attempt >= upstream_attempt for output in outputs):
            log.info(
                "%s: kept from attempt %d",
                ", ".join(table.name for table in tables),
                outputs[0].attempt,
            )
        else:
            write()
            outputs = [
                ledger.record(table.name, get_table_path(table)) for table in tables
            ]
        upstream_attempt = max(output.attempt for output in outputs)
        yield from outputs


def log_checks(checks: DataFrame) -> list[Row]:
    """Log and return the ten warehouse checks: table row counts first, then violation counts."""
    results = sorted(
        checks.collect(), key=lambda check: (check.passed is not None, check.check_name)
    )
    for check in results:
        log.log(
            logging.WARNING if check.passed is False else logging.INFO,
            "%s: %d",
            check.check_name,
            check.row_count,
        )
    return results


def publish(
    lake: Lake, day: date, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each report under its name and `day`, and return the reports read back from storage.

    Reports have only a few rows per month or region, so each is written as one file to preserve its sort order.
    """

    def write_report(name: str) -> DataFrame:
        table = Table(
            name,
            {**dict(reports[name].dtypes), SNAPSHOT_COLUMN: "date"},
            folder=f"reports/{name}",
        )
        lake.write(table, day, reports[name].coalesce(1))
        return lake.read(table, day).drop(SNAPSHOT_COLUMN)

    return dict(zip(reports, map_concurrently(lake.spark, write_report, reports)))


def reconcile(lake: Lake, warehouse: Warehouse, day: date, raw: Snapshot) -> DataFrame:
    """Return control totals for each stage after a full refresh. Mismatches downstream of silver are logged as errors."""
    stages = (
        raw,
        read_silver(lake, day),
        lake.read(SALES_MART, day),
        warehouse.read(FACT_SALES),
    )
    totals = checkpoint(stage_totals(*stages))
    for mismatch in find_mismatches(totals):
        log.error("%s: %s", day, mismatch)
    return totals


def run_end_to_end(
    spark: SparkSession,
    root: str,
    day: date,
    delivery: FeedReader | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    mode: LoadMode = LoadMode.REFRESH,
    strict: bool = False,
    fresh: bool = False,
) -> RunReport:
    """Run every pipeline stage on `delivery`, which defaults to the bronze CSV files for `day` under `root`.

    A failed stage raises and stops the run. Calling again resumes it, or restarts it if the options
    or the input have changed, or if `fresh` is set. Files in the lake are fingerprinted by name, size
    and modification time, and an explicit `delivery` by its content.
    """
    lake = Lake(spark, root)
    warehouse = get_warehouse(lake, namespace, mode).create()
    if delivery:
        parsed_feeds = {
            csv.feed.name: csv for csv in map_concurrently(spark, delivery, FEEDS)
        }
        input_fingerprint = map_concurrently(
            spark, ParsedCsv.digest, parsed_feeds.values()
        )
        raw_loader = partial(
            read_raw, lake, day, lambda feed: parsed_feeds[feed.name], strict
        )
    else:
        input_fingerprint = [
            lake.files.stamp(raw_paths(lake, feed, day)) for feed in FEEDS
        ]
        raw_loader = partial(read_raw, lake, day, None, strict)
    run_signature = json.dumps(
        {
            "namespace": namespace,
            "mode": mode,
            "strict": strict,
            "input": input_fingerprint,
        }
    )
    ledger = RunLedger(lake, day, fresh, run_signature)
    outputs = list(build_tables(lake, warehouse, day, raw_loader, ledger, mode))
    star = warehouse.star()
    reports = publish(
        lake,
        day,
        {"warehouse_checks": warehouse_checks(star), **standard_reports(star)},
    )
    checks = log_checks(reports.pop("warehouse_checks"))
    ledger.close()
    return RunReport(outputs, checks, reports)
