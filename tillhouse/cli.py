"""Command-line interface: `python -m tillhouse <command>`. Each command runs one job on a lake under --root."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.defects import DefectRates
from tillhouse.operators.kpis import dashboard_reports
from tillhouse.operators.synthetic import ShopConfig
from tillhouse.plans import (
    bronze,
    end_to_end,
    export,
    gold,
    history,
    line_fact,
    load,
    restatements,
    retention,
    serving,
    silver,
)
from tillhouse.quality.profiles import profile_snapshots
from tillhouse.quality.warehouse import warehouse_checks
from tillhouse.queries.catalog import all_queries
from tillhouse.schemas import (
    FACT_BATCHES,
    PRODUCT_MART,
    SALES_MART,
    SILVER_LINES,
    SILVER_ORDERS,
)
from tillhouse.session import build_session, fit_to_input
from tillhouse.sources.database import Database
from tillhouse.sources.delivery import FEEDS
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.lake import Lake
from tillhouse.sources.namespace import DEFAULT_NAMESPACE
from tillhouse.sources.tables import InputTableReader
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.intake import CsvFileIngestion

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_CSV_BYTES_PER_ORDER = 250

_OPTIONS = {
    "--root": {"required": True, "help": "the lake's folder"},
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the snapshot's ingestion date",
    },
    "--tables": {"required": True, "help": "a folder of input tables"},
    "--namespace": {
        "default": DEFAULT_NAMESPACE,
        "help": "the warehouse's name in the catalog",
    },
    "--mode": {
        "type": load.LoadMode,
        "choices": list(load.LoadMode),
        "default": load.LoadMode.REFRESH,
    },
    "--strict": {"action": "store_true", "help": "stop on any malformed CSV line"},
    "--fresh": {
        "action": "store_true",
        "help": "start over instead of finishing a stopped run",
    },
    "--orders": {"type": int, "default": 10_000, "help": "how many orders to generate"},
    "--customers": {"type": int, "default": ShopConfig.customers},
    "--products": {"type": int, "default": ShopConfig.products},
    "--orphan-id": {
        "default": DefectRates.orphan_order_id,
        "help": "the order id of planted orphan lines",
    },
    "--seed": {"type": int, "default": ShopConfig.seed},
    "--show": {"type": int, "default": 50, "help": "how many rows of a table to print"},
    "--url": {"required": True, "help": "the database's JDBC URL"},
    "--properties": {
        "type": Path,
        "help": "a JSON file with user, password and other JDBC options",
    },
    "--schema": {
        "help": "the database schema to export into; without it, the connection's default"
    },
    "--delivery": {
        "required": True,
        "help": "a folder with CSV files in its subfolders orders and order_items",
    },
    "--into": {
        "default": "history",
        "help": "the tables' folder in the lake; a new one rebuilds them",
    },
    "--feed": {"required": True, "choices": [feed.name for feed in FEEDS]},
    "--inbox": {"required": True, "help": "the folder in which CSV files arrive"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--snapshot": {
        "type": date.fromisoformat,
        "help": "the ingestion date, for a query of one snapshot",
    },
    "--state": {
        "help": "a lasting folder, for a streaming query to continue where it left off"
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it the result is printed"
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    mode = getattr(args, "mode", load.LoadMode.REFRESH)
    return end_to_end.get_warehouse(
        Lake(spark, args.root), args.namespace, mode
    ).create()


def _print_results(results: Mapping[str, object]) -> None:
    for name, result in results.items():
        print(f"{name}: {result}")


def _show_tables(tables: Mapping[str, DataFrame], num_rows: int) -> None:
    for name, table in tables.items():
        print(name)
        table.show(num_rows, truncate=False)


@_register_command(
    "generate",
    "--root",
    "--date",
    "--orders",
    "--customers",
    "--products",
    "--orphan-id",
    "--seed",
)
def _generate(spark: SparkSession, args: Arguments) -> None:
    """Write a synthetic CSV delivery, with injected defects, to bronze."""
    shop_config = ShopConfig(
        args.seed, customers=args.customers, products=args.products
    )
    defect_rates = DefectRates(args.seed, orphan_order_id=args.orphan_id)
    raw = bronze.synthetic_snapshot(
        spark, args.orders, args.date, shop_config, defect_rates
    )
    _print_results(bronze.write_delivery(Lake(spark, args.root), args.date, raw))
    profile_snapshots(raw, args.orphan_id).show(truncate=False)


@_register_command("land", "--root", "--tables")
def _land(spark: SparkSession, args: Arguments) -> None:
    """Land every snapshot of the raw order and line tables in bronze, as CSV."""
    _print_results(
        bronze.land_snapshots(
            Lake(spark, args.root), InputTableReader(spark, args.tables).raw()
        )
    )


@_register_command("ingest", "--root", "--date", "--delivery", "--strict")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest a delivery into bronze, parsing each file with its own header."""
    _print_results(
        bronze.ingest_delivery(spark, args.delivery, args.root, args.date, args.strict)
    )


@_register_command("silver", "--root", "--date", "--strict")
def _silver(spark: SparkSession, args: Arguments) -> None:
    """Clean one bronze snapshot and write it to silver."""
    _print_results(
        silver.bronze_to_silver(spark, args.root, args.date, strict=args.strict)
    )


@_register_command("gold", "--root", "--date")
def _gold(spark: SparkSession, args: Arguments) -> None:
    """Build both marts from one silver snapshot."""
    _print_results(gold.silver_to_gold(spark, args.root, args.date))


@_register_command("schema", "--root", "--namespace")
def _schema(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse namespace and any missing tables."""
    _create_warehouse(spark, args)


@_register_command("load", "--root", "--date", "--namespace", "--mode")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Load one snapshot of the marts into the star schema."""
    load.load_star_schema(
        Lake(spark, args.root), _create_warehouse(spark, args), args.date, args.mode
    )


@_register_command("check", "--root", "--namespace")
def _check(spark: SparkSession, args: Arguments) -> int:
    """Run the ten warehouse data quality checks. The exit status is 1 if any fails."""
    checks = end_to_end.log_checks(
        warehouse_checks(_create_warehouse(spark, args).star())
    )
    _print_results({check.check_name: check.row_count for check in checks})
    return int(any(check.passed is False for check in checks))


@_register_command("report", "--root", "--namespace", "--show")
def _report(spark: SparkSession, args: Arguments) -> None:
    """Print the dashboard reports from the warehouse."""
    _show_tables(dashboard_reports(_create_warehouse(spark, args).star()), args.show)


@_register_command(
    "run", "--root", "--date", "--namespace", "--mode", "--strict", "--fresh", "--show"
)
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline on one bronze snapshot: silver, gold, warehouse load, checks and dashboard."""
    options = {
        "namespace": args.namespace,
        "mode": args.mode,
        "strict": args.strict,
        "fresh": args.fresh,
    }
    report = end_to_end.run_end_to_end(spark, args.root, args.date, **options)
    _print_results({check.check_name: check.row_count for check in report.checks})
    _publish(spark, args)


@_register_command("publish", "--root", "--date", "--namespace", "--show")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Materialize a completed run's dashboard reports, and make them, silver and gold queryable by name."""
    _show_tables(
        serving.publish_dashboard(spark, args.root, args.date, args.namespace),
        args.show,
    )


@_register_command("audit", "--root", "--date", "--namespace")
def _audit(spark: SparkSession, args: Arguments) -> None:
    """After a run, quarantine the rows that cleaning removed and reconcile totals across all stages."""
    lake = Lake(spark, args.root)
    raw = silver.read_raw(lake, args.date)
    silver.quarantine_orders(lake, [args.date], raw.orders)
    silver.quarantine_lines(lake, [args.date], raw)
    end_to_end.reconcile(lake, _create_warehouse(spark, args), args.date, raw).show(
        truncate=False
    )


@_register_command("backfill", "--root")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild silver and gold for every landed snapshot."""
    print(*gold.backfill_landed(Lake(spark, args.root)), sep="\n")


@_register_command("history", "--root", "--into")
def _history(spark: SparkSession, args: Arguments) -> None:
    """Update the customer and product dimensions, product totals and order history from silver."""
    lake = Lake(spark, args.root)
    root = f"{lake.root}/{args.into}"
    snapshot_dates = lake.dates(SILVER_ORDERS)
    history.load_customers(
        spark, root, snapshot_dates, partial(lake.read, SILVER_ORDERS)
    )
    history.load_products(
        spark, root, snapshot_dates, partial(silver.read_silver, lake)
    )
    history.update_product_totals(
        spark, root, snapshot_dates, partial(silver.read_silver, lake)
    )
    history.update_order_history(
        spark, root, snapshot_dates, partial(lake.read, SILVER_ORDERS)
    )
    print(*history.applied_dates(history.product_totals_table(spark, root)), sep="\n")


@_register_command("lines", "--root", "--date", "--namespace")
def _lines(spark: SparkSession, args: Arguments) -> None:
    """Load one silver snapshot into the line-level fact table, with the customer and product dimensions."""
    lake = Lake(spark, args.root)
    read_sales = partial(silver.read_silver, lake)
    line_fact.load_line_fact(
        _create_warehouse(spark, args),
        args.date,
        lake.dates(SILVER_ORDERS),
        read_sales,
        stored=True,
    )


@_register_command("restate", "--root", "--date", "--tables", "--namespace")
def _restate(spark: SparkSession, args: Arguments) -> None:
    """Apply pending restatement batches to the sales fact table."""
    batches = InputTableReader(spark, args.tables).read(FACT_BATCHES)
    restatements.apply_fact_batches(
        Lake(spark, args.root), _create_warehouse(spark, args), args.date, batches
    )


@_register_command("cluster", "--root", "--namespace")
def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Rewrite both fact tables sorted by key."""
    load.cluster_facts(_create_warehouse(spark, args))


@_register_command(
    "export", "--root", "--namespace", "--url", "--properties", "--schema"
)
def _export(spark: SparkSession, args: Arguments) -> None:
    """Publish the star schema to a relational database."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(spark, args.url, properties, schema=args.schema)
    _print_results(
        export.export_star_schema(_create_warehouse(spark, args).star(), database)
    )


@_register_command("intake", "--root", "--feed", "--inbox", "--every", "--show")
def _intake(spark: SparkSession, args: Arguments) -> None:
    """Incrementally ingest new CSV files from an inbox, for `silver` or `run` to clean."""
    feed = next(feed for feed in FEEDS if feed.name == args.feed)
    job = CsvFileIngestion(
        spark, silver.intake_root(Lake(spark, args.root), feed), feed
    )
    job.start(job.watch(args.inbox), interval=args.every).awaitTermination()
    job.read().show(args.show, truncate=False)


@_register_command("expired", "--root")
def _list_expired(spark: SparkSession, args: Arguments) -> None:
    """List the folders that newer versions have replaced, for a retention job to delete."""
    for folder in retention.expired_folders(Lake(spark, args.root)):
        print(folder)


@_register_command(
    "query", "name", "--tables", "--snapshot", "--state", "--output", "--show"
)
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    query = all_queries()[args.name]
    parameters = inspect.signature(query).parameters
    if args.snapshot and "day" not in parameters:
        raise SystemExit(f"{args.name} does not work on a single snapshot")
    if args.state and "root" not in parameters:
        raise SystemExit(f"{args.name} is not a streaming query")
    query_kwargs = {"day": args.snapshot, "root": args.state}
    result = query(
        spark,
        args.tables,
        **{name: value for name, value in query_kwargs.items() if value},
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _input_paths(lake: Lake, args: Arguments) -> list[str]:
    """Return the lake paths that the command reads."""
    bronze_tables = [feed.bronze for feed in FEEDS]
    silver_tables = [SILVER_ORDERS, SILVER_LINES]
    match args.command:
        case "silver" | "run" | "audit":
            return [
                path
                for feed in FEEDS
                for path in silver.raw_paths(lake, feed, args.date)
            ]
        case "gold" | "publish":
            return [lake.snapshots(table).folder(args.date) for table in silver_tables]
        case "load":
            return [
                lake.snapshots(table).folder(args.date)
                for table in (SALES_MART, PRODUCT_MART)
            ]
        case "backfill":
            return [lake.snapshots(table).root for table in bronze_tables]
        case "history" | "lines":
            return [lake.snapshots(table).root for table in silver_tables]
    return [f"{lake.root}/warehouse"]


def _estimate_input_bytes(spark: SparkSession, args: Arguments) -> int | None:
    """Estimate the command's input size in bytes. Return None for an unbounded stream, whose size is unknown."""
    options = vars(args)
    if options.get("every") or options.get("state"):
        return None
    if "orders" in options:
        return args.orders * _CSV_BYTES_PER_ORDER
    if (
        folder := options.get("tables")
        or options.get("inbox")
        or options.get("delivery")
    ):
        return HadoopFileSystem(spark, folder).size(folder)
    lake = Lake(spark, args.root)
    return sum(map(lake.files.size, _input_paths(lake, args)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        _print_results({name: query.__doc__ for name, query in all_queries().items()})
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    spark = build_session()
    if (input_bytes := _estimate_input_bytes(spark, args)) is not None:
        fit_to_input(spark, input_bytes)
    return handler(spark, args) or 0
