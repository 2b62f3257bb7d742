"""Streaming jobs that run until all available input files have been processed.

Pass a persistent `root` to resume from a previous run and read only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.joins import append_rows
from tillhouse.queries import inputs
from tillhouse.schemas import BRONZE_LINES, BRONZE_ORDERS, Table
from tillhouse.sources.delivery import FEEDS
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import InputTableReader
from tillhouse.streaming.intake import CsvLineIngestion
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.orders import CurrentOrders, SilverOrders
from tillhouse.streaming.products import LineQuality, TopProducts
from tillhouse.streaming.revenue import LineRevenue, SalesMonthly


def stream_csv_intake(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest both CSV feeds and return per-file counts of skipped, stored and quarantined lines."""
    root = root or scratch_folder(spark)
    jobs = [CsvLineIngestion(spark, f"{root}/{feed.name}", feed) for feed in FEEDS]
    return append_rows(
        *map_concurrently(
            spark, lambda job: _run_until_caught_up(job, folder, job.feed.text), jobs
        )
    )


def stream_silver_orders(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Clean and deduplicate the orders of every snapshot as they arrive."""
    return _run_until_caught_up(
        SilverOrders(spark, root or scratch_folder(spark)), folder, BRONZE_ORDERS
    )


def stream_current_orders(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain the latest state of each order, including cancellations and returns."""
    return _run_until_caught_up(
        CurrentOrders(spark, root or scratch_folder(spark)), folder, BRONZE_ORDERS
    )


def stream_line_revenue(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Join the order line stream to the order stream and compute revenue per line."""
    return _run_until_caught_up(
        LineRevenue(spark, root or scratch_folder(spark)),
        folder,
        BRONZE_ORDERS,
        BRONZE_LINES,
    )


def stream_sales_monthly(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain the region-month sales mart, updating past months when late data arrives."""
    return _run_until_caught_up(
        SalesMonthly(spark, root or scratch_folder(spark)),
        folder,
        BRONZE_ORDERS,
        BRONZE_LINES,
    )


def stream_top_products(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Maintain monthly product rankings as lines arrive for known orders."""
    job = TopProducts(
        spark, root or scratch_folder(spark), inputs.orders(spark, folder)
    )
    return _run_until_caught_up(job, folder, BRONZE_LINES)


def stream_line_quality(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Count incoming order lines that violate a data quality rule, per snapshot and product."""
    return _run_until_caught_up(
        LineQuality(spark, root or scratch_folder(spark)), folder, BRONZE_LINES
    )


def _run_until_caught_up(job: StreamJob, folder: str, *tables: Table) -> DataFrame:
    return job.catch_up(*map(InputTableReader(job.spark, folder).stream, tables))
