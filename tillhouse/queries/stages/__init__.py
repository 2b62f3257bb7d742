"""Batch pipeline stages from raw feeds to gold marts, run individually or end to end."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.functions.money import zero_if_null, total
from tillhouse.operators import marts
from tillhouse.operators.cleaning import clean_order_keys
from tillhouse.operators.facts import star_join
from tillhouse.operators.joins import append_rows
from tillhouse.operators.kpis import unpivot_reports
from tillhouse.plans import bronze, end_to_end, serving, silver
from tillhouse.queries import inputs, sandbox
from tillhouse.queries.inputs import DEFAULT_DAY
from tillhouse.schemas import (
    FACT_SALES,
    MONTH_COLUMNS,
    ORDER_ATTRIBUTES,
    ORDER_KEY,
    PRODUCT_MART,
    SALES_MART,
    SILVER_LINES,
    SILVER_ORDERS,
    SNAPSHOT_COLUMN,
    Table,
)
from tillhouse.sources.delivery import LINES_FEED, ORDERS_FEED, Feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.ledger import RunLedger
from tillhouse.sources.tables import InputTableReader


def run_end_to_end(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Run all stages on the CSV feeds and return the sales fact with each month's count of ranked products."""
    lake = sandbox.new_lake(spark)
    namespace = sandbox.new_namespace()
    end_to_end.run_end_to_end(
        spark, lake.root, day, InputTableReader(spark, folder).delivery, namespace
    )
    star = end_to_end.get_warehouse(lake, namespace).star()
    product_counts = star.fact_products.groupBy("time_id").count()
    return (
        star_join(star.fact_sales, star.dim_time, star.dim_region)
        .join(product_counts, "time_id", "left")
        .select(
            "region",
            *MONTH_COLUMNS,
            *FACT_SALES.values,
            zero_if_null("count").alias("top_product_rows"),
        )
    )


def publish_dashboard(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Load the CSV feeds, publish dashboard reports from the stored tables, and return one row per metric value."""
    lake = sandbox.new_lake(spark)
    namespace = sandbox.new_namespace()
    end_to_end.run_end_to_end(
        spark, lake.root, day, InputTableReader(spark, folder).delivery, namespace
    )
    report_names = serving.publish_dashboard(spark, lake.root, day, namespace)
    return unpivot_reports(
        {name: spark.table(f"{namespace}.{name}") for name in report_names}
    )


def resume_stopped_run(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Simulate a failure while writing the product mart, retry the run, and report which attempt wrote each table."""
    lake = sandbox.new_lake(spark)
    warehouse = sandbox.new_warehouse(spark)
    raw = inputs.raw(spark, folder, day)

    def run_attempt(target_lake: Lake) -> dict[str, int]:
        outputs = end_to_end.build_tables(
            target_lake, warehouse, day, lambda: raw, RunLedger(target_lake, day)
        )
        return {output.table_name: output.attempt for output in outputs}

    with suppress(sandbox.SimulatedFailure):
        run_attempt(sandbox.FailingLake(lake, PRODUCT_MART))
    attempt_by_table = run_attempt(lake)

    table_dfs = {
        table: lake.read(table, day)
        for table in (SILVER_ORDERS, SILVER_LINES, SALES_MART, PRODUCT_MART)
    }
    table_dfs |= warehouse.star().by_table()
    return append_rows(
        *(
            _summarize_table(table, df, attempt_by_table[table.name])
            for table, df in table_dfs.items()
        )
    )


def land_bronze_snapshots(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Land every raw snapshot as CSV, land `day` again, and read all orders back."""
    lake = sandbox.new_lake(spark)
    raw = inputs.raw(spark, folder)
    bronze.land_snapshots(lake, raw)
    bronze.land_snapshots(lake, raw, [day])
    return bronze.read_landed_snapshots(lake).orders


def read_orders_csv(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, strict: bool = False
) -> DataFrame:
    """Parse CSV into typed orders. Bad records are flagged and quarantined, or fail the run if `strict`."""
    return _read_feed(spark, folder, ORDERS_FEED, day, strict)


def read_order_items_csv(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, strict: bool = False
) -> DataFrame:
    """Parse CSV into typed order lines. Bad records are flagged and quarantined, or fail the run if `strict`."""
    return _read_feed(spark, folder, LINES_FEED, day, strict)


def bronze_to_silver(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Clean the CSV feeds and return the silver orders joined to their lines, including orders with no lines."""
    lake = sandbox.new_lake(spark)
    silver.bronze_to_silver(
        spark, lake.root, day, InputTableReader(spark, folder).delivery
    )
    snapshot = silver.read_silver(lake, day)
    unmatched_orders = snapshot.orders.join(
        snapshot.lines.select(*ORDER_KEY).distinct(), list(ORDER_KEY), "left_anti"
    )
    combined = append_rows(
        marts.lines_with_orders(snapshot, *ORDER_ATTRIBUTES), unmatched_orders
    )
    return combined.select("order_id", *ORDER_ATTRIBUTES, *SILVER_LINES.columns[1:])


def silver_orders(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Write a snapshot's orders to silver, dropping incomplete rows, deduplicating and filling missing categories."""
    lake = sandbox.new_lake(spark)
    silver.write_silver_orders(lake, day, inputs.read_raw_orders(spark, folder, day))
    return lake.read(SILVER_ORDERS, day)


def silver_order_items(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Write a snapshot's lines to silver, dropping orphans and invalid quantities or prices, and clamping discounts."""
    lake = sandbox.new_lake(spark)
    raw = inputs.raw(spark, folder, day)
    silver.write_silver_lines(lake, day, raw.lines, clean_order_keys(raw.orders))
    return lake.read(SILVER_LINES, day)


def sales_monthly_by_region(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Write units, gross and net revenue, order count and average order value per region and month."""
    return _round_trip_mart(
        SALES_MART, day, marts.sales_mart(inputs.sales(spark, folder, day))
    )


def top_products_monthly(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Write the products in each month's top ten ranks by net revenue, including ties."""
    return _round_trip_mart(
        PRODUCT_MART, day, marts.product_mart(inputs.sales(spark, folder, day))
    )


def line_revenue(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return each cleaned order line with its region, month, and gross and net revenue."""
    return marts.priced_lines(inputs.sales(spark, folder, day)).drop(SNAPSHOT_COLUMN)


def _read_feed(
    spark: SparkSession, folder: str, feed: Feed, day: date, strict: bool
) -> DataFrame:
    parsed = InputTableReader(spark, folder).delivery(feed)
    silver.quarantine_bad_records(sandbox.new_lake(spark), day, parsed, strict)
    return parsed.records()


def _round_trip_mart(table: Table, day: date, df: DataFrame) -> DataFrame:
    lake = sandbox.new_lake(df.sparkSession)
    lake.write(table, day, df)
    return lake.read(table, day).drop(SNAPSHOT_COLUMN)


def _summarize_table(table: Table, df: DataFrame, attempt: int) -> DataFrame:
    units = next(
        (total(name) for name in ("quantity", "items_sold") if name in table.types),
        lit(None),
    )
    return df.select(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        units.cast("bigint").alias("units"),
        lit(attempt).alias("attempt"),
    )
