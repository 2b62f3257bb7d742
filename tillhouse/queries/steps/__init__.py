"""Individual batch pipeline steps exposed as queries, for tracing how a metric is derived."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, dimensions, facts, joins, kpis, marts, ordered
from tillhouse.quality import warehouse as checks
from tillhouse.queries import inputs, sandbox
from tillhouse.queries.inputs import DEFAULT_DAY
from tillhouse.schemas import (
    BRONZE_LINES,
    DIM_REGION,
    DIM_TIME,
    FACT_BATCHES,
    FACT_PRODUCTS,
    FACT_SALES,
    MONTH_COLUMNS,
    ORDER_FIELDS,
    SILVER_LINES,
    SILVER_ORDERS,
    SNAPSHOT_COLUMN,
)
from tillhouse.sources import landing
from tillhouse.sources.delivery import ORDERS_FEED
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.tables import InputTableReader


def snapshot_scan(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Read the raw orders for one ingestion date."""
    return inputs.read_raw_orders(spark, folder, day)


def csv_sink(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Land a snapshot's raw lines as CSV and read them back."""
    lake = sandbox.new_lake(spark)
    landing.land(lake, BRONZE_LINES, [day], inputs.read_raw_lines(spark, folder))
    return landing.read_landed(lake, BRONZE_LINES, day)


def parquet_sink(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Write the valid lines for `day` as a Parquet snapshot and read them back."""
    lake = sandbox.new_lake(spark)
    lake.write(
        SILVER_LINES,
        day,
        cleaning.valid_lines(inputs.read_raw_lines(spark, folder, day)),
    )
    return lake.read(SILVER_LINES, day)


def parquet_scan(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Write all order snapshots to a silver table and read back a single date."""
    lake = sandbox.new_lake(spark)
    lake.write_dates(
        SILVER_ORDERS,
        sorted({day, *inputs.order_dates(spark, folder)}),
        inputs.orders(spark, folder),
    )
    return lake.read(SILVER_ORDERS, day)


def warehouse_scan(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Load the warehouse and read the product fact table by name."""
    return sandbox.refreshed_warehouse(spark, folder, day).read(FACT_PRODUCTS)


def drop_missing_required(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Drop rows missing an order id, timestamp or customer from a snapshot's raw orders."""
    return cleaning.drop_missing_required(inputs.read_raw_orders(spark, folder, day))


def fill_unknown(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Fill missing regions and payment methods in a snapshot's raw orders with the unknown label."""
    return cleaning.fill_unknown(inputs.read_raw_orders(spark, folder, day))


def dedup_keep_first(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Deduplicate a snapshot's orders, keeping the earliest record that has all required fields."""
    return cleaning.deduplicate_orders(drop_missing_required(spark, folder, day))


def filter_positive_quantity(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return a snapshot's raw lines that have a positive quantity."""
    return cleaning.filter_positive_quantity(inputs.read_raw_lines(spark, folder, day))


def filter_positive_price(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return a snapshot's raw lines that have a positive price."""
    return cleaning.filter_positive_price(inputs.read_raw_lines(spark, folder, day))


def clamp_discount(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Clamp discounts in a snapshot's raw lines to the allowed range."""
    return cleaning.clamp_discount(inputs.read_raw_lines(spark, folder, day))


def remove_orphan_items(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return a snapshot's raw lines that have a matching cleaned order."""
    raw = inputs.raw(spark, folder, day)
    return cleaning.remove_orphans(raw.lines, cleaning.clean_order_keys(raw.orders))


def append_rows(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Union a snapshot's raw orders with the valid rows from the outlet's feed, keeping duplicates."""
    outlet_orders = InputTableReader(spark, folder).delivery(ORDERS_FEED).good_rows()
    return joins.append_rows(
        inputs.read_raw_orders(spark, folder, day), outlet_orders
    ).select(*ORDER_FIELDS)


def order_calendar(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the region, year and month of each cleaned order."""
    return marts.with_calendar(inputs.orders(spark, folder, day)).select(
        "order_id", "region", *MONTH_COLUMNS
    )


def items_with_orders(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Join cleaned lines to their orders to add region, year and month."""
    return marts.lines_with_orders(
        inputs.sales(spark, folder, day), "region", *MONTH_COLUMNS
    ).drop(SNAPSHOT_COLUMN)


def orders_count(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Count cleaned orders per region and month, including orders with no lines."""
    return marts.orders_per_region_month(inputs.orders(spark, folder, day)).drop(
        SNAPSHOT_COLUMN
    )


def region_month_totals(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Aggregate units, gross revenue and net revenue per region and month."""
    return marts.region_month_totals(
        marts.product_region_months(inputs.sales(spark, folder, day))
    ).drop(SNAPSHOT_COLUMN)


def attach_order_counts(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Add order counts to the region-month totals."""
    sales = inputs.sales(spark, folder, day)
    totals = marts.region_month_totals(marts.product_region_months(sales))
    return marts.attach_order_counts(totals, sales.orders).drop(SNAPSHOT_COLUMN)


def average_order_value(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute unrounded net revenue per order for each region and month."""
    mart = marts.sales_mart(inputs.sales(spark, folder, day))
    return mart.select(
        "region", *MONTH_COLUMNS, "net_revenue", "orders_count", "aov_net"
    )


def product_month_totals(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Aggregate units and net revenue per product and month."""
    return marts.product_month_totals(inputs.sales(spark, folder, day)).drop(
        SNAPSHOT_COLUMN, "gross_revenue"
    )


def product_dense_rank(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute each product's dense rank by net revenue within each month."""
    totals = checkpoint(product_month_totals(spark, folder, day))
    return ordered.with_dense_rank(
        totals, MONTH_COLUMNS, "net_revenue", "rank_by_net_revenue"
    )


def top_k_with_ties(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, k: int = 10
) -> DataFrame:
    """Return the products in each month's top `k` ranks, including ties, without writing the mart."""
    return marts.product_mart(inputs.sales(spark, folder, day), k).drop(SNAPSHOT_COLUMN)


def distinct_members(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return a snapshot's distinct months for the time dimension."""
    return dimensions.distinct_members(
        marts.sales_mart(inputs.sales(spark, folder, day)), MONTH_COLUMNS
    )


def conform_fact_types(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Round the sales mart's monetary columns to cents to match the warehouse schema."""
    return inputs.sales_in_cents(spark, folder, day).select(
        "region", *MONTH_COLUMNS, *FACT_SALES.values
    )


def resolve_surrogate_keys(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Resolve the time and region surrogate keys each sales mart row would get in the existing warehouse."""
    df = mart = checkpoint(marts.sales_mart(inputs.sales(spark, folder, day)))
    for dimension in (DIM_TIME, DIM_REGION):
        members = dimensions.extend_dimension(
            dimension, InputTableReader(spark, folder).extract(dimension), mart
        )
        df = dimensions.resolve_ids(df, dimension, members)
    return df.select("region", *MONTH_COLUMNS, *FACT_SALES.key)


def refresh_facts(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the sales fact table after a full refresh, which replaces all existing rows."""
    return sandbox.refreshed_warehouse(spark, folder, day).read(FACT_SALES)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join existing sales facts (null `batch_id`) and pending batches to the time and region dimensions."""
    reader = InputTableReader(spark, folder)
    sales_facts = joins.append_rows(
        reader.extract(FACT_SALES), reader.read(FACT_BATCHES)
    )
    joined = facts.star_join(
        sales_facts, reader.extract(DIM_TIME), reader.extract(DIM_REGION)
    )
    return joined.select("batch_id", "region", *MONTH_COLUMNS, *FACT_SALES.values)


def region_month_row_number(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Assign row numbers to each region's months by descending net revenue."""
    return kpis.rank_region_months(inputs.sales_in_cents(spark, folder, day))


def ordered_report(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return all region-months sorted by region, then by descending net revenue."""
    return kpis.sort_by_region_and_position(region_month_row_number(spark, folder, day))


def top_k_exact(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, k: int = 5
) -> DataFrame:
    """Return each region's top months by net revenue, at most `k` per region even when there are ties."""
    return kpis.top_months_per_region(inputs.sales_in_cents(spark, folder, day), k)


def previous_month_revenue(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return net revenue for each month and for the previous month with sales."""
    return kpis.with_previous_month(inputs.sales_in_cents(spark, folder, day))


def warehouse_row_counts(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Count the rows in each warehouse table after a load."""
    return checks.row_counts(sandbox.refreshed_warehouse(spark, folder, day).star())


def missing_time_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales facts with no matching time dimension row, separately for existing and pending rows."""
    return _count_check_violations(spark, folder, "missing_time_dim")


def missing_region_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales facts with no matching region dimension row, separately for existing and pending rows."""
    return _count_check_violations(spark, folder, "missing_region_dim")


def negative_revenue_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales facts with negative net revenue, separately for existing and pending rows."""
    return _count_check_violations(spark, folder, "negative_revenue_rows")


def negative_aov_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales facts with a negative derived average order value, separately for existing and pending rows."""
    return _count_check_violations(spark, folder, "negative_aov_rows")


def negative_items_sold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales facts with negative units sold, separately for existing and pending rows."""
    return _count_check_violations(spark, folder, "negative_items_sold_rows")


def negative_orders_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales facts with a negative order count, separately for existing and pending rows."""
    return _count_check_violations(spark, folder, "negative_orders_rows")


def _count_check_violations(
    spark: SparkSession, folder: str, check_name: str
) -> DataFrame:
    reader = InputTableReader(spark, folder)
    star = reader.extracted_star()
    pending_count = checks.count_fact_violations(
        star._replace(fact_sales=reader.read(FACT_BATCHES))
    ).select(check_name)
    return checks.count_fact_violations(star).select(
        check_name, pending_count.scalar().alias("in_waiting_batches")
    )
