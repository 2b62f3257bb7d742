"""Star schema loads and maintenance operations, each run on a sandbox copy of the existing warehouse."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, row_number, struct

from tillhouse.operators import constraints, facts, kpis, marts
from tillhouse.operators.joins import append_rows, flag_matches
from tillhouse.plans import line_fact, load, restatements
from tillhouse.plans.load import LoadMode
from tillhouse.queries import inputs, sandbox
from tillhouse.queries.inputs import DEFAULT_DAY
from tillhouse.schemas import (
    DIM_REGION,
    DIM_TIME,
    DIMENSIONS,
    FACT_BATCHES,
    FACT_PRODUCTS,
    FACT_SALES,
    FACTS,
    MONTH_COLUMNS,
    PRODUCT_MART,
    STAR_TABLES,
    Marts,
    StarSchema,
    Table,
)
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.tables import InputTableReader


def create_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the schema twice to a dimensions-only warehouse; return each table's columns and row count."""
    warehouse = sandbox.seeded_warehouse(spark, folder, DIMENSIONS).create().create()
    return append_rows(
        *(
            _describe_table(table.name, df)
            for table, df in warehouse.star().by_table().items()
        )
    )


def load_star_schema(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Extend both dimensions and refresh both fact tables from the gold marts; return the union of the facts."""
    return facts.union_facts(
        sandbox.refreshed_warehouse(spark, folder, day).star()
    ).drop(*MONTH_COLUMNS)


def load_dim_time(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Insert a snapshot's new months into the time dimension, preserving existing surrogate keys."""
    return _extend_dimension(spark, folder, day, DIM_TIME)


def load_dim_region(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Insert a snapshot's new regions into the region dimension, preserving existing surrogate keys."""
    return _extend_dimension(spark, folder, day, DIM_REGION)


def load_fact_order_lines(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Load a snapshot's cleaned lines into a fact table with time, region, customer and product foreign keys."""
    warehouse = sandbox.seeded_warehouse(spark, folder, DIMENSIONS)
    line_fact.load_line_fact(
        warehouse,
        day,
        inputs.order_dates(spark, folder),
        partial(inputs.sales, spark, folder),
    )
    return warehouse.read(line_fact.FACT_LINES)


def upsert_fact_sales(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Upsert a snapshot's region-month totals into the sales fact table; return it with each row's outcome."""
    return _upsert_fact(
        spark,
        folder,
        _build_sales_mart_only(spark, folder, day),
        [DIM_TIME, DIM_REGION],
        FACT_SALES,
    )


def upsert_fact_top_products(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Upsert a snapshot's rankings into the product fact table; return it with each row's outcome."""
    return _upsert_fact(
        spark,
        folder,
        marts.build_marts(inputs.sales(spark, folder, day)),
        [DIM_TIME],
        FACT_PRODUCTS,
    )


def revenue_by_region_month(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Upsert a snapshot, then return net revenue per region and month over the full warehouse history."""
    tables = [DIM_TIME, DIM_REGION, FACT_SALES]
    warehouse = sandbox.seeded_warehouse(spark, folder, tables)
    load.load_marts(
        warehouse, _build_sales_mart_only(spark, folder, day), LoadMode.UPSERT, tables
    )
    star = warehouse.star()
    return kpis.revenue_by_region_month(
        facts.star_join(star.fact_sales, star.dim_time, star.dim_region)
    )


def replace_fact_months(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Overwrite a snapshot's months in the product fact table, removing stale rankings and preserving other months."""
    warehouse = sandbox.seeded_warehouse(
        spark, folder, [DIM_TIME, FACT_PRODUCTS], by_month=True
    )
    gold_marts = marts.build_marts(inputs.sales(spark, folder, day))
    incoming_df = load.load_marts(
        warehouse, gold_marts, LoadMode.MONTHS, [DIM_TIME, FACT_PRODUCTS]
    ).fact_products
    return flag_matches(
        warehouse.read(FACT_PRODUCTS), incoming_df, FACT_PRODUCTS.key, "is_reloaded"
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each pending fact batch against the primary key, not-null and foreign key constraints."""
    reader = InputTableReader(spark, folder)
    return constraints.validate_batches(
        reader.read(FACT_BATCHES), *map(reader.extract, DIMENSIONS)
    ).drop("reasons")


def apply_fact_batches(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Merge the valid batches into the sales fact table; return it with the batch that last wrote each row."""
    warehouse = sandbox.seeded_warehouse(
        spark, folder, [DIM_TIME, DIM_REGION, FACT_SALES]
    )
    batches_df = InputTableReader(spark, folder).read(FACT_BATCHES)
    merged_df = restatements.apply_fact_batches(
        sandbox.new_lake(spark), warehouse, day, batches_df
    )
    return warehouse.read(FACT_SALES).join(
        merged_df.drop(*FACT_SALES.values), list(FACT_SALES.key), "left"
    )


def cluster_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite both fact tables sorted by key; return the sales facts with each row's file number and position."""
    warehouse = sandbox.seeded_warehouse(spark, folder, FACTS)
    load.cluster_facts(warehouse)
    sales_df = warehouse.read(FACT_SALES).selectExpr(
        "*", "_metadata.file_name", "_metadata.row_index + 1 AS row_no"
    )
    files_df = sales_df.groupBy("file_name").agg(F.min("time_id").alias("lowest"))
    numbered_files_df = files_df.withColumn(
        "file_no", row_number().over(Window.orderBy("lowest"))
    )
    return sales_df.join(numbered_files_df, "file_name").select(
        *FACT_SALES.columns, "file_no", "row_no"
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    column_structs = (
        struct(
            lit(column).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
        )
        for position, (column, dtype) in enumerate(df.dtypes, 1)
    )
    count_df = df.agg(count("*").alias("row_count"))
    return count_df.select(
        lit(table_name).alias("table_name"), inline(array(*column_structs)), "row_count"
    )


def _build_sales_mart_only(spark: SparkSession, folder: str, day: date) -> Marts:
    return Marts(
        checkpoint(marts.sales_mart(inputs.sales(spark, folder, day))),
        PRODUCT_MART.empty(spark),
    )


def _extend_dimension(
    spark: SparkSession, folder: str, day: date, dimension: Table
) -> DataFrame:
    warehouse = sandbox.seeded_warehouse(spark, folder, [dimension])
    existing_df = warehouse.read(dimension)
    gold_marts = Marts(
        marts.sales_mart(inputs.sales(spark, folder, day)), PRODUCT_MART.empty(spark)
    )
    load.load_marts(warehouse, gold_marts, tables=[dimension])
    flagged_df = flag_matches(
        warehouse.read(dimension), existing_df, dimension.key, "stood"
    )
    return flagged_df.selectExpr(*dimension.columns, "NOT stood AS is_new")


def _upsert_fact(
    spark: SparkSession,
    folder: str,
    gold_marts: Marts,
    dimensions: list[Table],
    fact: Table,
) -> DataFrame:
    warehouse = sandbox.seeded_warehouse(spark, folder, [*dimensions, fact])
    existing_df = warehouse.read(fact)
    incoming_df = load.load_marts(
        warehouse, gold_marts, LoadMode.UPSERT, [*dimensions, fact]
    ).by_table()[fact]
    return warehouse.read(fact).join(
        facts.upsert_outcomes(fact, existing_df, incoming_df), list(fact.key), "left"
    )
