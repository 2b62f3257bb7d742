"""Build fact tables from marts and upsert them into existing fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from tillhouse.functions.money import rounded_ratio
from tillhouse.operators.dimensions import resolve_ids
from tillhouse.operators.joins import append_rows
from tillhouse.schemas import (
    MONEY_TYPE,
    DIM_REGION,
    DIM_TIME,
    FACT_PRODUCTS,
    FACT_SALES,
    Marts,
    StarSchema,
    Table,
)


def round_to_cents(sales_mart: DataFrame) -> DataFrame:
    """Round monetary columns half up to cents. Average order value is computed from the unrounded net revenue."""
    net_revenue = col("net_revenue")
    return sales_mart.withColumns(
        {
            "gross_revenue": col("gross_revenue").cast(MONEY_TYPE),
            "net_revenue": net_revenue.cast(MONEY_TYPE),
            "aov_net": rounded_ratio(net_revenue, col("orders_count"), 2).cast(
                MONEY_TYPE
            ),
        }
    )


def sales_fact(
    sales_mart: DataFrame, dim_time: DataFrame, dim_region: DataFrame
) -> DataFrame:
    """Build the sales fact table, rounding to cents and replacing months and regions with surrogate keys."""
    with_time_id = resolve_ids(round_to_cents(sales_mart), DIM_TIME, dim_time)
    return FACT_SALES.conform(resolve_ids(with_time_id, DIM_REGION, dim_region))


def product_fact(product_mart: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Build the product fact table with surrogate keys for months. Revenue is rounded to cents only here, after ranking."""
    return FACT_PRODUCTS.conform(resolve_ids(product_mart, DIM_TIME, dim_time))


def build_star_schema(
    marts: Marts, dim_time: DataFrame, dim_region: DataFrame
) -> StarSchema:
    """Build a star schema from the marts. The dimensions must already contain every referenced member."""
    sales = sales_fact(marts.sales, dim_time, dim_region)
    products = product_fact(marts.products, dim_time)
    return StarSchema(dim_time, dim_region, sales, products)


def upsert(fact: Table, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `existing` by key, leaving unmatched existing rows unchanged."""
    return fact.conform(
        append_rows(existing.join(incoming, list(fact.key), "left_anti"), incoming)
    )


def upsert_outcomes(fact: Table, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each key of the merged fact table with its `outcome`: inserted, updated or kept."""
    existing_keys = existing.select(*fact.key, lit(True).alias("stood"))
    incoming_keys = incoming.select(*fact.key, lit(True).alias("came"))
    outcome = (
        when(isnull("stood"), "inserted")
        .when(isnull("came"), "kept")
        .otherwise("updated")
    )
    return existing_keys.join(incoming_keys, list(fact.key), "full").select(
        *fact.key, outcome.alias("outcome")
    )


def merge_batches(batches: DataFrame) -> DataFrame:
    """Keep the row with the highest `batch_id` per key, which is equivalent to upserting the batches in order."""
    latest = max_by(struct(*FACT_SALES.values), "batch_id")
    return (
        batches.groupBy(*FACT_SALES.key)
        .agg(latest.alias("newest"), F.max("batch_id").alias("last_batch_id"))
        .select(*FACT_SALES.key, "newest.*", "last_batch_id")
    )


def cluster_by_key(fact: Table, df: DataFrame) -> DataFrame:
    """Cluster rows by key, keeping each month in one file, so that Parquet statistics enable data skipping."""
    return df.repartitionByRange("time_id").sortWithinPartitions(*fact.key)


def star_join(
    fact: DataFrame,
    dim_time: DataFrame | None = None,
    dim_region: DataFrame | None = None,
) -> DataFrame:
    """Join the fact table to the given dimensions to add their natural keys. Unmatched rows are dropped."""
    if dim_time is not None:
        fact = fact.join(dim_time, "time_id")
    if dim_region is not None:
        fact = fact.join(dim_region, "region_id")
    return fact


def union_facts(star: StarSchema) -> DataFrame:
    """Union both fact tables. `fact` identifies the source table and `member` holds the region or product id."""
    sales = star_join(
        star.fact_sales, star.dim_time, star.dim_region
    ).withColumnRenamed("region", "member")
    products = star_join(star.fact_products, star.dim_time).withColumnRenamed(
        "product_id", "member"
    )
    combined = append_rows(
        sales.withColumn("fact", lit("sales")),
        products.withColumn("fact", lit("top_products")),
    )
    return combined.select(
        "fact",
        *DIM_TIME.columns,
        "member",
        "region_id",
        *FACT_SALES.values,
        "rank_by_net_revenue",
    )
