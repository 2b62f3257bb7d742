"""Explicit schemas and keys for the core tables. Readers never use schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

GROSS_REVENUE_TYPE = "decimal(20,2)"
NET_REVENUE_TYPE = "decimal(20,4)"
MONEY_TYPE = "decimal(18,2)"

SNAPSHOT_COLUMN = "ingestion_date"
MONTH_COLUMNS = ("year", "month")

# Every delivery is a full snapshot that reuses order ids, so keys include the snapshot date.
ORDER_KEY = ("order_id", SNAPSHOT_COLUMN)
REGION_MONTH_KEY = (SNAPSHOT_COLUMN, "region", *MONTH_COLUMNS)
PRODUCT_MONTH_KEY = (SNAPSHOT_COLUMN, "product_id", *MONTH_COLUMNS)

ORDER_ATTRIBUTES = (
    "order_ts",
    "customer_id",
    "region",
    "payment_method",
    "order_status",
    "currency",
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types, key and, for lake tables, storage folder."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    folder: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.types if name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


ORDER_FIELDS = {
    "order_id": "string",
    "order_ts": "timestamp_ntz",
    "customer_id": "string",
    "region": "string",
    "payment_method": "string",
    "order_status": "string",
    "currency": "string",
    SNAPSHOT_COLUMN: "date",
}
LINE_FIELDS = {
    "order_id": "string",
    "line_id": "int",
    "product_id": "string",
    "quantity": "int",
    "unit_price": "decimal(12,2)",
    "discount_pct": "decimal(4,2)",
    SNAPSHOT_COLUMN: "date",
}
RAW_LINE_FIELDS = {
    "row_seq": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "raw_line": "string",
}

# row_seq is a row's position in the delivery; it identifies the first occurrence of a duplicate order.
BRONZE_ORDERS = Table(
    "bronze_orders",
    {"row_seq": "bigint", **ORDER_FIELDS},
    ("row_seq",),
    "bronze/orders",
)
BRONZE_LINES = Table("bronze_order_items", LINE_FIELDS, folder="bronze/order_items")
RAW_ORDERS = Table("orders_csv", RAW_LINE_FIELDS, ("row_seq",))
RAW_LINES = Table("order_items_csv", RAW_LINE_FIELDS, ("row_seq",))

SILVER_ORDERS = Table("silver_orders", ORDER_FIELDS, ORDER_KEY, "silver/orders")
SILVER_LINES = Table("silver_order_items", LINE_FIELDS, folder="silver/order_items")

PRICED_LINES = Table(
    "line_revenue",
    {
        SNAPSHOT_COLUMN: "date",
        "order_id": "string",
        "line_id": "int",
        "product_id": "string",
        "region": "string",
        "year": "int",
        "month": "int",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        "discount_pct": "decimal(4,2)",
        "gross_line_revenue": GROSS_REVENUE_TYPE,
        "net_line_revenue": NET_REVENUE_TYPE,
    },
)
SALES_MART = Table(
    "sales_monthly_by_region",
    {
        SNAPSHOT_COLUMN: "date",
        "region": "string",
        "year": "int",
        "month": "int",
        "items_sold": "bigint",
        "gross_revenue": GROSS_REVENUE_TYPE,
        "net_revenue": NET_REVENUE_TYPE,
        "orders_count": "bigint",
        "aov_net": "double",
    },
    REGION_MONTH_KEY,
    "gold/sales_monthly_by_region",
)
PRODUCT_MART = Table(
    "top_products_monthly",
    {
        SNAPSHOT_COLUMN: "date",
        "product_id": "string",
        "year": "int",
        "month": "int",
        "items_sold": "bigint",
        "net_revenue": NET_REVENUE_TYPE,
        "rank_by_net_revenue": "int",
    },
    PRODUCT_MONTH_KEY,
    "gold/top_products_monthly",
)

DIM_TIME = Table(
    "dim_time", {"time_id": "bigint", "year": "int", "month": "int"}, ("time_id",)
)
DIM_REGION = Table(
    "dim_region", {"region_id": "bigint", "region": "string"}, ("region_id",)
)
FACT_SALES = Table(
    "fact_sales_monthly",
    {
        "time_id": "bigint",
        "region_id": "bigint",
        "orders_count": "bigint",
        "items_sold": "bigint",
        "gross_revenue": MONEY_TYPE,
        "net_revenue": MONEY_TYPE,
        "aov_net": MONEY_TYPE,
    },
    ("time_id", "region_id"),
)
FACT_PRODUCTS = Table(
    "fact_top_products_monthly",
    {
        "time_id": "bigint",
        "product_id": "string",
        "items_sold": "bigint",
        "net_revenue": MONEY_TYPE,
        "rank_by_net_revenue": "int",
    },
    ("time_id", "product_id"),
)
FACT_BATCHES = Table("fact_sales_batches", {"batch_id": "bigint", **FACT_SALES.types})

LAKE_TABLES = (SILVER_ORDERS, SILVER_LINES, SALES_MART, PRODUCT_MART)
DIMENSIONS = (DIM_TIME, DIM_REGION)
FACTS = (FACT_SALES, FACT_PRODUCTS)
STAR_TABLES = (*DIMENSIONS, *FACTS)


class Snapshot(NamedTuple):
    """Order headers and order lines for one or more ingestion dates."""

    orders: DataFrame
    lines: DataFrame


class Marts(NamedTuple):
    """The two gold tables."""

    sales: DataFrame
    products: DataFrame


class StarSchema(NamedTuple):
    """The warehouse's two dimension tables and two fact tables, in STAR_TABLES order."""

    dim_time: DataFrame
    dim_region: DataFrame
    fact_sales: DataFrame
    fact_products: DataFrame

    def by_table(self) -> dict[Table, DataFrame]:
        return dict(zip(STAR_TABLES, self))
