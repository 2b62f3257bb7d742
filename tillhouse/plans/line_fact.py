"""Load the order line fact table, which supports reporting by customer and product."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from operator import call
from threading import Lock

from pyspark.sql import DataFrame

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.dimensions import require_id
from tillhouse.operators.joins import (
    append_rows,
    sample_hot_keys_by_column,
    lookup_join,
    salted_join,
)
from tillhouse.operators.marts import sales_mart, with_calendar, with_line_revenue
from tillhouse.plans.history import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    SalesReader,
    load_customers,
    load_products,
)
from tillhouse.plans.load import load_marts
from tillhouse.schemas import (
    DIM_REGION,
    DIM_TIME,
    DIMENSIONS,
    MONTH_COLUMNS,
    ORDER_KEY,
    PRICED_LINES,
    PRODUCT_MART,
    Marts,
    Snapshot,
    Table,
)
from tillhouse.sources.scratch import checkpoint, stage
from tillhouse.sources.warehouse import Warehouse

_MEASURES = (
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_line_revenue",
    "net_line_revenue",
)
_ORDER_COLUMNS = (*ORDER_KEY, "order_ts", "customer_id", "region")
_DIMENSION_LOOKUPS = {
    "time_id": (DIM_TIME, MONTH_COLUMNS),
    "region_id": (DIM_REGION, ("region",)),
    "customer_key": (DIM_CUSTOMER, ("customer_id",)),
    "product_key": (DIM_PRODUCT, ("product_id",)),
}

FACT_LINES = Table(
    "fact_order_lines",
    {
        "order_id": "string",
        "line_id": "int",
        **dict.fromkeys(_DIMENSION_LOOKUPS, "bigint"),
        **{name: PRICED_LINES.types[name] for name in _MEASURES},
    },
)


def load_line_fact(
    warehouse: Warehouse,
    day: date,
    days: Sequence[date],
    sales_of: SalesReader,
    stored: bool = False,
) -> None:
    """Update all four dimensions, then overwrite the fact table with the order lines for `day`.

    Customers and products are loaded from all of `days`. A failed load leaves the fact table unchanged.
    Several steps reuse each date's cleaned orders, so they are checkpointed unless already materialized (`stored`).
    """
    spark, root = warehouse.spark, warehouse.root
    warehouse.create().create([DIM_CUSTOMER, DIM_PRODUCT, FACT_LINES])
    cached_sales_of = sales_of if stored else _with_cached_orders(sales_of)
    sales = cached_sales_of(day)
    hot_keys = sample_hot_keys_by_column(sales.lines, "order_id", "product_id")
    dimension_loads = [
        lambda: load_marts(
            warehouse,
            Marts(stage(sales_mart(sales)), PRODUCT_MART.empty(spark)),
            tables=DIMENSIONS,
        ),
        lambda: load_customers(
            spark,
            root,
            days,
            lambda d: cached_sales_of(d).orders,
            lambda d: sales_of(d).orders,
        ),
        lambda: load_products(
            spark,
            root,
            days,
            cached_sales_of,
            lambda d: append_rows(*sales_of(d)),
            hot_orders={day: hot_keys["order_id"]},
        ),
    ]
    map_concurrently(spark, call, dimension_loads)
    for dimension in (DIM_CUSTOMER, DIM_PRODUCT):
        warehouse.show_latest(dimension)
    warehouse.replace(FACT_LINES, resolve_line_keys(warehouse, sales, hot_keys))


def _with_cached_orders(sales_of: SalesReader) -> SalesReader:
    """Wrap `sales_of` in a thread-safe cache that checkpoints each date's orders on first access."""
    snapshot_cache, lock = {}, Lock()

    def cached_sales_of(day: date) -> Snapshot:
        with lock:
            if day not in snapshot_cache:
                orders, lines = sales_of(day)
                snapshot_cache[day] = Snapshot(
                    checkpoint(orders.select(*_ORDER_COLUMNS)), lines
                )
            return snapshot_cache[day]

    return cached_sales_of


def resolve_line_keys(
    warehouse: Warehouse,
    sales: Snapshot,
    hot_keys: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Look up the four surrogate keys for each cleaned order line.

    A null product ID gets a null key; any other unresolved key fails the job.
    `hot_keys` holds the lines' skewed order and product IDs by column name. They are sampled if not provided.
    """
    hot_keys = hot_keys or {}
    lookups = {
        name: warehouse.read(dimension).select(name, *natural_key)
        for name, (dimension, natural_key) in _DIMENSION_LOOKUPS.items()
    }
    # The customer, time and region keys are order-level, so look them up once per order instead of once per line.
    orders = salted_join(
        with_calendar(sales.orders), lookups["customer_key"], ["customer_id"], "left"
    )
    orders = lookup_join(
        lookup_join(orders, lookups["time_id"], MONTH_COLUMNS, "left"),
        lookups["region_id"],
        ["region"],
        "left",
    )
    lines = salted_join(
        sales.lines,
        lookups["product_key"],
        ["product_id"],
        "left",
        hot_keys.get("product_id"),
    )
    joined = salted_join(lines, orders, ORDER_KEY, hot=hot_keys.get("order_id"))
    surrogate_keys = {
        name: require_id(name, dimension, natural_key)
        for name, (dimension, natural_key) in _DIMENSION_LOOKUPS.items()
    }
    return FACT_LINES.conform(with_line_revenue(joined).withColumns(surrogate_keys))
