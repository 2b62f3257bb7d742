"""Full-scale test data generated by injecting defects into real snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.defects import LineDefectInjector, OrderDefectInjector
from tillhouse.queries import inputs
from tillhouse.queries.inputs import DEFAULT_DAY
from tillhouse.schemas import ORDER_ATTRIBUTES

_ORDER_COLUMNS = ("order_id", *ORDER_ATTRIBUTES)
_NULL_FLAGS = ("payment_nulled", "region_nulled")
_SOURCE_LINE_COLUMNS = (
    "source_order_id",
    "line_id",
    "product_id",
    "source_quantity",
    "unit_price",
    "source_discount",
)
_INJECTED_COLUMNS = ("quantity", "discount_pct", "quantity_planted", "discount_planted")


def inject_order_defects(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Inject null payment methods, null regions and duplicate rows into raw orders at exact rates."""
    injected = OrderDefectInjector(
        inputs.read_raw_orders(spark, folder, day)
    ).plant_all()
    return injected.select("row_seq", "is_copy", *_ORDER_COLUMNS, *_NULL_FLAGS)


def inject_nulls(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Set exactly 2% of payment methods and 0.5% of regions to null in raw orders."""
    injector = OrderDefectInjector(inputs.read_raw_orders(spark, folder, day))
    return injector.plant_nulls(injector.orders).select(
        "row_seq", *_ORDER_COLUMNS, *_NULL_FLAGS
    )


def inject_duplicates(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return raw orders with exactly 0.5% of rows duplicated."""
    injector = OrderDefectInjector(inputs.read_raw_orders(spark, folder, day))
    return injector.plant_duplicates(injector.orders).select(
        "row_seq", "is_copy", *_ORDER_COLUMNS
    )


def inject_line_defects(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Inject invalid quantities, invalid discounts and orphans into raw lines, alongside the source values."""
    injected = LineDefectInjector(inputs.read_raw_lines(spark, folder, day)).plant_all()
    return injected.select(
        *_SOURCE_LINE_COLUMNS, "order_id", *_INJECTED_COLUMNS, "is_orphan"
    )


def inject_bad_values(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Inject invalid quantities and discounts into randomly selected raw lines."""
    injector = LineDefectInjector(inputs.read_raw_lines(spark, folder, day))
    return injector.plant_bad_values(injector.lines).select(
        *_SOURCE_LINE_COLUMNS, *_INJECTED_COLUMNS
    )


def inject_orphans(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Inject orphans by copying 0.3% of raw lines and assigning the copies the placeholder order id."""
    injector = LineDefectInjector(inputs.read_raw_lines(spark, folder, day))
    return injector.plant_orphans(injector.lines).select(
        *_SOURCE_LINE_COLUMNS, "order_id", "is_orphan"
    )
