"""Exact money arithmetic. Decimal sums are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

from tillhouse.schemas import GROSS_REVENUE_TYPE, NET_REVENUE_TYPE

_MONEY_TYPES = {"gross_revenue": GROSS_REVENUE_TYPE, "net_revenue": NET_REVENUE_TYPE}


def line_gross() -> Column:
    """Return an order line's revenue before the discount."""
    return col("quantity") * col("unit_price")


def line_net(discount_column: str = "discount_pct") -> Column:
    """Return an order line's revenue after the discount, or null if the discount is null."""
    return line_gross() * (1 - col(discount_column))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str, data_type: str = "bigint") -> Column:
    """Return the sum cast to `data_type`, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(value)).cast(data_type)


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. Revenue columns are cast to their decimal types, the rest to bigint."""
    return [total(name, _MONEY_TYPES.get(name, "bigint")).alias(name) for name in names]


def line_totals() -> list[Column]:
    """Return aggregate expressions for units sold, gross revenue and net revenue over order lines."""
    return [
        total("quantity").alias("items_sold"),
        total(line_gross(), GROSS_REVENUE_TYPE).alias("gross_revenue"),
        total(line_net(), NET_REVENUE_TYPE).alias("net_revenue"),
    ]


def rolled_up_totals() -> list[Column]:
    """Return aggregate expressions that roll `line_totals` up to a coarser grain."""
    return sum_columns("items_sold", "gross_revenue", "net_revenue")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round half away from zero to `scale` places. Return null for a null or zero denominator.

    Spark keeps as few as six decimal places when dividing high-precision decimals, so rounding its
    quotient would cause double rounding. Handling the remainder separately keeps every step exact.
    The operands may have up to four decimal places.
    """
    dividend = F.abs(numerator).cast("decimal(32,4)") * 10**scale
    divisor = F.abs(denominator).cast("decimal(24,4)")
    remainder = try_mod(dividend, divisor)
    rounded_quotient = try_divide(dividend - remainder, divisor).cast(
        "decimal(28,0)"
    ) + (remainder * 2 >= divisor).cast("int")
    sign = (
        when((numerator < 0) == (denominator < 0), 1).otherwise(-1).cast("decimal(1,0)")
    )
    return (rounded_quotient * sign / 10**scale).cast(f"decimal(28,{scale})")


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change as a fraction with four decimal places, or null if `previous` is null or zero."""
    return rounded_ratio(current - previous, previous, 4).cast("decimal(24,4)")
