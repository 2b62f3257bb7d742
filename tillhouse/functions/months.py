"""Calendar month helpers. Order timestamps have no time zone, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, month, pmod, year


def order_date() -> Column:
    return col("order_ts").cast("date")


def order_month() -> dict[str, Column]:
    """Return the `year` and `month` columns derived from the order timestamp."""
    return {"year": year("order_ts"), "month": month("order_ts")}


def month_number() -> Column:
    """Combine `year` and `month` into a sequential index that increases by 1 each month."""
    return expr("year * 12 + month - 1")


def month_number_of(day: date) -> int:
    return day.year * 12 + day.month - 1


def year_and_month(column: str) -> dict[str, Column]:
    """Convert a column of `month_number` values back to `year` and `month` columns."""
    return {
        "year": floor(col(column) / 12).cast("int"),
        "month": pmod(column, lit(12)) + 1,
    }
