"""Top-down forecasting of monthly demand per product.

Most products have too few sales to estimate their own trend or seasonality. Total units are therefore
forecast first, then allocated by each product's recent share of order lines. Smoothing parameters are
selected by backtesting on the last months of the training period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from tillhouse.functions.literals import lookup_by_key
from tillhouse.functions.money import zero_if_null, total
from tillhouse.functions.months import month_number, month_number_of, year_and_month
from tillhouse.operators.marts import filter_known_products, lines_with_orders
from tillhouse.schemas import MONTH_COLUMNS, Snapshot
from tillhouse.sources.scratch import checkpoint

# Number of recent months used to estimate year-over-year growth.
_GROWTH_MONTHS = 6


class Smoothing(NamedTuple):
    """Smoothing parameters: the monthly exponential `decay` of product shares and an `offset` subtracted from forecasts.

    Absolute error is minimised at the median, which is below the mean for intermittent demand. The offset
    therefore improves individual forecasts but biases their total downward.
    """

    decay: float
    offset: float


_SMOOTHING_GRID = [
    Smoothing(decay, offset)
    for offset in (0.0, 0.5, 1.0, 2.0)
    for decay in (1.0, 0.95, 0.9, 0.8, 0.6)
]


class ForecastError(NamedTuple):
    """Total absolute errors on the holdout months, and the forecast's relative bias (positive if too high)."""

    forecast: float
    repeating_last_month: float
    bias: float | None


def forecast_total_units(
    history: Mapping[int, int], first_month: int, horizon: int
) -> dict[int, float]:
    """Forecast total units as the same month last year times recent growth, falling back to the recent average."""
    recent_months = range(first_month - _GROWTH_MONTHS, first_month)
    comparable_months = [month for month in recent_months if history.get(month - 12)]
    recent_units = [history[month] for month in recent_months if month in history]
    level = sum(recent_units) / len(recent_units) if recent_units else 0.0
    if not comparable_months:
        return dict.fromkeys(range(first_month, first_month + horizon), level)
    growth = sum(history.get(month, 0) for month in comparable_months) / sum(
        history[month - 12] for month in comparable_months
    )
    return {
        month: history[month - 12] * growth if month - 12 in history else level
        for month in range(first_month, first_month + horizon)
    }


def forecast_demand(
    sales: Snapshot, holdout_start: date, horizon: int = 3
) -> DataFrame:
    """Forecast `horizon` months for each product sold before the month of `holdout_start`, using only those sales.

    For evaluation, the result also includes `actual_units` and `last_month_units` (the month before the cutoff).
    """
    first_month = month_number_of(holdout_start)
    monthly_sales = checkpoint(
        lines_with_orders(filter_known_products(sales), *MONTH_COLUMNS)
        .groupBy("product_id", month_number().alias("month_no"))
        .agg(count("*").alias("lines"), total("quantity").alias("units"))
    )
    backtest = _forecast_products(
        monthly_sales.filter(col("month_no") < first_month),
        first_month - horizon,
        horizon,
        _SMOOTHING_GRID,
    )
    errors = backtest.select(
        *(_absolute_error(col("forecasts")[i]) for i in range(len(_SMOOTHING_GRID)))
    ).first()
    best_forecast = _forecast_products(
        monthly_sales,
        first_month,
        horizon,
        [_SMOOTHING_GRID[errors.index(min(errors))]],
    )
    return best_forecast.selectExpr(
        "product_id",
        *MONTH_COLUMNS,
        "actual_units",
        "forecasts[0] AS forecast_units",
        "last_month_units",
    )


def _forecast_products(
    monthly_sales: DataFrame,
    first_month: int,
    horizon: int,
    param_grid: Sequence[Smoothing],
) -> DataFrame:
    """Compute `forecasts` for each product and month, one per `param_grid` entry, from sales before `first_month`."""
    month = col("month_no")
    history = monthly_sales.filter(month < first_month)
    monthly_totals = (
        history.groupBy("month_no")
        .agg(total("lines").alias("lines"), total("units").alias("units"))
        .collect()
    )
    total_forecast = forecast_total_units(
        {row.month_no: row.units for row in monthly_totals}, first_month, horizon
    )
    last_month = max((row.month_no for row in monthly_totals), default=0)

    def compute_share(decay: float) -> Column:
        # Use line counts rather than units so that one bulk purchase is not mistaken for sustained demand.
        # Integer weights keep the sums independent of aggregation order.
        weights = {
            row.month_no: round(decay ** (last_month - row.month_no) * 10**6)
            for row in monthly_totals
        }
        total_weighted_lines = sum(
            weights[row.month_no] * row.lines for row in monthly_totals
        )
        return try_divide(
            F.sum(lookup_by_key(month, weights) * col("lines")),
            lit(float(total_weighted_lines)),
        )

    decays = sorted({params.decay for params in param_grid})
    product_shares = history.groupBy("product_id").agg(
        array(*map(compute_share, decays)).alias("shares"),
        total(when(month == first_month - 1, col("units"))).alias("last_month_units"),
    )
    forecast_exprs = (
        f"greatest(shares[{decays.index(decay)}] * shop_units - {offset}, 0)"
        for decay, offset in param_grid
    )
    return (
        product_shares.withColumn("month_no", explode(lit(list(total_forecast))))
        .join(
            monthly_sales.filter(month >= first_month),
            ["product_id", "month_no"],
            "left",
        )
        .withColumns(
            {
                **year_and_month("month_no"),
                "shop_units": lookup_by_key(month, total_forecast),
            }
        )
        .withColumns(
            {
                "actual_units": zero_if_null("units"),
                "forecasts": array(*map(expr, forecast_exprs)),
            }
        )
    )


def _absolute_error(prediction: Column) -> Column:
    """Sum absolute errors as decimals so that parameter selection does not depend on row order."""
    return total(
        F.abs(col("actual_units") - prediction).cast("decimal(24,6)"), "double"
    )


def evaluate_forecasts(forecasts: DataFrame) -> ForecastError:
    """Evaluate the output of `forecast_demand` against a naive baseline that repeats the last month."""
    errors = (
        _absolute_error(col(column))
        for column in ("forecast_units", "last_month_units")
    )
    bias = try_divide(F.sum("forecast_units"), F.sum("actual_units")) - 1
    return ForecastError(*forecasts.agg(*errors, bias).first())
