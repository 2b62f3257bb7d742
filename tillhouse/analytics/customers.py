"""Customer analytics. The guest account is treated as a regular customer and may be a heavily skewed key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    explode,
    expr,
    hll_union_agg,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from tillhouse.functions.money import sum_columns
from tillhouse.functions.months import month_number, order_date, year_and_month
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.operators.marts import order_totals, with_calendar
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.schemas import (
    MONTH_COLUMNS,
    NET_REVENUE_TYPE,
    REGION_MONTH_KEY,
    SNAPSHOT_COLUMN,
    Snapshot,
    Table,
)
from tillhouse.sources.scratch import checkpoint

CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    {
        SNAPSHOT_COLUMN: "date",
        "region": "string",
        "year": "int",
        "month": "int",
        "orders_count": "bigint",
        "sketch": "binary",
    },
    REGION_MONTH_KEY,
    "gold/customer_sketches",
)


def customer_activity(sales: Snapshot, as_of: date) -> DataFrame:
    """Return each customer's days since last order (negative if after `as_of`), order count and net revenue."""
    orders = order_totals(sales)
    return orders.groupBy("customer_id").agg(
        datediff(lit(as_of), F.max(order_date())).alias("recency_days"),
        count("*").alias("orders_count"),
        *sum_columns("net_revenue"),
    )


def rfm_scores(activity: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value (RFM) from 1 to `num_quantiles`.

    Scores reflect the fraction of customers with a worse value, so ties get the same score. Only
    each score's lower threshold is needed, so distinct values are ranked and customers are never
    sorted or joined.
    """
    customers = checkpoint(activity)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders_count"),
        "monetary_score": col("net_revenue"),
    }
    value_counts = (
        customers.select(
            *(
                metric.cast("decimal(24,4)").alias(name)
                for name, metric in metrics.items()
            )
        )
        .unpivot([], None, "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    thresholds = (
        with_running_aggregates(
            value_counts, ["merit"], ["name"], sums={"worse": "count"}
        )
        .groupBy(
            "name",
            expr(f"1 + worse * {num_quantiles:d} div {customers.count()}").alias(
                "score"
            ),
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score_expr(name: str) -> Column:
        eligible_scores = (
            when(metrics[name] >= row.merit, row.score)
            for row in thresholds
            if row.name == name
        )
        return array_max(array(lit(1), *eligible_scores))

    return customers.withColumns({name: build_score_expr(name) for name in metrics})


def cohort_retention(sales: Snapshot) -> DataFrame:
    """Compute monthly active customers, retention and net revenue for each acquisition cohort."""
    cohort_months = (
        order_totals(sales)
        .groupBy("customer_id", trunc(order_date(), "month").alias("active_month"))
        .agg(*sum_columns("net_revenue"))
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_id")),
        )
        .groupBy(
            "cohort_month",
            months_between("active_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), *sum_columns("net_revenue"))
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_months.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "net_revenue",
    )


def order_sequence(sales: Snapshot) -> DataFrame:
    """Number each customer's orders and add days since the previous order and cumulative net revenue."""
    orders = with_running_aggregates(
        order_totals(sales).select(
            "order_id", "customer_id", "order_ts", "net_revenue"
        ),
        order_by=["order_ts", "order_id"],
        group_by=["customer_id"],
        sums={"orders_before": lit(1), "net_before": "net_revenue"},
        maxima={"previous_date": order_date()},
    )
    return orders.select(
        "order_id",
        "customer_id",
        "order_ts",
        (col("orders_before") + 1).alias("order_no"),
        datediff(order_date(), "previous_date").alias("days_since_previous"),
        "net_revenue",
        expr("net_before + net_revenue").cast(NET_REVENUE_TYPE).alias("net_to_date"),
    )


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog (HLL) customer sketch per region and month."""
    return (
        with_calendar(orders)
        .groupBy(*REGION_MONTH_KEY)
        .agg(
            count("*").alias("orders_count"),
            distinct_sketch("customer_id").alias("sketch"),
        )
    )


def active_customers(sketches: DataFrame, window_months: int = 12) -> DataFrame:
    """Estimate monthly and trailing `window_months` distinct customers per region from HLL sketches."""
    is_current_month = col("age") == 0
    rolling_sketches = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_months - 1))))
        .groupBy("region", (month_number() + col("age")).alias("month_no"))
        .agg(
            F.max(when(is_current_month, col("orders_count"))).alias("orders_count"),
            hll_union_agg(when(is_current_month, col("sketch"))).alias("own"),
            hll_union_agg("sketch").alias("period"),
        )
        .filter("orders_count IS NOT NULL")
    )
    return rolling_sketches.withColumns(year_and_month("month_no")).select(
        "region",
        *MONTH_COLUMNS,
        "orders_count",
        distinct_estimate("own").alias("customers"),
        distinct_estimate("period").alias(f"customers_{window_months}m"),
    )
