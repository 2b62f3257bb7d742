"""Revenue, product, price, customer and basket analytics for a single snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, prices, products, revenue
from tillhouse.operators.marts import product_month_totals, sales_mart
from tillhouse.queries import inputs, sandbox
from tillhouse.queries.inputs import DEFAULT_DAY


def order_totals(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the basket size and value of each order, including orders with no lines."""
    return revenue.basket_totals(inputs.sales(spark, folder, day))


def sales_cube(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Return dashboard totals for every combination of year, region, payment method and order status."""
    return revenue.sales_cube(inputs.sales(spark, folder, day))


def yoy_growth(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Compute year-over-year revenue growth and year-to-date totals per region and month."""
    return revenue.yoy_growth(sales_mart(inputs.sales(spark, folder, day)))


def revenue_change_bridge(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Decompose each month's revenue change into new product, lost product, volume and price effects."""
    return revenue.revenue_change_bridge(
        product_month_totals(inputs.sales(spark, folder, day))
    )


def approx_order_value_quantiles(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Estimate the median and upper quantiles of order value per region and month."""
    return revenue.order_value_quantiles(inputs.sales(spark, folder, day))


def audit_sample(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return a deterministic, weighted 1% sample of orders per region and month for manual audits of the mart."""
    return revenue.audit_sample(inputs.sales(spark, folder, day))


def rolling_product_sales(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return daily sales per product with trailing 7-day and 28-day totals."""
    return products.rolling_sales(inputs.sales(spark, folder, day))


def product_rank_movement(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return each product's monthly rank, previous month's rank and top-ten streak."""
    return products.rank_movement(
        product_month_totals(inputs.sales(spark, folder, day))
    )


def product_abc_classes(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Assign products to ABC classes by revenue contribution."""
    return products.abc_classes(inputs.sales(spark, folder, day))


def approx_best_sellers(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Find heavy hitters: every product with at least 0.2% of units sold, and none below 0.1%."""
    return products.best_sellers(inputs.sales(spark, folder, day))


def price_outliers(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, factor: int = 3
) -> DataFrame:
    """Return cleaned order lines whose price is an outlier relative to the product's median."""
    return prices.price_outliers(inputs.sales(spark, folder, day), factor)


def monthly_price_index(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute a monthly price index and price-adjusted gross revenue."""
    return prices.price_index(product_month_totals(inputs.sales(spark, folder, day)))


def discount_response(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Measure how each product's units per line vary with the discount."""
    return prices.discount_response(inputs.sales(spark, folder, day))


def customer_rfm(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        customers.customer_activity(inputs.sales(spark, folder, day), day)
    )


def cohort_retention(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute retention and spend for each monthly cohort of new customers."""
    return customers.cohort_retention(inputs.sales(spark, folder, day))


def customer_order_sequence(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Number each customer's orders and add the time since the previous order and cumulative spend."""
    return customers.order_sequence(inputs.sales(spark, folder, day))


def approx_active_customers(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Estimate monthly and trailing-year distinct customers per region from persisted sketches."""
    lake = sandbox.new_lake(spark)
    lake.write(
        customers.CUSTOMER_SKETCHES,
        day,
        customers.customer_sketches(inputs.orders(spark, folder, day)),
    )
    return customers.active_customers(lake.read(customers.CUSTOMER_SKETCHES, day))


def basket_pairs(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return product pairs that co-occur in at least five baskets, with confidence and lift."""
    return baskets.basket_pairs(inputs.sales(spark, folder, day))


def frequent_product_sets(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Find frequent itemsets of two to four products ordered together."""
    return baskets.frequent_product_sets(inputs.sales(spark, folder, day))


def product_families(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Group products into families by strong co-purchase links, since the data has no product categories."""
    return baskets.product_families(inputs.sales(spark, folder, day))
