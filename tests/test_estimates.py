"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY, order, collect_sorted_rows, snapshot
from tests.definitions import connect, get_expected_rows
from tillhouse.analytics.products import best_sellers
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.operators.snapshots import with_snapshot_date
from tillhouse.queries import analytics, quality
from tillhouse.schemas import BRONZE_LINES, BRONZE_ORDERS


@pytest.fixture(params=["awkward", "large"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, abs=max(2, 0.05 * count) if count else 0)


def test_active_customers(spark, folder):
    customers_by_region_month = defaultdict(list)
    for region, month, customer in get_expected_rows(
        folder,
        "day_orders",
        "SELECT region, year * 12 + month, customer_id FROM result",
    ):
        customers_by_region_month[region, month].append(customer)
    expected = {
        (region, month): (
            len(customers),
            approx_count(len(set(customers))),
            approx_count(
                len(
                    {
                        customer
                        for lag in range(12)
                        for customer in customers_by_region_month.get(
                            (region, month - lag), ()
                        )
                    }
                )
            ),
        )
        for (region, month), customers in customers_by_region_month.items()
    }
    rows = analytics.approx_active_customers(spark, folder).collect()
    assert {
        (row.region, row.year * 12 + row.month): row[3:] for row in rows
    } == expected


def test_distinct_estimate_is_independent_of_order_partitioning_and_duplicates(spark):
    def estimate_distinct_count(df):
        return (
            df.agg(distinct_sketch("id").alias("sketch"))
            .select(distinct_estimate("sketch"))
            .first()[0]
        )

    duplicated_df = spark.range(90_000, numPartitions=5).selectExpr("id % 30000 AS id")
    input_dfs = (
        spark.range(30_000, numPartitions=1),
        spark.range(29_999, -1, -1, 1),
        duplicated_df,
    )
    assert list({estimate_distinct_count(df) for df in input_dfs}) == [
        approx_count(30_000)
    ]


def test_order_value_quantiles(spark, folder):
    query = "SELECT region, year(order_ts), month(order_ts), list_sort(list(net_revenue)) FROM result GROUP BY ALL"
    groups = {
        row[:3]: row[3] for row in get_expected_rows(folder, "order_totals", query)
    }
    for row in analytics.approx_order_value_quantiles(spark, folder).collect():
        values = groups.pop(row[:3])
        assert row.orders_count == len(values)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
    assert not groups


def assert_finds_best_sellers(result_df, units_by_product):
    expected_total = sum(units_by_product.values())
    rows = collect_sorted_rows(result_df)
    assert {
        product
        for product, count in units_by_product.items()
        if count >= 0.002 * expected_total
    } <= {row[0] for row in rows}
    for product, estimate, total in rows:
        assert total == expected_total
        assert units_by_product[product] >= 0.001 * expected_total
        assert abs(estimate - units_by_product[product]) <= 0.0005 * expected_total


def test_best_sellers(spark, folder):
    units_by_product = dict(
        get_expected_rows(
            folder,
            "product_month_totals",
            "SELECT product_id, sum(items_sold) FROM result GROUP BY ALL",
        )
    )
    assert_finds_best_sellers(
        analytics.approx_best_sellers(spark, folder), units_by_product
    )


def test_best_sellers_when_long_tail_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 400 = 1 THEN 'STEADY' WHEN id % 1200 = 2 THEN 'MODEST' ELSE string(id) END"
    lines_df = spark.range(200_000, numPartitions=2).selectExpr(
        "'A' AS order_id",
        f"{product_expr} AS product_id",
        "if(id = 0, 5000, int(1 + id % 7)) AS quantity",
    )
    sales = snapshot(spark, [order("A")], [])._replace(
        lines=with_snapshot_date(lines_df, DAY)
    )
    assert_finds_best_sellers(
        best_sellers(sales),
        dict(lines_df.groupBy("product_id").agg(F.sum("quantity")).collect()),
    )


def test_column_profile(spark, folder):
    expected = {}
    with connect(folder) as connection:
        for table in (BRONZE_ORDERS, BRONZE_LINES):
            for column in set(table.columns) - {"row_seq", "ingestion_date"}:
                count_exprs = f"count(*), count({column}), count(DISTINCT {column})"
                query = f"SELECT ingestion_date, {count_exprs} FROM {table.name} GROUP BY ALL"
                for (
                    day,
                    row_count,
                    non_null_count,
                    distinct_count,
                ) in connection.execute(query).fetchall():
                    expected[table.name, day, column] = (
                        row_count,
                        row_count - non_null_count,
                        approx_count(distinct_count),
                    )
    assert {
        row[:3]: row[3:]
        for row in quality.approx_column_profile(spark, folder).collect()
    } == expected
