from __future__ import annotations

import math
import random
from decimal import Decimal as D
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tillhouse.functions.money import rounded_ratio
from tillhouse.operators import kpis
from tillhouse.schemas import MONEY_TYPE, NET_REVENUE_TYPE
from tillhouse.sources.tables import InputTableReader

SALES_SCHEMA = {
    "region": "string",
    "year": "int",
    "month": "int",
    "net_revenue": MONEY_TYPE,
    "orders_count": "bigint",
}


@pytest.mark.parametrize("places", [2, 4])
def test_ratios_are_rounded_once_and_half_away_from_zero(spark, places):
    rng = random.Random(places)
    pairs = [
        (
            D(rng.randint(-(10**19), 10**19)) / 10**4,
            D(rng.randint(-999, 999)) / 10 ** rng.randint(0, 4),
        )
        for _ in range(300)
    ]
    pairs += [
        (D(numerator), D(denominator))
        for numerator in ("1", "-1", "0", "0.9999")
        for denominator in ("200", "-20000", "0")
    ]
    pairs += [(D("4999999.9999"), D(10**9)), (D("49999.9999"), D(10**9))]

    def compute_expected_ratio(numerator, denominator):
        if denominator:
            quotient = Fraction(numerator) / Fraction(denominator) * 10**places
            return (
                D(
                    math.floor(abs(quotient) + Fraction(1, 2))
                    * (-1 if quotient < 0 else 1)
                )
                / 10**places
            )

    df = make_df(spark, {"top": NET_REVENUE_TYPE, "bottom": NET_REVENUE_TYPE}, pairs)
    for numerator, denominator, ratio in df.withColumn(
        "ratio", rounded_ratio(col("top"), col("bottom"), places)
    ).collect():
        assert ratio == compute_expected_ratio(numerator, denominator)


def test_mom_growth_is_null_after_zero_revenue_month(spark):
    sales_df = make_df(
        spark,
        SALES_SCHEMA,
        [("N", 2025, 1, D(5), 1), ("N", 2024, 12, D(0), 1), ("N", 2025, 2, D(0), 1)],
    )
    assert [
        (row.month, row.mom_growth_rate) for row in kpis.mom_growth(sales_df).collect()
    ] == [
        (12, None),
        (1, None),
        (2, -1),
    ]


def test_top_months_break_ties_by_earliest_month(spark):
    monthly_sales = [("N", 2025, month, D(5), 1) for month in range(6, 0, -1)] + [
        ("N", 2025, 9, D(6), 1),
        ("A", 2025, 1, D(1), 1),
    ]
    top_months = kpis.top_months_per_region(
        make_df(spark, SALES_SCHEMA, monthly_sales)
    ).collect()
    assert [(row.region, row.month) for row in top_months] == [
        ("A", 1),
        ("N", 9),
        ("N", 1),
        ("N", 2),
        ("N", 3),
        ("N", 4),
    ]


def test_average_order_value_is_a_ratio_of_sums(spark):
    sales_df = make_df(
        spark, SALES_SCHEMA, [("N", 2025, 1, D(100), 1), ("S", 2025, 1, D(90), 9)]
    )
    assert kpis.aov_rollup(sales_df).filter("member = '2025-01'").first().aov_net == 19


def test_reports_are_sorted_in_display_order(spark, small, many_partitions):
    reports = kpis.standard_reports(InputTableReader(spark, small).extracted_star())
    sort_keys = {
        "revenue_by_region": lambda row: -row.net_revenue,
        "top_months_per_region": lambda row: (row.region, -row.net_revenue),
    }
    for name, report_df in reports.items():
        rows = report_df.collect()
        assert rows == sorted(
            rows, key=sort_keys.get(name, lambda row: (row.year, row.month))
        )


def test_monthly_revenue_includes_facts_with_unknown_region(spark, awkward):
    star = InputTableReader(spark, awkward).extracted_star()
    reported_revenue = sum(
        row.net_revenue
        for row in kpis.standard_reports(star)["revenue_by_month"].collect()
    )
    assert reported_revenue == sum(
        row.net_revenue
        for row in star.fact_sales.join(star.dim_time, "time_id").collect()
    )
