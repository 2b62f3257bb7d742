from __future__ import annotations

from datetime import date

import pytest

from tests import worked_example
from tests.builders import DAY, line, order, collect_sorted_rows, snapshot
from tests.definitions import assert_same_rows
from tillhouse.operators.cleaning import clean_lines, clean_orders
from tillhouse.operators.marts import build_marts, product_mart, sales_mart
from tillhouse.plans.silver import bronze_to_silver, read_raw, read_silver
from tillhouse.quality.labels import standardize_labels
from tillhouse.quality.rejects import rejected_lines, rejected_orders
from tillhouse.queries import inputs
from tillhouse.sources.delivery import InvalidDeliveryError


def test_cleaning_is_idempotent(spark, awkward):
    raw = inputs.raw(spark, awkward)
    orders = clean_orders(raw.orders)
    lines = clean_lines(raw.lines, orders)
    assert collect_sorted_rows(clean_orders(orders)) == collect_sorted_rows(orders)
    assert collect_sorted_rows(clean_lines(lines, orders)) == collect_sorted_rows(lines)


def test_clean_and_rejected_counts_sum_to_raw_count(spark, awkward):
    raw = inputs.raw(spark, awkward)
    orders = clean_orders(raw.orders)
    assert orders.count() + rejected_orders(raw.orders).count() == raw.orders.count()
    assert (
        clean_lines(raw.lines, orders).count() + rejected_lines(raw).count()
        == raw.lines.count()
    )


def test_lines_join_on_exact_order_id_and_snapshot_date(spark):
    raw = snapshot(
        spark,
        [order("A")],
        [line("A"), line("a"), line("A "), line(None), line("A", day=date(2025, 1, 1))],
    )
    assert collect_sorted_rows(clean_lines(raw.lines, clean_orders(raw.orders))) == [
        line("A")
    ]


def test_build_marts_matches_individually_built_marts(spark, awkward, many_partitions):
    sales = inputs.sales(spark, awkward)
    marts = build_marts(sales)
    assert_same_rows(marts.sales.collect(), sales_mart(sales).collect())
    assert_same_rows(marts.products.collect(), product_mart(sales).collect())


def test_label_standardization_makes_no_repairs_on_second_pass(spark, awkward):
    standardized_df = standardize_labels(inputs.orders(spark, awkward))
    assert standardized_df.filter("repaired > 0").count() > 0
    assert standardize_labels(standardized_df).filter("repaired > 0").count() == 0


def test_silver_stage_reports_counts_and_empty_rerun_clears_partition(spark, lake):
    worked_example.write_bronze_csv(lake)
    assert bronze_to_silver(spark, lake.root, DAY) == {
        "silver_orders": (10, 6),
        "silver_order_items": (12, 6),
    }
    worked_example.write_bronze_csv(lake, orders=worked_example.ORDERS.splitlines()[0])
    assert bronze_to_silver(spark, lake.root, DAY) == {
        "silver_orders": (0, 0),
        "silver_order_items": (12, 0),
    }
    assert [table.count() for table in read_silver(lake, DAY)] == [0, 0]


def test_header_allows_quoting_and_reordering_but_requires_all_columns(lake):
    header, _, body = worked_example.ORDERS.partition("\n")
    worked_example.write_bronze_csv(
        lake, orders='\ufeff"' + header.replace(",", '","') + '"\n' + body
    )
    assert read_raw(lake, DAY).orders.count() == 10
    worked_example.write_bronze_csv(
        lake,
        orders=worked_example.ORDERS.replace(
            "region,payment_method", "payment_method,region"
        ),
    )
    first_row = read_raw(lake, DAY).orders.orderBy("row_seq").first()
    assert (first_row.payment_method, first_row.region) == ("North", "Card")
    worked_example.write_bronze_csv(
        lake, orders=worked_example.ORDERS.replace("region,", "area,")
    )
    with pytest.raises(InvalidDeliveryError, match="delivery.csv must name region"):
        read_raw(lake, DAY)
