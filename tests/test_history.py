from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from tests.builders import (
    get_parquet_mtimes,
    line,
    order,
    collect_sorted_rows,
    snapshot,
)
from tests.definitions import assert_matches_definition
from tillhouse.operators.cleaning import prepare_for_join
from tillhouse.plans import history
from tillhouse.plans.silver import read_silver
from tillhouse.queries import inputs
from tillhouse.schemas import SILVER_LINES, SILVER_ORDERS

FIRST = date(2025, 2, 1)
SECOND = date(2025, 2, 2)
THIRD = date(2025, 2, 3)
ORDER_JOBS = history.load_customers, history.update_order_history


def test_product_totals_write_only_changes_and_resume_from_first_unapplied_snapshot(
    spark, tmp_path
):
    units_by_date = {
        FIRST: {"SAME": 1, "GROWS": 1, "GOES": 1},
        SECOND: {"SAME": 1, "GROWS": 2},
    }

    def get_sales(day):
        lines = [
            line("A", product, units, day=day)
            for product, units in units_by_date[day].items()
        ]
        return prepare_for_join(snapshot(spark, [order("A", day=day)], lines))

    update_totals = partial(
        history.update_product_totals,
        spark,
        str(tmp_path),
        [THIRD, FIRST, SECOND],
        get_sales,
    )
    with pytest.raises(KeyError):
        update_totals()
    totals_table = history.product_totals_table(spark, str(tmp_path))
    assert history.applied_dates(totals_table) == [FIRST, SECOND]
    assert collect_sorted_rows(
        spark.read.parquet(totals_table.latest().folder), "product_id", "is_deleted"
    ) == [
        ("GOES", True),
        ("GROWS", False),
    ]

    folders_before = totals_table.live_folders()
    units_by_date[THIRD] = {"SAME": 1, "GROWS": 2, "GOES": 1}
    for _ in range(2):
        assert collect_sorted_rows(update_totals(), "product_id", "last_changed") == [
            ("GOES", THIRD),
            ("GROWS", SECOND),
            ("SAME", FIRST),
        ]
    assert totals_table.live_folders()[:-1] == folders_before


def test_order_history_writes_only_opened_or_closed_scd2_versions(spark, tmp_path):
    order_customers_by_date = {
        FIRST: {"SAME": "X", "MOVES": "X", "RETURNS": "X"},
        SECOND: {"SAME": "X", "MOVES": "Y"},
        THIRD: {"SAME": "X", "MOVES": "Y", "RETURNS": "X", "NEW": "X"},
    }

    def get_orders(day):
        return snapshot(
            spark,
            [
                order(order_id, customer=customer_id, day=day)
                for order_id, customer_id in order_customers_by_date[day].items()
            ],
            [],
        ).orders

    def update_and_get_written_versions(day):
        history.update_order_history(spark, str(tmp_path), [day], get_orders)
        return collect_sorted_rows(
            spark.read.parquet(history_table.latest().folder), "order_id", "version_no"
        )

    history_table = history.order_history_table(spark, str(tmp_path))
    assert update_and_get_written_versions(FIRST) == [
        ("MOVES", 1),
        ("RETURNS", 1),
        ("SAME", 1),
    ]
    assert update_and_get_written_versions(SECOND) == [
        ("MOVES", 1),
        ("MOVES", 2),
        ("RETURNS", 1),
    ]
    assert update_and_get_written_versions(THIRD) == [("NEW", 1), ("RETURNS", 2)]
    assert collect_sorted_rows(
        history_table.read(),
        "order_id",
        "version_no",
        "customer_id",
        "valid_from",
        "valid_to",
    ) == [
        ("MOVES", 1, "X", FIRST, SECOND),
        ("MOVES", 2, "Y", SECOND, None),
        ("NEW", 1, "X", THIRD, None),
        ("RETURNS", 1, "X", FIRST, SECOND),
        ("RETURNS", 2, "X", THIRD, None),
        ("SAME", 1, "X", FIRST, None),
    ]


@pytest.mark.parametrize(
    "job", [history.update_product_totals, history.load_products, *ORDER_JOBS]
)
def test_rejects_late_or_modified_snapshot_but_accepts_identical_rewrite(
    spark, lake, tmp_path, job
):
    def write_snapshot(day, natural_key):
        orders_df, lines_df = snapshot(
            spark, [order("A", customer=natural_key)], [line("A", natural_key)]
        )
        lake.write(SILVER_ORDERS, day, orders_df)
        lake.write(SILVER_LINES, day, lines_df)

    def run_job(*days):
        read_source = (
            partial(lake.read, SILVER_ORDERS)
            if job in ORDER_JOBS
            else partial(read_silver, lake)
        )
        return collect_sorted_rows(
            job(spark, str(tmp_path / "history"), days, read_source)
        )

    write_snapshot(SECOND, "X")
    rows_before = run_job(SECOND)
    with pytest.raises(
        history.HistoryConflictError, match=f"{FIRST} arrived after {SECOND}"
    ):
        run_job(FIRST, SECOND)
    write_snapshot(SECOND, "Y")
    with pytest.raises(history.HistoryConflictError, match=f"{SECOND} has changed"):
        run_job(SECOND, THIRD)
    write_snapshot(SECOND, "X")
    assert run_job(SECOND) == rows_before


def test_customer_keys_are_stable_across_snapshots(
    spark, small, tmp_path, many_partitions
):
    days = inputs.order_dates(spark, small)
    load_customers = partial(
        history.load_customers,
        spark,
        str(tmp_path),
        orders_of=partial(inputs.orders, spark, small),
    )
    initial_keys = collect_sorted_rows(
        load_customers(days[:1]), "customer_id", "customer_key"
    )
    assert_matches_definition(load_customers(days), small, "load_dim_customer")
    mtimes_before = get_parquet_mtimes(str(tmp_path))
    assert set(initial_keys) < set(
        collect_sorted_rows(load_customers(days), "customer_id", "customer_key")
    )
    assert get_parquet_mtimes(str(tmp_path)) == mtimes_before
