"""Tests for defect injection, synthetic data generation and exact-size sampling."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal as D

import pytest

from tests.builders import DAY, line, order, collect_sorted_rows, snapshot
from tests.definitions import assert_same_rows, get_expected_rows
from tillhouse.functions.draws import RandomDraws
from tillhouse.operators.defects import (
    DefectRates,
    LineDefectInjector,
    OrderDefectInjector,
)
from tillhouse.operators.sampling import in_exact_sample
from tillhouse.operators.synthetic import (
    generate_synthetic_lines,
    generate_synthetic_orders,
    sequential_order_ids,
)
from tillhouse.plans.bronze import synthetic_snapshot
from tillhouse.queries import analytics, inputs, rehearsal


def assert_within_binomial_tolerance(
    count: int, trials: int, probability: float
) -> None:
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


@pytest.mark.parametrize("size", [1, 7000, 20_000])
def test_exact_sample_selects_lowest_random_keys(spark, size):
    df = spark.range(20_000)
    random_key = RandomDraws(1, ["id"]).ticket("test")
    assert collect_sorted_rows(
        df.filter(in_exact_sample(df, random_key, 20_000, size))
    ) == collect_sorted_rows(df.orderBy(random_key).limit(size))


def test_order_defects_match_rates_and_preserve_other_values(spark, medium):
    raw_orders = {
        row.row_seq: row.asDict()
        for row in inputs.read_raw_orders(spark, medium, DAY)
        .drop("ingestion_date")
        .collect()
    }
    rows = rehearsal.inject_order_defects(spark, medium).collect()
    originals = {row.row_seq: row for row in rows if not row.is_copy}
    duplicates = [row for row in rows if row.is_copy]
    assert len(originals) == len(raw_orders) == len(rows) - len(duplicates)
    assert all(
        duplicate[2:] == originals[duplicate.row_seq][2:] for duplicate in duplicates
    )

    median_seq = sorted(raw_orders)[len(raw_orders) // 2]
    for flag, rate in (
        ("payment_nulled", "0.02"),
        ("region_nulled", "0.005"),
        ("is_copy", "0.005"),
    ):
        flagged_seqs = {row.row_seq for row in rows if row[flag]}
        assert len(flagged_seqs) == round(D(rate) * len(raw_orders))
        assert_within_binomial_tolerance(
            sum(row_seq < median_seq for row_seq in flagged_seqs),
            len(flagged_seqs),
            0.5,
        )
    for row in rows:
        nulled_fields = {
            name: None
            for name, flag in (
                ("payment_method", row.payment_nulled),
                ("region", row.region_nulled),
            )
            if flag
        }
        assert (raw_orders[row.row_seq] | nulled_fields).items() <= row.asDict().items()


@pytest.mark.parametrize(("count", "copies"), [(100, 0), (300, 2), (500, 2)])
def test_defect_count_rounds_half_to_even(spark, count, copies):
    injected_df = OrderDefectInjector(
        snapshot(spark, [order("A")] * count, []).orders
    ).plant_all()
    assert injected_df.filter("is_copy").count() == copies


def test_line_defects_match_rates_and_preserve_source_values(spark, medium):
    raw_lines = (
        inputs.read_raw_lines(spark, medium, DAY).drop("ingestion_date").collect()
    )
    rows = rehearsal.inject_line_defects(spark, medium).collect()
    non_orphans, orphans = (
        [row for row in rows if row.is_orphan == flag] for flag in (False, True)
    )
    assert_same_rows([row[:6] for row in non_orphans], raw_lines)

    quantity_counts = Counter(
        row.quantity for row in non_orphans if row.quantity_planted
    )
    assert set(quantity_counts) == {20, 0, -1}
    for quantity, probability in ((20, 0.005), (0, 0.003), (-1, 0.003)):
        assert_within_binomial_tolerance(
            quantity_counts[quantity], len(raw_lines), probability
        )
    assert_within_binomial_tolerance(
        sum(row.discount_planted for row in non_orphans), len(raw_lines), 0.005
    )
    for row in non_orphans:
        assert row.order_id == row.source_order_id
        assert row.quantity_planted or row.quantity == row.source_quantity
        assert (
            D("0.51") <= row.discount_pct <= D("0.80")
            if row.discount_planted
            else row.discount_pct == row.source_discount
        )

    assert [row.order_id for row in orphans] == ["ORD-99999999"] * (
        len(raw_lines) * 3 // 1000
    )
    assert Counter(row[:6] + row[7:-1] for row in orphans) <= Counter(
        row[:6] + row[7:-1] for row in non_orphans
    )


def test_identical_lines_are_sampled_independently(spark):
    injected_rows = (
        LineDefectInjector(snapshot(spark, [], [line(None, None)] * 25_000).lines)
        .plant_all()
        .collect()
    )
    assert (
        sum(row.is_orphan for row in injected_rows) == 75 == len(injected_rows) - 25_000
    )
    assert_within_binomial_tolerance(
        sum(row.quantity_planted for row in injected_rows), len(injected_rows), 0.011
    )


def test_injects_orphan_for_single_line_input(spark):
    assert collect_sorted_rows(
        LineDefectInjector(snapshot(spark, [], [line("A")]).lines).plant_all(),
        "order_id",
    ) == [
        ("A",),
        ("ORD-99999999",),
    ]


@pytest.mark.parametrize(
    ("defects", "table"),
    [(OrderDefectInjector, "orders"), (LineDefectInjector, "lines")],
)
def test_defects_depend_on_seed_not_partitioning(spark, small, defects, table):
    df = getattr(inputs.raw(spark, small, DAY), table)
    injected_rows = collect_sorted_rows(defects(df).plant_all())
    assert collect_sorted_rows(defects(df.repartition(7)).plant_all()) == injected_rows
    assert (
        collect_sorted_rows(defects(df, DefectRates(seed=1)).plant_all())
        != injected_rows
    )


@pytest.mark.parametrize(
    ("whole", "part", "kept"),
    [
        (rehearsal.inject_order_defects, rehearsal.inject_nulls, "NOT is_copy"),
        (rehearsal.inject_order_defects, rehearsal.inject_duplicates, "true"),
        (rehearsal.inject_line_defects, rehearsal.inject_bad_values, "NOT is_orphan"),
        (rehearsal.inject_line_defects, rehearsal.inject_orphans, "true"),
    ],
)
def test_defect_type_affects_same_rows_alone_or_combined(
    spark, small, whole, part, kept
):
    single_defect_df = part(spark, small).drop("region", "payment_method")
    assert collect_sorted_rows(single_defect_df) == collect_sorted_rows(
        whole(spark, small).filter(kept), *single_defect_df.columns
    )


def test_synthetic_sales_match_expected_distributions(spark):
    order_ids = sequential_order_ids(spark, 6000, DAY)
    orders = generate_synthetic_orders(order_ids).collect()
    lines = generate_synthetic_lines(order_ids).collect()
    assert [row.order_id for row in orders[::5999]] == ["ORD-00000001", "ORD-00006000"]
    assert all(
        datetime(2023, 1, 1) <= row.order_ts <= datetime(2024, 12, 31) for row in orders
    )
    assert_within_binomial_tolerance(
        sum(row.order_ts.year == 2023 for row in orders), 6000, 0.5
    )
    assert_within_binomial_tolerance(
        sum(row.region == "West" for row in orders), 6000, 0.15
    )
    assert_within_binomial_tolerance(
        sum(row.order_status == "Cancelled" for row in orders), 6000, 0.06
    )
    order_size_counts = Counter(Counter(row.order_id for row in lines).values())
    for size in range(1, 7):
        assert_within_binomial_tolerance(order_size_counts[size], 6000, 1 / 6)
    assert {row.quantity for row in lines} == {1, 2, 3, 4, 5}
    assert {row.discount_pct for row in lines} == {
        D(percent) / 100 for percent in range(31)
    }
    assert len({row.product_id for row in lines}) == 500
    assert all(5 <= row.unit_price <= 900 for row in lines)
    assert_within_binomial_tolerance(
        sum(row.unit_price > 250 for row in lines), len(lines), 0.05
    )
    assert_same_rows(
        generate_synthetic_lines(order_ids.repartition(3)).collect(), lines
    )


def test_synthetic_snapshot_rejects_orphan_id_collision(spark):
    with pytest.raises(ValueError, match="real order"):
        synthetic_snapshot(spark, 10**8, DAY)


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_audit_sample_selects_one_percent_per_stratum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = (
        "order_id, region, year(order_ts), month(order_ts), net_revenue, day(order_ts)"
    )
    orders = {
        row[0]: row
        for row in get_expected_rows(
            data_dir, "order_totals", f"SELECT {columns} FROM result"
        )
    }
    stratum_sizes = Counter(row[1:4] for row in orders.values())
    sample = collect_sorted_rows(analytics.audit_sample(spark, data_dir))

    sample_sizes = Counter(row[1:4] for row in set(sample))
    assert sample_sizes == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert sample == [
        (
            *orders[row[0]][:5],
            stratum_sizes[row[1:4]],
            stratum_sizes[row[1:4]] / sample_sizes[row[1:4]],
        )
        for row in sample
    ]
    first_half_fraction = sum(row[5] <= 15 for row in orders.values()) / len(orders)
    assert_within_binomial_tolerance(
        sum(orders[row[0]][5] <= 15 for row in sample), len(sample), first_half_fraction
    )
    assert collect_sorted_rows(analytics.audit_sample(spark, data_dir)) == sample
