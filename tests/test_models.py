"""Tests that evaluate models on holdout data and check for data leakage."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.builders import DAY, line, order, collect_sorted_rows, snapshot
from tests.definitions import assert_same_rows, get_expected_rows
from tillhouse.models import anomalies, demand, loss_risk, recommendations
from tillhouse.models.segments import MEASURES, SegmentModel, fit_segments
from tillhouse.operators.joins import append_rows
from tillhouse.queries import inputs, models
from tillhouse.schemas import Snapshot


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_segments_are_compact_deterministic_and_reproducible_from_saved_model(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    model_path = str(tmp_path / "segments.json")
    result_df = models.customer_segments(spark, folder, model_path=model_path)
    rows = collect_sorted_rows(result_df)
    assert_same_rows(
        [row[:4] for row in rows],
        [row[:4] for row in get_expected_rows(folder, "customer_rfm")],
    )

    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(0)) / features.std(0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    distances = np.stack(
        [
            ((features - features[segments == segment].mean(0)) ** 2).sum(1)
            for segment in range(5)
        ]
    )
    assert (distances.argmin(0) == segments).mean() >= 0.97
    assert distances[segments, np.arange(len(rows))].sum() <= 0.4 * (features**2).sum()

    assert collect_sorted_rows(models.customer_segments(spark, folder)) == rows
    assert (
        collect_sorted_rows(
            SegmentModel.load(spark, model_path).assign(result_df.drop("segment"))
        )
        == rows
    )


@pytest.mark.parametrize(("orders", "segments"), [("3", 1), ("1 + id % 2", 2)])
def test_customers_with_identical_features_share_segment(spark, orders, segments):
    activity_df = (
        spark.range(20)
        .selectExpr("string(id)", "-5", orders, "0.1")
        .toDF("customer_id", *MEASURES)
    )
    assert (
        fit_segments(activity_df)
        .assign(activity_df)
        .select("segment")
        .distinct()
        .count()
        == segments
    )


def test_loss_risk_meets_auc_and_calibration_thresholds(spark, medium, tmp_path):
    model_path = str(tmp_path / "risk.json")
    result_df = models.order_loss_risk(spark, medium, model_path=model_path)
    query = """
        SELECT order_id, order_status <> 'Completed' FROM result
        WHERE order_ts >= '2025-07-01' AND order_status IN ('Completed', 'Cancelled', 'Returned')
    """
    assert collect_sorted_rows(result_df, "order_id", "is_lost") == sorted(
        get_expected_rows(medium, "day_orders", query)
    )

    risk_pdf = result_df.toPandas()
    num_positive = risk_pdf.is_lost.sum()
    num_negative = (~risk_pdf.is_lost).sum()
    auc = (
        risk_pdf.risk.rank()[risk_pdf.is_lost].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert auc >= 0.68
    assert abs(risk_pdf.risk.mean() - risk_pdf.is_lost.mean()) <= 0.03
    assert loss_risk.evaluate_risk_predictions(
        result_df
    ).area_under_roc == pytest.approx(auc, abs=0.005)
    assert loss_risk.RiskModel.load(spark, model_path).weights["discount"] > 0


def test_holdout_labels_do_not_leak_into_risk_scores(spark, small):
    def predict_risk(sales):
        features_df = loss_risk.build_order_features(sales, models.LAST_HALF_YEAR_START)
        return (
            loss_risk.fit_loss_risk(features_df)
            .predict(features_df)
            .select("order_id", "risk")
            .collect()
        )

    sales = inputs.sales(spark, small, DAY)
    flipped_status = expr(
        "if(order_ts >= '2025-07-01' AND order_status = 'Completed', 'Returned', order_status)"
    )
    assert_same_rows(
        predict_risk(
            sales._replace(
                orders=sales.orders.withColumn("order_status", flipped_status)
            )
        ),
        predict_risk(sales),
    )


@pytest.mark.parametrize(
    ("training", "risk"), [([], 0.5), ([order("A"), order("B")], 0.0)]
)
def test_loss_risk_handles_empty_or_single_class_training_set(spark, training, risk):
    features_df = loss_risk.build_order_features(
        snapshot(spark, [*training, order("Z", "2025-08-01")], []),
        models.LAST_HALF_YEAR_START,
    )
    assert collect_sorted_rows(
        loss_risk.fit_loss_risk(features_df).predict(
            features_df.where("NOT is_training")
        )
    ) == [("Z", False, risk)]


def test_forecast_outperforms_naive_last_month_baseline(spark, large):
    actual_units = {
        row[:3]: row[3] for row in get_expected_rows(large, "product_month_totals")
    }
    training_products = {
        product for product, *year_month in actual_units if year_month < [2025, 10]
    }
    rows = collect_sorted_rows(models.product_demand_forecast(spark, large))
    expected_keys = [
        (product, 2025, month)
        for product in sorted(training_products)
        for month in (10, 11, 12)
    ]
    assert [row[:4] for row in rows] == [
        (*key, actual_units.get(key, 0)) for key in expected_keys
    ]
    assert all(0 <= row[4] < float("inf") for row in rows)
    baseline_error = sum(
        abs(row[3] - actual_units.get((row[0], 2025, 9), 0)) for row in rows
    )
    assert sum(abs(row[3] - row[4]) for row in rows) <= 0.85 * baseline_error


def test_holdout_orders_do_not_leak_into_forecast(spark, small):
    sales = inputs.sales(spark, small, DAY)
    training_sales = sales._replace(
        orders=sales.orders.where("order_ts < '2025-10-01'")
    )
    full_forecast_df, training_only_forecast_df = (
        demand.forecast_demand(dataset, models.LAST_QUARTER_START).drop("actual_units")
        for dataset in (sales, training_sales)
    )
    assert collect_sorted_rows(full_forecast_df) == collect_sorted_rows(
        training_only_forecast_df
    )


def test_total_units_forecast_uses_seasonality_and_growth_when_available():
    assert demand.forecast_total_units({87: 10, 88: 30, 99: 20}, 100, 2) == {
        100: 60,
        101: 20,
    }
    assert demand.forecast_total_units({98: 10, 99: 20}, 100, 1) == {100: 15}
    assert demand.forecast_total_units({}, 100, 1) == {100: 0}


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_recommendations_exclude_purchased_products_and_outperform_popularity_baseline(
    spark, request, caplog, tables
):
    folder = request.getfixturevalue(tables)
    training_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    query = "SELECT customer_id, product_id, order_ts < '2025-07-01' FROM result WHERE product_id IS NOT NULL"
    for customer, product, is_training in get_expected_rows(folder, "day_lines", query):
        (training_purchases if is_training else holdout_purchases)[customer].add(
            product
        )
    buyer_counts = Counter(
        product for products in training_purchases.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = defaultdict(list)
    with caplog.at_level(logging.INFO, "tillhouse"):
        for customer, rank, product in collect_sorted_rows(
            models.product_recommendations(spark, folder)
        ):
            recommended[customer].append(product)
            assert rank == len(recommended[customer])
    assert set(recommended) <= set(training_purchases)

    num_evaluated = hits = baseline_hits = 0
    for customer, products in training_purchases.items():
        candidates = set(popularity_ranking) - products
        new_purchases = holdout_purchases[customer] - products
        assert (
            len(set(recommended[customer]) & candidates)
            == len(recommended[customer])
            == min(5, len(candidates))
        )
        num_evaluated += bool(new_purchases)
        hits += bool(new_purchases.intersection(recommended[customer]))
        baseline_hits += bool(
            new_purchases.intersection(
                islice(filter(candidates.__contains__, popularity_ranking), 5)
            )
        )
    assert (
        str(recommendations.HitCounts(num_evaluated, hits, baseline_hits))
        in caplog.text
    )
    assert hits > baseline_hits or tables == "awkward"


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    orders = [
        order("A", customer="ALL"),
        order("B", customer="ONE"),
        order("C", "2025-12-01", customer="ONE"),
    ]
    lines = [
        line("A", "P1"),
        line("A", "P2"),
        line("A", "P3"),
        line("B", "P2"),
        line("C", "LATER"),
    ]
    training_df = recommendations.purchases(
        snapshot(spark, orders, lines), date(2025, 7, 1)
    ).where("is_training")
    assert collect_sorted_rows(
        recommendations.fit_recommender(training_df).recommend()
    ) == [("ONE", 1, "P1"), ("ONE", 2, "P3")]


def test_injected_anomalies_rank_first_with_expected_signal(spark):
    orders = [
        order(f"A{i}", f"2025-0{1 + i % 3}-10 {10 + i % 7}:00:00") for i in range(600)
    ]
    lines = [
        line(f"A{i}", f"P{i % 5}", 1 + i % 4, f"{10 * 3 ** (i % 5)}.00")
        for i in range(600)
    ]
    orders += [
        order("quantity"),
        order("price"),
        order("discount"),
        order("basket_size"),
    ]
    orders += [
        order("hour", "2025-01-10 03:00:00"),
        order("date", "1999-01-10 12:00:00"),
    ]
    lines += [
        line("quantity", "P0", 40),
        line("price", "P0", price="100.00"),
        line("hour", "P0", 3),
        line("date", "P0", 3),
    ]
    lines += [line("discount", "P0", 2), line("discount", "P0", 2, discount="0.30")]

    ranked = (
        anomalies.anomaly_scores(snapshot(spark, orders, lines))
        .orderBy("review_rank")
        .collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, 607))
    assert all(row.order_id == row.main_signal for row in ranked[:6])
    (empty_order,) = (row for row in ranked if row.line_count == 0)
    assert empty_order.anomaly_score == pytest.approx(
        np.log2(604), abs=0.1
    ), "only its basket size is a surprise"


def test_multivariate_anomalies_rank_near_top(spark, medium):
    sales = inputs.sales(spark, medium, DAY)
    # The basket (six lines of four units) and the order value are each typical; only their combination is anomalous.
    lines = [line("MIX", "SAMPLE", 4, "0.90", line_id=i) for i in range(6)]
    injected_sales = snapshot(spark, [order("MIX", "2025-11-20 18:00:00")], lines)
    scores = anomalies.anomaly_scores(
        Snapshot(*map(append_rows, sales, injected_sales))
    ).collect()
    (injected_order,) = (row for row in scores if row.order_id == "MIX")
    assert injected_order.main_signal.endswith(
        "_with_order_value"
    ) and injected_order.review_rank <= 0.01 * len(scores)
