"""Models fitted on a single snapshot. Predictive models log evaluation metrics on a holdout of the latest months."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import customer_activity
from tillhouse.models import anomalies, demand, loss_risk, recommendations, segments
from tillhouse.queries import inputs, sandbox
from tillhouse.queries.inputs import DEFAULT_DAY
from tillhouse.schemas import SNAPSHOT_COLUMN
from tillhouse.sources.scratch import checkpoint, scratch_folder

log = logging.getLogger(__name__)

LAST_HALF_YEAR_START = date(2025, 7, 1)
LAST_QUARTER_START = date(2025, 10, 1)


def customer_segments(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend. Save the scaling and centroids."""
    activity = checkpoint(customer_activity(inputs.sales(spark, folder, day), day))
    model = segments.fit_segments(activity)
    model.save(spark, model_path or f"{scratch_folder(spark)}/segments.json")
    return model.assign(activity)


def order_loss_risk(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_DAY,
    holdout_start: date = LAST_HALF_YEAR_START,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each holdout order is cancelled or returned. Save the fitted model."""
    features = loss_risk.build_order_features(
        inputs.sales(spark, folder, day), holdout_start
    )
    model = loss_risk.fit_loss_risk(features)
    model.save(spark, model_path or f"{scratch_folder(spark)}/loss_risk.json")
    predictions = checkpoint(model.predict(features.filter("NOT is_training")))
    log.info("Held-out orders: %s", loss_risk.evaluate_risk_predictions(predictions))
    return predictions


def product_demand_forecast(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_DAY,
    holdout_start: date = LAST_QUARTER_START,
) -> DataFrame:
    """Return forecast and actual units per product for a three-month holdout period."""
    forecasts = checkpoint(
        demand.forecast_demand(inputs.sales(spark, folder, day), holdout_start)
    )
    log.info("Held-out months: %s", demand.evaluate_forecasts(forecasts))
    return forecasts.drop("last_month_units")


def product_recommendations(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_DAY,
    holdout_start: date = LAST_HALF_YEAR_START,
) -> DataFrame:
    """Write five recommendations per customer, excluding products they bought before the holdout period."""
    purchases = recommendations.purchases(
        inputs.sales(spark, folder, day), holdout_start
    )
    model = recommendations.fit_recommender(purchases.filter("is_training"))
    lake = sandbox.new_lake(spark)
    lake.write(recommendations.RECOMMENDATIONS, day, model.recommend())
    recommendations_df = lake.read(recommendations.RECOMMENDATIONS, day).drop(
        SNAPSHOT_COLUMN
    )
    log.info(
        "Held-out purchases: %s",
        model.hits(recommendations_df, purchases.filter("NOT is_training")),
    )
    return recommendations_df


def order_anomaly_scores(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Rank all cleaned orders by an anomaly score based on quantities, prices, discounts and timing."""
    return anomalies.anomaly_scores(inputs.sales(spark, folder, day))
