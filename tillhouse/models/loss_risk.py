"""Predict the probability that an order is cancelled or returned, using logistic regression.

The marts count these orders as revenue, so this estimates how much of a recent month's revenue will be lost.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit

from tillhouse import rules
from tillhouse.functions.months import order_date
from tillhouse.models.stored import PersistableModel, round_for_determinism
from tillhouse.operators.joins import salted_join
from tillhouse.operators.marts import order_totals
from tillhouse.schemas import Snapshot
from tillhouse.sources.scratch import stage

# Smoothing prior: a customer's own history gets 50% weight once they have this many other orders.
_HISTORY_PRIOR_ORDERS = 20

_FEATURES = {
    "basket_size": "log1p(line_count)",
    "basket_value": "log1p(gross_revenue)",
    "discount": "coalesce(mean_discount, 0)",
    "excess_losses": f"(other_losses - other_orders * usual_loss) / (other_orders + {_HISTORY_PRIOR_ORDERS})",
    **{
        f"paid_by_{label.lower()}": f"payment_method = '{label}'"
        for label in rules.PAYMENT_METHODS
    },
    **{f"in_{label.lower()}": f"region = '{label}'" for label in rules.REGIONS},
}


@dataclass(frozen=True)
class RiskModel(PersistableModel):
    """Logistic regression intercept and feature weights. An unfitted model predicts 0.5 for every order."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def predict(self, features: DataFrame) -> DataFrame:
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return features.select(
            "order_id", "is_lost", (1 / (1 + exp(-log_odds))).alias("risk")
        )


class RiskMetrics(NamedTuple):
    orders: int
    lost_share: float | None
    mean_risk: float | None
    area_under_roc: float | None


def build_order_features(sales: Snapshot, holdout_start: date) -> DataFrame:
    """Build and materialize features for orders with a final status, along with `is_lost` and `is_training`.

    To prevent target leakage, customer history is computed from training orders only and excludes the
    order itself (leave-one-out).
    """
    settled_sales = sales._replace(
        orders=sales.orders.filter(col("order_status").isin(*rules.ORDER_STATUSES))
    )
    orders = stage(
        order_totals(
            settled_sales, avg("discount_pct").alias("mean_discount")
        ).withColumns(
            {
                "is_lost": col("order_status").isin(*rules.LOST_STATUSES),
                "is_training": order_date() < holdout_start,
            }
        )
    )
    train_df = orders.filter("is_training")
    history = train_df.groupBy("customer_id").agg(
        count("*").alias("orders"), count_if("is_lost").alias("losses")
    )
    orders_with_history = salted_join(
        orders, history, ["customer_id"], "left"
    ).withColumns(
        {
            "other_orders": F.expr("coalesce(orders, 0) - int(is_training)"),
            "other_losses": F.expr(
                "coalesce(losses, 0) - int(is_training AND is_lost)"
            ),
            "usual_loss": train_df.selectExpr(
                "coalesce(avg(int(is_lost)), 0)"
            ).scalar(),
        }
    )
    feature_exprs = (f"double({expr}) AS {name}" for name, expr in _FEATURES.items())
    return stage(
        orders_with_history.selectExpr(
            "order_id", "is_lost", "is_training", *feature_exprs
        )
    )


def fit_loss_risk(features: DataFrame) -> RiskModel:
    """Fit the risk model on the training rows from `build_order_features`."""
    train_df = features.filter("is_training")
    if train_df.isEmpty():
        return RiskModel()
    feature_vector = array_to_vector(array(*_FEATURES))
    examples = train_df.select(
        feature_vector.alias("features"), col("is_lost").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(examples)
    return RiskModel(
        round_for_determinism(model.intercept),
        dict(zip(_FEATURES, map(round_for_determinism, model.coefficients.toArray()))),
    )


def evaluate_risk_predictions(predictions: DataFrame) -> RiskMetrics:
    """Compute calibration metrics and ROC AUC. The AUC is None unless both classes are present."""
    labelled = predictions.selectExpr("risk", "double(is_lost) AS label")
    order_count, loss_rate, mean_risk = labelled.selectExpr(
        "count(*)", "avg(label)", "avg(risk)"
    ).first()
    has_both_classes = order_count and 0 < loss_rate < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if has_both_classes
        else None
    )
    return RiskMetrics(order_count, loss_rate, mean_risk, auc)
