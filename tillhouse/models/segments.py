"""Customer segmentation: k-means on log-transformed, standardised recency, frequency and monetary (RFM) features."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.models.stored import PersistableModel, round_for_determinism
from tillhouse.sources.scratch import checkpoint

MEASURES = ("recency_days", "orders_count", "net_revenue")


def _log_transform(measure: str) -> Column:
    return log1p(greatest(col(measure).cast("double"), lit(0.0)))


@dataclass(frozen=True)
class SegmentModel(PersistableModel):
    """Log-feature means and standard deviations in MEASURES order, and cluster centres sorted by ascending spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def features(self) -> list[Column]:
        feature_stats = zip(MEASURES, self.means, self.deviations)
        return [
            (_log_transform(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in feature_stats
        ]

    def assign(self, activity: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest cluster centre. Also works for unseen customers."""
        scaled = activity.withColumn("_features", array(*self.features()))
        distances = array(
            *(
                expr(
                    " + ".join(
                        f"pow(_features[{index}] - ({value!r}D), 2)"
                        for index, value in enumerate(centre)
                    )
                )
                for centre in self.centres
            )
        )
        segment = array_position(distances, array_min(distances)) - 1
        return scaled.select(*activity.columns, segment.cast("int").alias("segment"))


def fit_segments(
    activity: DataFrame, num_segments: int = 5, seed: int = 42
) -> SegmentModel:
    """Fit the segmentation model on the full, materialised output of `customers.customer_activity`."""
    stat_exprs = (
        array(*(agg_func(_log_transform(name)) for name in MEASURES))
        for agg_func in (avg, stddev_pop)
    )
    customer_count, *stats = activity.agg(count("*"), *stat_exprs).first()
    means, stddevs = (
        [round_for_determinism(value or 0) for value in values] for values in stats
    )
    base_model = SegmentModel(means, stddevs, [[0.0] * len(MEASURES)])
    if not any(stddevs):
        return base_model

    # Initial centres are sampled per partition. Deriving the partitioning and sort order from the data
    # alone makes the fit reproducible on any cluster.
    partitioned = activity.repartition(
        1 + math.isqrt(customer_count) // 50, "customer_id"
    ).sortWithinPartitions("customer_id")
    training_data = checkpoint(
        partitioned.select(
            array_to_vector(array(*base_model.features())).alias("features")
        )
    )
    kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(
        training_data
    )
    centres = (
        [round_for_determinism(value) for value in centre]
        for centre in kmeans_model.clusterCenters()
    )
    return SegmentModel(
        means, stddevs, sorted(centres, key=lambda centre: centre[::-1])
    )
