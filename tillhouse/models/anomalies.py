"""Detect anomalous orders that pass all cleaning rules, and rank them for review.

Each order is assigned to one bin per signal. A signal's score is the log2 ratio of its most frequent bin's
count to the count of the order's bin, and the anomaly score is the sum over all signals. See Goldstein and
Dengel, "Histogram-based Outlier Score", 2012. The method is unsupervised and every score is explainable.

An order can also be typical on each signal but unusual in combination, such as a large, low-value basket.
A bin pair that is far rarer than expected under independence is scored like a single bin with the same count.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, greatest, lit, log2, nullifzero, pmod

from tillhouse.functions.conditions import first_matching_condition
from tillhouse.functions.literals import lookup_by_key
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import salted_join
from tillhouse.operators.marts import order_totals
from tillhouse.operators.ordered import with_row_number
from tillhouse.schemas import Snapshot
from tillhouse.sources.scratch import stage

# Bins are powers of two, discount intervals, hours or months, so each signal has low cardinality.
# A null signal, such as the price of an order with no lines, scores zero.
SIGNALS = {
    "quantity": "floor(log2(largest_quantity + 1))",
    "price": "floor(round(price_gap, 6))",
    "discount": "floor(discount_spread * 10)",
    "basket_size": "floor(log2(line_count + 1))",
    "order_value": "floor(log2(gross_revenue))",
    "hour": "hour(order_ts)",
    "date": "year * 12 + month",
}

_BINNED_FEATURES = {**SIGNALS, "discount_level": "floor(largest_discount * 10)"}
_FEATURE_PAIRS = list(
    combinations(
        ("quantity", "discount_level", "basket_size", "order_value", "hour"), 2
    )
)
_RARITY_FACTOR = 8
# A bin pair is encoded as one integer, with this many values reserved for the second bin.
_BINS = 1000

_OUTPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_ts",
    "line_count",
    "items_sold",
    "net_revenue",
)


def anomaly_scores(sales: Snapshot) -> DataFrame:
    """Return every cleaned order with its `anomaly_score`, `review_rank` and `main_signal`, if any."""
    # Average in log space so that a few prices that are off by a factor do not skew the baseline.
    baseline_prices = stage(
        sales.lines.groupBy("product_id").agg(
            avg(log2("unit_price")).alias("usual_price")
        )
    )
    orders = order_totals(
        sales._replace(
            lines=salted_join(sales.lines, baseline_prices, ["product_id"], "left")
        ),
        F.max("quantity").alias("largest_quantity"),
        F.expr("max(abs(log2(unit_price) - usual_price))").alias("price_gap"),
        F.max("discount_pct").alias("largest_discount"),
        F.expr("max(discount_pct) - min(discount_pct)").alias("discount_spread"),
    )
    binned = stage(
        orders.selectExpr(
            *_OUTPUT_COLUMNS,
            *(f"int({expr}) AS {name}" for name, expr in _BINNED_FEATURES.items()),
        )
    )
    pair_bins = {
        f"{first}_with_{second}": col(first) * _BINS + pmod(second, lit(_BINS))
        for first, second in _FEATURE_PAIRS
    }
    binned = binned.withColumns(pair_bins)
    histograms: dict[str, dict[int, int]] = {
        name: {} for name in (*SIGNALS, *pair_bins)
    }
    bin_counts = (
        binned.unpivot([], list(histograms), "signal", "bin")
        .dropna()
        .groupBy("signal", "bin")
        .count()
    )
    for signal, bin_id, count in bin_counts.collect():
        histograms[signal][bin_id] = count

    def score_signal(signal: str) -> Column:
        counts = histograms[signal]
        max_count = max(counts.values(), default=0)
        bins_to_score = _find_rare_bin_pairs(counts) if signal in pair_bins else counts
        return zero_if_null(
            lookup_by_key(
                col(signal),
                {
                    bin_id: math.log2(max_count / counts[bin_id])
                    for bin_id in bins_to_score
                },
            )
        )

    signal_scores = binned.withColumns(
        {name: score_signal(name) for name in histograms}
    )
    scored = signal_scores.withColumn(
        "strongest", nullifzero(greatest(*histograms))
    ).select(
        *_OUTPUT_COLUMNS,
        F.round(F.expr(" + ".join(histograms)), 6).alias("anomaly_score"),
        first_matching_condition(
            {name: col(name) == col("strongest") for name in histograms}
        ).alias("main_signal"),
    )
    return with_row_number(scored, [desc("anomaly_score"), "order_id"], "review_rank")


def _find_rare_bin_pairs(counts: dict[int, int]) -> list[int]:
    """Return the bin pairs that are far rarer than expected if the two signals were independent."""
    first_marginals = Counter()
    second_marginals = Counter()
    for pair_bin, count in counts.items():
        first_marginals[pair_bin // _BINS] += count
        second_marginals[pair_bin % _BINS] += count
    expected = {
        pair_bin: first_marginals[pair_bin // _BINS]
        * second_marginals[pair_bin % _BINS]
        / first_marginals.total()
        for pair_bin in counts
    }
    return [
        pair_bin
        for pair_bin, count in counts.items()
        if count * _RARITY_FACTOR <= expected[pair_bin]
    ]
