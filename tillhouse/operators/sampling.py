"""Exact-size random sampling without a full sort.

A sample of k rows consists of those with the k lowest random sort keys (see `RandomDraws.ticket`). Draws are uniform,
so the k-th lies in a narrow interval around k/n. Rows below it are only counted, and only the roughly sqrt(k) rows
inside it are sorted (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    lit,
    raise_error,
    sqrt,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import checkpoint

# The k-th sort key falls outside the bounds with probability below exp(-_CONFIDENCE_FACTOR).
# In that case the job fails instead of returning a sample of the wrong size.
_CONFIDENCE_FACTOR = 40.0


def _threshold_bounds() -> tuple[Column, Column]:
    sample_size = col("sample_size")
    population = col("population")
    margin = sqrt(sample_size * 3 * _CONFIDENCE_FACTOR) + 2 * _CONFIDENCE_FACTOR
    return (sample_size - margin) / population, (sample_size + margin) / population


def _filter_candidates(df: DataFrame) -> DataFrame:
    return df.filter(col("ticket.draw") < _threshold_bounds()[1])


def _find_stratum_cutoffs(candidates: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Return the highest sort key included in the sample for each stratum."""
    key_in_bounds = when(col("ticket.draw") >= _threshold_bounds()[0], col("ticket"))
    position = F.sum("count").over(
        Window.partitionBy(*strata, "sample_size").orderBy(asc_nulls_first("ticket"))
    )
    cutoff = F.max(when(col("position") == col("sample_size"), col("ticket")))
    no_cutoff_error = raise_error("No exact sample: rows must have distinct identities")
    return (
        candidates.groupBy(*strata, "sample_size", key_in_bounds.alias("ticket"))
        .count()
        .withColumn("position", position)
        .groupBy(*strata)
        .agg(coalesce(cutoff, no_cutoff_error).alias("last_ticket"))
    )


def in_exact_sample(
    df: DataFrame, sort_key: Column, population: int, sample_size: int
) -> Column:
    """Return a predicate that selects exactly `sample_size` of the `population` rows in `df`."""
    if not 0 <= sample_size <= population:
        raise ValueError(f"Cannot draw {sample_size} of {population} rows")
    if sample_size == 0:
        return lit(False)
    size_columns = lit(population).alias("population"), lit(sample_size).cast(
        "bigint"
    ).alias("sample_size")
    return (
        sort_key
        <= _find_stratum_cutoffs(
            _filter_candidates(df.select(sort_key.alias("ticket"), *size_columns)), []
        ).scalar()
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sort_key: Column, fraction: Decimal
) -> DataFrame:
    """Sample exactly `fraction` of each stratum, rounded up, and add the stratum's `population` and `sample_size`."""
    if not 0 < fraction <= 1:
        raise ValueError(f"A share lies above 0 and up to 1, not {fraction}")
    stratum_sizes = df.groupBy(*strata).agg(
        count("*").alias("population"),
        ceil(count("*") * fraction).cast("bigint").alias("sample_size"),
    )
    candidates = checkpoint(
        _filter_candidates(
            lookup_join(df.withColumn("ticket", sort_key), stratum_sizes, strata)
        )
    )
    sampled = lookup_join(
        candidates, _find_stratum_cutoffs(candidates, strata), strata
    ).filter("ticket <= last_ticket")
    return sampled.drop("ticket", "last_ticket")
