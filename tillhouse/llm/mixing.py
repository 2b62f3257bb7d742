"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

A source's sampling rate is its target size in the mix divided by its size in the corpus. Each document's
number of copies is drawn from a Poisson distribution with that mean. The same rule downsamples large sources
and upsamples small ones, and each document is sampled independently.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    expr,
    floor,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.draws import RandomDraws
from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.operators.joins import find_hot_keys, get_shuffle_partitions, salted_join
from tillhouse.operators.repeating import repeat_rows

# Above this mean, P(X = 0) approaches double underflow, so the summation starts at a higher count.
_LARGE_MEAN = 500
_TAIL_STDDEVS = 9
_TAIL_MARGIN = 20
_COPIES_PER_TASK = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` to the target source weights and return the rows in a global random order.

    In expectation, each `source` is represented in proportion to `weights` in a mix of `epochs` times the
    corpus size. Sources missing from `weights` are dropped, and weights are normalized over the sources present.
    Without `weights`, a source's weight is its size raised to `exponent`. Size is measured in characters,
    plus one per document. Adds a 1-based `copy_no` and the `shuffle_key` used for ordering, replacing any
    existing columns with those names.

    A null source is treated as its own source, and null text as empty. Given the sampling rates, copy counts
    and order depend only on the seed, `doc_id` and text, so task retries are deterministic and duplicate rows
    get the same count. Empty input produces empty output.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs must not be negative.")
    sources = docs.groupBy("source").agg(
        expr("count(*) AS docs"), expr("sum(nvl(length(text), 0) + 1) AS size")
    )
    sources = materialize_to_parquet(
        sources.select(
            _source_key(),
            "docs",
            "size",
            _source_weight(weights, exponent).alias("weight"),
        )
    )
    total_size, total_weight = sources.select(F.sum("size"), F.sum("weight")).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    rates = sources.select(
        "source_key", (scale * col("weight") / col("size")).alias("rate")
    )

    input_docs = docs.drop("copy_no", "shuffle_key")
    keyed_docs = input_docs.select(
        struct("*").alias("row"),
        _source_key(),
        xxhash64("doc_id", "text").alias("identity"),
    )
    docs_with_rates = salted_join(
        keyed_docs,
        rates,
        ["source_key"],
        hot=find_hot_keys(sources, "source_key", "docs"),
    )
    num_copies = poisson_quantile(
        RandomDraws(seed, ["identity"]).uniform("copies"), col("rate")
    ).alias("copies")
    resampled_docs = repeat_rows(
        docs_with_rates.select("row", "identity", num_copies),
        "copies",
        "copy_no",
        _COPIES_PER_TASK,
    )

    # The key is uniform, so equal-width ranges give balanced partitions without a global sort's sampling pass.
    num_partitions = get_shuffle_partitions(docs)
    return (
        resampled_docs.withColumn(
            "shuffle_key", RandomDraws(seed, ["identity", "copy_no"]).uniform("order")
        )
        .repartitionById(
            num_partitions, (col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
        .select("row.*", "copy_no", "shuffle_key")
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `uniform`."""
    half_width = _TAIL_STDDEVS * sqrt(mean)
    min_count = when(mean > _LARGE_MEAN, floor(mean - half_width)).otherwise(0)
    log_factorial = (
        min_count * (log(min_count) - 1)
        + log(2 * pi * min_count) / 2
        + try_divide(lit(1), 12 * min_count)
    )
    initial_pmf = exp(
        when(min_count > 0, min_count * log(mean) - log_factorial).otherwise(0) - mean
    )

    def make_state(count: Column, pmf: Column, remaining: Column) -> Column:
        return struct(
            count.alias("count"), pmf.alias("chance"), remaining.alias("left")
        )

    def step(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["chance"] * mean / count, acc["left"] - acc["chance"]
        )
        return when(acc["left"] < acc["chance"], acc).otherwise(next_state)

    counts = sequence(min_count + 1, ceil(mean + half_width) + _TAIL_MARGIN)
    return aggregate(counts, make_state(min_count, initial_pmf, uniform), step)["count"]


def _source_key() -> Column:
    return xxhash64("source").alias("source_key")


def _source_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    if weights is None:
        return F.pow("size", float(exponent))
    weight_cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*weight_cases, lit(0.0))
