"""Fixed-size, mergeable sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers: about 8 KB per sketch, for a standard error of 0.8%.
_LG_CONFIG_K = 14

_LANES = 256


def lane() -> Column:
    """Return a salt for the grouping key, so that no single task merges the sketches of all input partitions."""
    return (spark_partition_id() % _LANES).alias("lane")


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashing them first to support any type and empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _LG_CONFIG_K)


def distinct_estimate(sketch_column: str) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch.

    The estimate of an unmerged sketch depends on insertion order. Merging the sketch with itself
    makes the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch_column, sketch_column))
