"""Skew-tolerant joins and unions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import stage

_KEY_HASH = "_key_hash"
_SALT = "_salt"
_CELL = "_cell"
_BITS = "_bits"

# Maximum number of 64-bit cells in the unmatched-key bitmap, regardless of the number of keys.
_CELLS = 2**20

# At this fraction, a key large enough to fill a realistic partition appears hundreds of times in the sample.
_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_COUNT = 10
# Any key beyond this limit has under 0.1% of the rows, and adaptive query execution (AQE) can still split it.
MAX_HOT_KEYS = 1000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, column: str, count_column: str | None = None) -> list:
    """Return the keys whose row count, or sum of `count_column`, exceeds the average shuffle partition size.

    The most frequent key is exempt from that threshold, so small and large inputs use the same salted plan.
    """
    key_counts = (
        df.select(column, count_column or lit(1))
        .toDF("value", "rows")
        .rollup("value")
        .agg(F.sum("rows").alias("rows"), grouping("value").alias("is_total"))
        .filter(col("rows") > _MIN_SAMPLE_COUNT)
        .orderBy(desc("is_total"), desc("rows"))
        .take(MAX_HOT_KEYS + 1)
    )
    num_partitions = get_shuffle_partitions(df)
    return [
        row.value
        for row in key_counts[1:]
        if row is key_counts[1] or row.rows * num_partitions > key_counts[0].rows
    ]


def sample_hot_keys(df: DataFrame, column: str) -> list:
    """Estimate a column's hot keys, including null, by running `find_hot_keys` on a sample."""
    return find_hot_keys(df.select(column).sample(_SAMPLE_FRACTION, seed=0), column)


def sample_hot_keys_by_column(df: DataFrame, *columns: str) -> dict[str, list]:
    """Estimate the hot keys of several columns in a single scan. See `sample_hot_keys`."""
    sample = stage(df.select(*columns).sample(_SAMPLE_FRACTION, seed=0))
    return {column: find_hot_keys(sample, column) for column in columns}


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join a materialized `df` to a `lookup_df` with few rows per key, salting hot keys across all tasks.

    The join key is an id followed by low-cardinality columns such as the snapshot date. Rows with a `hot`
    or null id are salted with their input partition id, which is stable across task retries, and hot
    lookup rows are replicated for every salt. `hot` affects only data distribution, never the result.
    If omitted, it is sampled from `df`.
    """
    hot = sample_hot_keys(df, key[0]) if hot is None else hot
    is_hot = col(key[0]).isin([value for value in hot if value is not None])
    num_salts = get_shuffle_partitions(df)
    salt = when(is_hot | isnull(key[0]), spark_partition_id() % num_salts).otherwise(0)
    lookup_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return _join(
        df.withColumn(_SALT, salt),
        lookup_df.withColumn(_SALT, lookup_salt),
        [*key, _SALT],
        how,
    ).drop(_SALT)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `salted_join`, for a `df` too expensive to sample or a `lookup_df` that is usually broadcast.

    AQE splits a skewed partition across tasks only if both inputs come directly from the join's own
    shuffles and no downstream operator relies on their partitioning. An input that was just grouped
    by the join key is not reshuffled, which would leave the hot key in one task. Adding a hash of
    the key to the join condition forces dedicated shuffles.
    """
    hashed = (side.withColumn(_KEY_HASH, xxhash64(*key)) for side in (df, lookup_df))
    return _join(*hashed, [_KEY_HASH, *key], how).drop(_KEY_HASH)


def drop_unmatched(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    unmatched_keys: DataFrame | None = None,
) -> DataFrame:
    """Semi join a materialized `df` that mostly matches `lookup_df`, shuffling keys instead of full rows.

    Unmatched keys are hashed into a bounded bitmap, as in a Bloom filter. Rows whose bit is unset pass without
    a shuffle. The rest, either unmatched or hash collisions, are resolved with an exact join.
    To skip the search, pass all `unmatched_keys`, materialized and with their row counts in a `count` column.
    """
    non_null = df.dropna(subset=list(key))
    if unmatched_keys is None:
        unmatched_keys = stage(
            non_null.groupBy(*key)
            .count()
            .join(lookup_df.select(*key).hint("merge"), list(key), "left_anti")
        )

    key_hash = xxhash64(*key)
    cell = pmod(shiftright(key_hash, 6), _CELLS).alias(_CELL)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bitmap = unmatched_keys.groupBy(cell).agg(bit_or(bit_mask).alias(_BITS))
    with_bitmap = non_null.select("*", cell).join(broadcast(bitmap), _CELL, "left")
    is_bit_set = col(_BITS).isNotNull() & (col(_BITS).bitwiseAND(bit_mask) != 0)
    matched, candidates = (
        with_bitmap.filter(condition).select(*df.columns)
        for condition in (~is_bit_set, is_bit_set)
    )

    hot_keys = find_hot_keys(unmatched_keys, key[0], "count")
    false_positives = salted_join(
        candidates, unmatched_keys.select(*key), key, "left_anti", hot_keys
    )
    # Rebalance these few rows to avoid writing one small file per scan task.
    return matched.unionByName(false_positives.hint("rebalance"))


def _join(left: DataFrame, right: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    """Join on `key`, keeping the columns of `left` first and in their original order."""
    joined = left.join(right, list(key), how)
    return joined.select(*dict.fromkeys([*left.columns, *joined.columns]))


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null flag for whether each row's key exists in `lookup_df`, which must be unique on `key`."""
    lookup_keys = lookup_df.select(*key, lit(True).alias(flag_column))
    return lookup_join(df, lookup_keys, key, "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def append_rows(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
