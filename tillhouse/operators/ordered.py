"""Rankings and running totals over groups of any size.

A window function sorts each group in a single task, which fails for a global window or a skewed key,
such as a customer with a third of all orders. These operators avoid that bottleneck.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    greatest,
    lit,
    row_number,
    spark_partition_id,
)

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import checkpoint

_SLICE = "_slice"


def top_n_with_ties(
    df: DataFrame, group_by: Sequence[str], measure: str, n: int, output_column: str
) -> DataFrame:
    """Return each group's rows with the `n` highest distinct values of `measure`, including ties.

    Spark applies the window group limit within each input partition before the shuffle, so only top-N candidates
    reach a group's task. Above the threshold for that optimization, all rows are ranked using range partitioning.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_dense_rank(checkpoint(df), group_by, measure, output_column).filter(
            col(output_column) <= n
        )
    window = Window.partitionBy(*group_by).orderBy(desc(measure))
    return df.withColumn(output_column, dense_rank().over(window)).filter(
        col(output_column) <= n
    )


def top_n_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return each group's first `n` rows, numbered from 1. This limit is also applied before the shuffle."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(output_column, row_number().over(window)).filter(
        col(output_column) <= n
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running sums (0 if empty) and maxima (null if empty) per group, excluding the current row.

    The input is range-partitioned evenly, regardless of group boundaries. Each partition computes a local
    window and combines it with the totals of the preceding partitions. `order_by` must be unique
    within a group, and the `group_by` columns must not be null. The input is evaluated twice, first
    to sample the range boundaries, so materialize it if it is expensive to compute.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}
    partition_key = [*group_by, _SLICE]

    # Range boundaries are sampled, so checkpoint to ensure both downstream branches see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    row_window = _preceding_window(partition_key, order_by)
    totals = {
        name: aggregate.over(row_window) for name, aggregate in aggregates.items()
    }
    totals |= {name: zero_if_null(totals[name]) for name in sums}

    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions > 1:
        partition_window = _preceding_window(group_by, [_SLICE])
        prefix_totals = (
            partitioned.groupBy(*partition_key)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(
                *partition_key,
                count("*").over(partition_window).alias("_earlier_slices"),
                *(
                    F.sum(name).over(partition_window).alias(f"_{name}")
                    for name in sums
                ),
                *(
                    F.max(name).over(partition_window).alias(f"_{name}")
                    for name in maxima
                ),
            )
            .filter("_earlier_slices > 0")
        )
        # At most one group spans each boundary, so `prefix_totals` has fewer than `num_partitions` rows to broadcast.
        partitioned = partitioned.repartitionById(num_partitions, _SLICE).join(
            broadcast(prefix_totals), partition_key, "left"
        )
        totals |= {name: totals[name] + zero_if_null(f"_{name}") for name in sums}
        totals |= {name: greatest(totals[name], f"_{name}") for name in maxima}
    return partitioned.select(
        *df.columns, *(value.alias(name) for name, value in totals.items())
    )


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_aggregates(
        df, order_by, group_by, sums={output_column: lit(1)}
    ).withColumn(output_column, col(output_column) + 1)


def with_dense_rank(
    df: DataFrame, group_by: Sequence[str], measure: str, output_column: str
) -> DataFrame:
    """Add a dense rank by descending `measure` within each group. Expects a materialized `df`."""
    join_key = [measure, *group_by]
    ranks = with_row_number(
        df.select(*join_key).distinct(), [desc(measure)], output_column, group_by
    )
    return salted_join(
        df, ranks.withColumn(output_column, col(output_column).cast("int")), join_key
    )
