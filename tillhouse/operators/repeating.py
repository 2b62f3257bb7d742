"""Explode counts into rows, distributing large counts across tasks to avoid skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from tillhouse.operators.joins import get_shuffle_partitions
from tillhouse.sources.scratch import stage

BLOCK_ROWS = 10_000


def repartition_for_explode(df: DataFrame, *key: str) -> DataFrame:
    """Repartition before an explode, with an explicit count so that Spark does not coalesce the small partitions."""
    return df.repartition(get_shuffle_partitions(df), *key)


def repeat_rows(
    df: DataFrame, count_column: str, index_column: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Repeat each row `count_column` times, numbering the copies from 1 in `index_column`.

    Counts above `block_rows` are split into blocks, which are repartitioned before being exploded.
    """
    count = col(count_column).cast("bigint")
    single_block = df.filter(count.between(1, block_rows)).withColumn(
        "_first", lit(1).cast("bigint")
    )
    block_starts = sequence(lit(1), count, lit(block_rows))
    multi_block = repartition_for_explode(
        df.filter(count > block_rows).withColumn("_first", explode(block_starts)),
        "_first",
        *df.columns,
    )
    indices = sequence("_first", least(col("_first") + block_rows - 1, count))
    return single_block.union(multi_block).select(
        *df.columns, explode(indices).alias(index_column)
    )


def number_duplicates(df: DataFrame, index_column: str) -> DataFrame:
    """Number the rows within each set of duplicates, giving a table without a primary key a stable row identity."""
    counts = stage(df.groupBy(*df.columns).agg(F.count("*").alias("_copies")))
    return repeat_rows(counts, "_copies", index_column).drop("_copies")
