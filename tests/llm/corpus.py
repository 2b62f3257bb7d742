"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñu öl".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate synthetic words from random syllables. Short words repeat frequently."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, {"doc_id": "bigint", "text": "string"}, rows)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("extra")))


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
