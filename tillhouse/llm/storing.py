"""Materialization of intermediate results between the stages of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.session import override_conf
from tillhouse.sources.scratch import stage

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared scratch directory and let Spark clean up its upstream shuffle files.

    A corpus-sized shuffle would otherwise hold its disk space until the next garbage collection.
    """
    with override_conf(df.sparkSession, _MATERIALIZE_CONF):
        return stage(df)
