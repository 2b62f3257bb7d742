"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local_mode
from tillhouse.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

StageFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty, application-scoped scratch directory under the checkpoint directory."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/tillhouse-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, scratch_dir).make_session_folder(scratch_dir)
    return scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Cheaper than `stage` for data that is reread in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, under: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as scratch Parquet files, optionally partitioned by `partition_by`.

    This enables pruning and predicate pushdown and gives the planner accurate size statistics: a join to a
    small staged DataFrame is planned as a broadcast join up front, so the other side is never shuffled.
    """
    spark = rows.sparkSession
    staging_dir = f"{under or scratch_folder(spark)}/{uuid.uuid4().hex}"
    (rows.hint("rebalance", partition_by) if partition_by else rows).write.parquet(
        staging_dir, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def temporary_stage(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a `stage` function whose files are deleted on exit, so long-running jobs do not accumulate them."""
    scratch_dir = scratch_folder(spark)
    try:
        yield partial(stage, under=scratch_dir)
    finally:
        HadoopFileSystem(spark, scratch_dir).release_session_folder(scratch_dir)
