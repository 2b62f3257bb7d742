"""Helpers for running NumPy and Python functions inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.repeating import repartition_for_explode
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.scratch import scratch_folder

Batches = Iterable[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()
_ROWS_PER_BATCH = 1000


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, where `func` yields Arrow batches."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Spark reuses Python workers, and Arrow's memory pool would otherwise retain freed memory while they idle.
        pa.default_memory_pool().release_unused()

    _ship_library(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, where `func` yields rows as tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_batch(batches: Batches) -> Batches:
        results = iter(func(batches))
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*rows), arrow_schema)
                ],
                arrow_schema,
            )

    return map_batches(df, apply_and_batch, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[tuple, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func` with each group's key and the non-key columns of its rows. The caller must bound group sizes.

    Groups share Arrow batches, so millions of small groups are far cheaper than with `applyInPandas`.
    """
    num_keys = len(key_cols)

    def apply_per_group(batches: Batches) -> Iterator[tuple]:
        for key, group in groupby(iter_tuples(batches), lambda row: row[:num_keys]):
            yield from func(key, [row[num_keys:] for row in group])

    keys_first_df = df.select(*dict.fromkeys([*key_cols, *df.columns]))
    return map_partitions(
        repartition_for_explode(keys_first_df, *key_cols).sortWithinPartitions(
            *key_cols
        ),
        apply_per_group,
        schema,
    )


def map_tables(
    df: DataFrame,
    key_cols: Sequence[str],
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. Prefer this to `map_groups` for large numeric groups."""
    _ship_library(df.sparkSession)
    return (
        df.repartition(num_partitions, *key_cols)
        .groupBy(*key_cols)
        .applyInArrow(lambda table: func(table), schema)
    )


def iter_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def iter_chunks(
    batches: Batches, column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks holding up to `chunk_bytes` of a text column, plus at most one extra row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the Python workers once. If it was loaded from an archive, Spark already shipped it."""
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if not _PACKAGE.is_dir() or any(
            path.endswith(f"/{_ARCHIVE}") for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{scratch_folder(spark)}/{_ARCHIVE}"
        fs = HadoopFileSystem(spark, path)
        fs.write_bytes(path, buffer.getvalue())
        sc.addPyFile(fs.qualified(path))
