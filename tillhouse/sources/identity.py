"""Digests and fingerprints for detecting input changes between runs."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from tillhouse.sources.files import HadoopFileSystem


def compute_content_digest(df: DataFrame) -> str:
    """Compute an order-independent digest of all rows, including duplicates, in a single scan."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20,0)")
    return "{}:{}".format(*df.select(count("*"), F.sum(row_hash)).first())


def compute_source_fingerprint(*dfs: DataFrame) -> str | None:
    """Fingerprint the input files' metadata without a scan. Return None if any DataFrame has no input files."""
    input_files = [[unquote(path) for path in df.inputFiles()] for df in dfs]
    if not all(input_files):
        return None
    return ":".join(
        HadoopFileSystem(dfs[0].sparkSession, paths[0]).stamp(paths)
        for paths in input_files
    )
