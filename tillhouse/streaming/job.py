"""Base class and helpers for exactly-once micro-batch processing over versioned tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import SNAPSHOT_COLUMN, Table
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.versioned import PARTITION_COLUMN, Transform, VersionedTable

# A micro-batch reads roughly (orders in batch / ORDER_BUCKETS) of the state. Use more buckets for large datasets.
ORDER_BUCKETS = 32


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under a dedicated `root`.

    On restart, Spark replays the incomplete micro-batch with the same rows and batch ID. `apply` reads
    the table versions preceding that batch, and tables ignore batch IDs they have already committed, so
    no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream to process in micro-batches."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"). If unset, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.root}/progress"
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def stored(
        self,
        table: Table,
        merge_fn: Transform | None = None,
        part: Column | None = None,
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.root, table, merge_fn, part=part)

    def order_bucket(self, num_buckets: int) -> Column:
        """Return the hash bucket expression for order state. The bucket count cannot change for an existing root."""
        fs = HadoopFileSystem(self.spark, self.root)
        metadata_dir = f"{self.root}/_buckets"
        if (stored_counts := fs.names(metadata_dir)) and stored_counts != [
            str(num_buckets)
        ]:
            raise ValueError(
                f"The tables under {self.root} have {stored_counts[0]} buckets, not {num_buckets}"
            )
        fs.make_folder(f"{metadata_dir}/{num_buckets}")
        return pmod(xxhash64("order_id"), num_buckets).cast("int")


def make_partition_filter(keys_df: DataFrame, part: Column) -> Transform:
    """Return a transform that filters to the partitions and snapshots in `keys_df`, pruning other partitions."""

    def filter_partitions(df: DataFrame) -> DataFrame:
        partitions, snapshot_dates = keys_df.select(
            collect_set(part), collect_set(SNAPSHOT_COLUMN)
        ).first()
        return df.filter(
            col(PARTITION_COLUMN).isin(partitions)
            & col(SNAPSHOT_COLUMN).isin(snapshot_dates)
        )

    return filter_partitions


def make_key_filter(
    keys_df: DataFrame, join_keys: Sequence[str], part: Column
) -> Transform:
    """Return a transform that filters stored rows to those with a matching key in `keys_df`."""
    return lambda df: lookup_join(
        df.transform(make_partition_filter(keys_df, part)),
        keys_df.select(*join_keys),
        join_keys,
        "left_semi",
    )
