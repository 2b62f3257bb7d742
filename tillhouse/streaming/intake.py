"""Streaming ingestion of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import sum_columns
from tillhouse.schemas import Table
from tillhouse.sources.delivery import (
    BAD_LINE_FIELDS,
    Feed,
    ParsedCsv,
    parse_file_blocks,
    parse_numbered_text,
    with_file_blocks,
)
from tillhouse.sources.files import create_file_stream_reader
from tillhouse.sources.scratch import StageFn, temporary_stage
from tillhouse.streaming.job import StreamJob

_LINE_COUNT_COLUMNS = ("skipped_lines", "good_lines", "shape_lines", "value_lines")

FILE_COUNTS = Table(
    "file_counts",
    {"file_name": "string", **dict.fromkeys(_LINE_COUNT_COLUMNS, "bigint")},
    ("file_name",),
)
BAD_LINES = Table("bad_lines", BAD_LINE_FIELDS)


def _aggregate_file_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_name").agg(*sum_columns(*_LINE_COUNT_COLUMNS))


class CsvLineIngestion(StreamJob):
    """Appends a feed's valid rows to a typed bronze table, quarantines invalid rows, and counts lines per file.

    The input is a stream of numbered lines, so a file may span multiple micro-batches.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        super().__init__(spark, root)
        self.feed = feed
        self.bronze = self.stored(feed.bronze)
        self.quarantine = self.stored(BAD_LINES)
        self._counts = self.stored(FILE_COUNTS, _aggregate_file_counts)

    def prepare(self, text_df: DataFrame) -> DataFrame:
        return text_df

    def parse(self, batch_df: DataFrame, batch_id: int, store: StageFn) -> ParsedCsv:
        return parse_numbered_text(self.feed, batch_df, store)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stage(self.spark) as store:
            parsed = self.parse(batch_df, batch_id, store)
            self.bronze.merge(parsed.good_rows(), batch_id)
            self.quarantine.merge(parsed.bad_lines(), batch_id)
            self._counts.merge(parsed.file_counts(), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read().select(lit(self.feed.name).alias("dataset"), "*")


class CsvFileIngestion(CsvLineIngestion):
    """Ingests whole CSV files. `row_seq` continues across micro-batches, and an invalid header fails the job."""

    def watch(self, input_dir: str) -> DataFrame:
        return create_file_stream_reader(self.spark).text(input_dir)

    def prepare(self, text_df: DataFrame) -> DataFrame:
        return with_file_blocks(text_df)

    def parse(self, batch_df: DataFrame, batch_id: int, store: StageFn) -> ParsedCsv:
        row_seq_offset = sum(
            self._counts.read(before=batch_id)
            .agg(*sum_columns(*_LINE_COUNT_COLUMNS))
            .first()
        )
        lines = (
            parse_file_blocks(self.feed, batch_df, store).with_checked_headers().lines
        )
        return ParsedCsv(
            self.feed, lines.withColumn("row_seq", col("row_seq") + row_seq_offset)
        )
