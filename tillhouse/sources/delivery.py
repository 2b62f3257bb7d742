"""Parsing of CSV deliveries from the shops. Each file has a header followed by one record per line.

Every line is numbered and validated. Its `problem` is 'shape' for malformed quoting or a wrong field
count, 'value' if a field cannot be cast to its declared type, and null if the line is valid.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    when,
)

from tillhouse.functions.conditions import (
    count_by_condition,
    is_false_or_null,
    first_matching_condition,
)
from tillhouse.functions.csv_fields import (
    NULL_TOKENS,
    null_if_missing,
    split_fields,
    try_cast_field,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.schemas import (
    BRONZE_LINES,
    BRONZE_ORDERS,
    LINE_FIELDS,
    RAW_LINES,
    RAW_LINE_FIELDS,
    ORDER_FIELDS,
    RAW_ORDERS,
    SNAPSHOT_COLUMN,
    Table,
)
from tillhouse.sources.identity import compute_content_digest
from tillhouse.sources.scratch import StageFn, checkpoint, stage

BAD_LINE_FIELDS = {**RAW_LINE_FIELDS, "problem": "string"}

_BLOCK_KEY = ("file_name", "block_start")


class InvalidDeliveryError(ValueError):
    """The delivered files failed validation, or malformed lines were found in strict mode."""


class HeaderMismatchError(InvalidDeliveryError):
    """A file's header does not exactly match the feed's field names and order."""


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its schema, raw line table and bronze table."""

    name: str
    fields: Mapping[str, str]
    text: Table
    bronze: Table
    null_tokens: Sequence[str] = NULL_TOKENS

    @property
    def quarantine(self) -> Table:
        return Table(
            f"bad_{self.text.name}",
            {**BAD_LINE_FIELDS, SNAPSHOT_COLUMN: "date"},
            folder=f"quarantine/{self.text.name}",
        )


ORDERS_FEED = Feed("orders", ORDER_FIELDS, RAW_ORDERS, BRONZE_ORDERS)
LINES_FEED = Feed("order_items", LINE_FIELDS, RAW_LINES, BRONZE_LINES)
FEEDS = (ORDERS_FEED, LINES_FEED)


@dataclass(frozen=True)
class ParsedCsv:
    """All lines of a feed, parsed once and materialized in scratch storage."""

    feed: Feed
    lines: DataFrame

    def records(self) -> DataFrame:
        """Return all records, excluding headers and blank lines. Malformed records have null fields."""
        return self.lines.filter(~_is_header_or_blank()).select(
            "row_seq", *self.feed.fields, "problem"
        )

    def good_rows(self) -> DataFrame:
        return self.records().filter("problem IS NULL").drop("problem")

    def bad_lines(self) -> DataFrame:
        return self.lines.filter(isnotnull("problem") & ~_is_header_or_blank()).select(
            *BAD_LINE_FIELDS
        )

    def with_checked_headers(self) -> ParsedCsv:
        """Validate that each header lists the feed's fields in order, ignoring quotes and a byte order mark.

        Fields are read by position, so a different layout would silently put values in the wrong columns.
        """
        expected_header = ",".join(self.feed.fields)
        actual_header = regexp_replace("raw_line", '^\ufeff|"', "")
        if (
            invalid_file := self.lines.filter("line_no = 1")
            .filter(is_false_or_null(actual_header == expected_header))
            .select("file_name")
            .first()
        ):
            raise HeaderMismatchError(
                f"{invalid_file.file_name} does not start with the header {expected_header}"
            )
        return self

    def digest(self) -> str:
        """Return a digest of the content and order of the lines."""
        return compute_content_digest(
            self.lines.select(*RAW_LINE_FIELDS, *self.feed.fields)
        )

    def file_counts(self) -> DataFrame:
        """Count each file's lines by parse outcome."""
        outcome = when(_is_header_or_blank(), "skipped").otherwise(
            coalesce("problem", lit("good"))
        )
        conditions = {
            f"{name}_lines": outcome == name
            for name in ("skipped", "good", "shape", "value")
        }
        return self.lines.groupBy("file_name").agg(*count_by_condition(conditions))


# Reads and parses one feed of a delivery.
FeedReader = Callable[[Feed], ParsedCsv]


def _is_header_or_blank() -> Column:
    return expr("line_no = 1 OR raw_line <=> ''")


def _parse(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Add the typed fields and `problem`. Only malformed lines retain their `raw_line`."""
    fields = feed.fields.items()
    raw_columns = {
        f"_{name}": null_if_missing(get("_fields", index), feed.null_tokens)
        for index, name in enumerate(feed.fields)
    }
    error_conditions = {
        "shape": is_false_or_null(size("_fields") == len(fields)),
        "value": has_cast_error(feed),
    }
    validated_df = (
        raw_df.withColumn("_fields", split_fields(col("raw_line")))
        .withColumns(raw_columns)
        .withColumns(
            {name: try_cast_field(col(f"_{name}"), dtype) for name, dtype in fields}
        )
        .withColumn("problem", first_matching_condition(error_conditions))
    )
    return select_validated_columns(
        feed, validated_df, [name for name in raw_df.columns if name != "raw_line"]
    )


def has_cast_error(feed: Feed) -> Column:
    """Return a condition that is true when any non-null raw value in `_<name>` failed to cast."""
    typed_fields = (name for name, dtype in feed.fields.items() if dtype != "string")
    return expr(
        " OR ".join(
            f"(_{name} IS NOT NULL AND {name} IS NULL)" for name in typed_fields
        )
    )


def select_validated_columns(
    feed: Feed, validated_df: DataFrame, position_columns: Sequence[str]
) -> DataFrame:
    """Select `position_columns` and `problem`, with parsed fields for valid lines and raw text for malformed ones."""
    return validated_df.selectExpr(
        *position_columns,
        "if(problem IS NULL, NULL, raw_line) AS raw_line",
        *(f"if(problem IS NULL, {name}, NULL) AS {name}" for name in feed.fields),
        "problem",
    )


def parse_numbered_text(
    feed: Feed, raw_df: DataFrame, store: StageFn = stage
) -> ParsedCsv:
    """Parse lines that already have `row_seq`, `file_name` and `line_no` columns."""
    return ParsedCsv(feed, store(_parse(feed, raw_df)))


def with_file_blocks(scan_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan with their source file name and block offset."""
    return scan_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS block_start",
        "value AS raw_line",
    )


def parse_file_blocks(
    feed: Feed, raw_df: DataFrame, store: StageFn = stage
) -> ParsedCsv:
    """Parse the output of `with_file_blocks` and number the lines by file name and position.

    Large files are read in parallel blocks. A line's number is its position in its block plus the line
    counts of the preceding blocks, which avoids reading a whole file in one task or sorting the lines.
    """
    parsed_df = store(
        _parse(feed, raw_df.withColumn("scan_no", monotonically_increasing_id()))
    )
    block_sizes_df = checkpoint(
        parsed_df.groupBy(*_BLOCK_KEY).agg(
            count("*").alias("size"), F.min("scan_no").alias("first_scan_no")
        )
    )
    block_offsets_df = with_running_aggregates(
        block_sizes_df, _BLOCK_KEY, sums={"before_block": "size"}
    ).withColumn(
        "before_file", F.min("before_block").over(Window.partitionBy("file_name"))
    )
    row_seq = expr("before_block + scan_no - first_scan_no + 1")
    joined_df = lookup_join(parsed_df, store(block_offsets_df), _BLOCK_KEY)
    return ParsedCsv(
        feed,
        joined_df.withColumns(
            {"row_seq": row_seq, "line_no": row_seq - col("before_file")}
        ),
    )


def read_csv_files(spark: SparkSession, feed: Feed, folder: str) -> ParsedCsv:
    """Parse and number the lines of all files in a folder."""
    return parse_file_blocks(
        feed, with_file_blocks(spark.read.text(folder))
    ).with_checked_headers()
