"""Parsing of CSV deliveries whose columns and column order vary by file, with support for multiline values.

Columns are resolved by header name, and unknown columns are ignored. Multiline CSV is not splittable, so
each file is read by one task; large deliveries should be split into many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)

from tillhouse.functions.conditions import first_matching_condition
from tillhouse.functions.csv_fields import null_if_missing, try_cast_field
from tillhouse.operators.joins import find_hot_keys, salted_join
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.sources.delivery import (
    InvalidDeliveryError,
    Feed,
    ParsedCsv,
    has_cast_error,
    select_validated_columns,
)
from tillhouse.sources.scratch import StageFn, stage, temporary_stage

_CSV_OPTIONS = {"multiLine": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_INITIAL_COLUMN_COUNT = 16


def read_by_header(
    spark: SparkSession, feed: Feed, folder: str, store: StageFn = stage
) -> ParsedCsv:
    """Parse the records of all files in a folder and number them by file name, then position.

    A file is rejected if its header omits or duplicates one of the feed's fields. Records with values beyond
    the header get the problem 'shape', and short records are padded with nulls. `line_no` counts records.
    `store` materializes the validated records; the raw records are staged only until that completes.
    """
    with temporary_stage(spark) as stage_temp:
        return ParsedCsv(
            feed, store(_read_validated_records(spark, feed, folder, stage_temp))
        )


def _read_validated_records(
    spark: SparkSession, feed: Feed, folder: str, stage_temp: StageFn
) -> DataFrame:
    records_df, files_df = _read_records_and_headers(spark, folder, stage_temp)
    appears_once = array(
        *(
            expr(f"size(filter(header, name -> name = '{name}')) = 1")
            for name in feed.fields
        )
    )
    if invalid_file := files_df.filter(array_contains(appears_once, False)).first():
        invalid_fields = [
            name for name in feed.fields if invalid_file.header.count(name) != 1
        ]
        raise InvalidDeliveryError(
            f"The header of {invalid_file.file_name} must name {', '.join(invalid_fields)} exactly once"
        )

    positions = {
        f"_{name}": array_position("header", name).cast("int") for name in feed.fields
    }
    layouts_df = with_running_aggregates(
        files_df, ["file_name"], sums={"before_file": "size"}
    )
    layouts_df = stage_temp(
        layouts_df.withColumns({**positions, "width": size("header")}).drop("header")
    )
    line_no = expr("scan_no - first_scan_no + 1")
    raw_columns = {
        column: null_if_missing(try_element_at("fields", col(column)), feed.null_tokens)
        for column in positions
    }
    typed_columns = {name: col(f"_{name}") for name in feed.fields}
    typed_columns |= {
        name: try_cast_field(typed_columns[name], dtype)
        for name, dtype in feed.fields.items()
        if dtype != "string"
    }
    problem = first_matching_condition(
        {"shape": size("fields") > col("width"), "value": has_cast_error(feed)}
    )
    validated_df = (
        salted_join(
            records_df,
            layouts_df,
            ["file_name"],
            hot=find_hot_keys(files_df, "file_name", "size"),
        )
        .withColumns(
            {**raw_columns, "line_no": line_no, "row_seq": col("before_file") + line_no}
        )
        .withColumns({**typed_columns, "raw_line": array_join("fields", ",", "")})
        .withColumn("problem", problem)
    )
    return select_validated_columns(
        feed, validated_df, ["row_seq", "file_name", "line_no"]
    )


def _read_records_and_headers(
    spark: SparkSession, folder: str, stage_temp: StageFn
) -> tuple[DataFrame, DataFrame]:
    """Return each record's `fields` without trailing nulls, and each file's `header` and record count (`size`).

    Spark's CSV reader needs a fixed column count, so the count is doubled until it exceeds every header's width.
    """
    num_columns = _INITIAL_COLUMN_COUNT
    while True:
        column_names = [f"c{index}" for index in range(num_columns)]
        scan_df = (
            spark.read.schema(", ".join(f"{name} string" for name in column_names))
            .options(**_CSV_OPTIONS)
            .csv(folder)
        )
        field_count = coalesce(
            *(
                when(isnotnull(name), num_columns - offset)
                for offset, name in enumerate(column_names[::-1])
            ),
            lit(0),
        )
        fields = F.slice(array(*column_names), 1, field_count).alias("fields")
        records_df = stage_temp(
            scan_df.select(
                "_metadata.file_name",
                monotonically_increasing_id().alias("scan_no"),
                fields,
            )
        )
        header = transform(
            min_by("fields", "scan_no"),
            lambda name: regexp_replace(name, '^\ufeff|"', ""),
        )
        agg_exprs = (
            header.alias("header"),
            count("*").alias("size"),
            F.min("scan_no").alias("first_scan_no"),
        )
        files_df = stage_temp(records_df.groupBy("file_name").agg(*agg_exprs))
        if files_df.filter(size("header") == num_columns).isEmpty():
            return records_df, files_df
        num_columns *= 2
