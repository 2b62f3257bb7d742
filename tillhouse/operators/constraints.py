"""Primary key, not-null and foreign key constraints, which Parquet tables do not enforce themselves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from tillhouse.functions.conditions import all_matching_conditions
from tillhouse.functions.money import total
from tillhouse.operators.joins import append_rows, flag_matches
from tillhouse.schemas import DIMENSIONS, FACT_SALES, StarSchema, Table


class ConstraintError(ValueError):
    """Raised when rows violate a constraint, before any data is written."""


def violations(
    df: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    foreign_keys: Mapping[str, DataFrame],
    per: str,
) -> DataFrame:
    """Count the rows that violate each constraint, grouped by column `per`.

    `foreign_keys` maps columns such as `time_id` to the dimension they reference. The `reasons` column
    names the non-zero violation counts. Rows are aggregated by key before being joined to the dimensions.
    """
    key_counts = df.groupBy(*dict.fromkeys([per, *key_columns, *foreign_keys])).agg(
        F.count("*").alias("copies"),
        count_if(_any_null(value_columns)).alias("incomplete"),
    )
    rows_per_key = col("copies")
    has_null_key = _any_null(key_columns)
    violation_counts = {
        "null_key_rows": when(has_null_key, rows_per_key),
        "null_measure_rows": col("incomplete"),
        "duplicate_key_rows": when(~has_null_key, rows_per_key - 1),
    }
    for column, dimension in foreign_keys.items():
        key_counts = flag_matches(key_counts, dimension, [column], f"known_{column}")
        is_unmatched = isnotnull(column) & ~col(f"known_{column}")
        violation_counts[f"unknown_{column.removesuffix('_id')}_rows"] = when(
            is_unmatched, rows_per_key
        )
    summary = key_counts.groupBy(per).agg(
        total(rows_per_key).alias("row_count"),
        *(total(count).alias(name) for name, count in violation_counts.items()),
    )
    reasons = all_matching_conditions(
        {name: col(name) > 0 for name in violation_counts}
    )
    return summary.withColumns({"accepted": reasons == "", "reasons": reasons})


def validate_batches(
    batches: DataFrame, dim_time: DataFrame, dim_region: DataFrame
) -> DataFrame:
    """Count constraint violations independently for each batch of sales facts."""
    foreign_keys = {"time_id": dim_time, "region_id": dim_region}
    return violations(
        batches, FACT_SALES.key, FACT_SALES.values, foreign_keys, per="batch_id"
    )


def enforce_constraints(star: StarSchema, tables: Sequence[Table]) -> None:
    """Validate the given tables of `star` in a single pass and raise ConstraintError on any violation."""
    entries = []
    for table in tables:
        df = star.by_table()[table]
        if table in DIMENSIONS:
            entries += [
                _project_key_entries(table, df, table.key, ()),
                _project_key_entries(table, df, table.values, ()),
            ]
        else:
            entries.append(_project_key_entries(table, df, table.key, table.key))
    foreign_keys = {"time_id": star.dim_time, "region_id": star.dim_region}
    results = violations(
        append_rows(*entries), ["key"], ["is_filled"], foreign_keys, per="subject"
    )
    if errors := sorted(
        f"{row.subject}: {row.reasons}" for row in results.collect() if not row.accepted
    ):
        raise ConstraintError("; ".join(errors))


def _project_key_entries(
    table: Table,
    df: DataFrame,
    key_columns: Sequence[str],
    foreign_key_columns: Sequence[str],
) -> DataFrame:
    """Project a table onto the common validation schema, to be checked against one unique key."""
    return df.select(
        lit(f"{table.name}({', '.join(key_columns)})").alias("subject"),
        when(~_any_null(key_columns), to_json(struct(*key_columns))).alias("key"),
        when(
            ~_any_null([name for name in table.columns if name not in key_columns]),
            True,
        ).alias("is_filled"),
        *(
            (
                col(name) if name in foreign_key_columns else lit(None).cast("bigint")
            ).alias(name)
            for name in FACT_SALES.key
        ),
    )


def _any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))
