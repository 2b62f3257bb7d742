"""Helpers for named boolean conditions. Null is treated as false."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, count_if, lit, when


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition evaluates to false or null."""
    return ~coalesce(condition, lit(False))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def all_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def count_by_condition(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one aggregate expression per condition, counting the rows that match it."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]
