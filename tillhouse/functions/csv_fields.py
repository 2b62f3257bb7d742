"""Strict parsing of the fields in a CSV line.

Spark's CSV reader tolerates unescaped quotes, supports only one null token and parses numbers and dates leniently.
Deliveries must be validated rather than silently repaired, so lines are split and cast with these expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

# Strings that represent a missing value.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD = r'[^,"]*+'
_WELL_QUOTED_LINE = rf'\A(?:(?:"{_QUOTED_FIELD}"|{_UNQUOTED_FIELD}),)++\z'
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_FIELD}|{_UNQUOTED_FIELD})"?,'

# Accepted format for each data type.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": r"-?[0-9]++(?:\.0++)?",
    "decimal": r"-?[0-9]++(?:\.[0-9]++)?",
    "date": _DATE,
    "timestamp_ntz": _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(_FIELD_CONTENT), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(_WELL_QUOTED_LINE), fields
    )


def null_if_missing(field: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace the field with null if it matches a null token. Whitespace is not trimmed."""
    return when(~array_contains(lit(list(null_tokens)), field), field)


def try_cast_field(field: Column, data_type: str) -> Column:
    """Cast the field to `data_type`. Return null if the value is malformed, invalid or out of range."""
    if data_type == "string":
        return replace(field, lit('""'), lit('"'))
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    text = substring_index(field, ".", 1) if data_type == "int" else field
    return when(field.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
