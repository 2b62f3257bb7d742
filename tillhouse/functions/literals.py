"""Small lookup tables embedded as literals in column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit, map_from_arrays, try_element_at


def lookup_by_key(key: Column, mapping: Mapping[int, float]) -> Column:
    """Return the value for an integer key, or null if the key is missing."""
    map_literal = map_from_arrays(
        _array_literal(mapping.keys(), "bigint"),
        _array_literal(mapping.values(), "double"),
    )
    return try_element_at(map_literal, key)


def lookup_by_index(index: Column, values: Iterable[int]) -> Column:
    """Return the value at a zero-based index, or null if the index is out of bounds."""
    return get(_array_literal(values, "bigint"), index)


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    # Spark constant-folds the JSON into one literal, and reuses its generated code when only the values change.
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
