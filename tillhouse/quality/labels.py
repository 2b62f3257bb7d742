"""Optional standardization of category labels, which the cleaning stage leaves unchanged."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    translate,
    trim,
    try_element_at,
    when,
)

from tillhouse import rules

KNOWN_LABELS = {
    "region": (*rules.REGIONS, rules.UNKNOWN),
    "payment_method": (*rules.PAYMENT_METHODS, rules.UNKNOWN),
    "order_status": rules.ORDER_STATUSES,
    "currency": (rules.CURRENCY,),
}

_TO_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _matching_label(column: str, labels: Sequence[str]) -> Column:
    """Return the label matching the value, ignoring surrounding spaces and ASCII case, or null if none matches."""
    # Avoid lower(), which also maps Unicode look-alikes such as the Kelvin sign to ASCII letters.
    normalized = translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
    label_lookup = map_from_arrays(
        lit([label.translate(_TO_ASCII_LOWER) for label in labels]), lit(list(labels))
    )
    return when(col(column).isin(*labels), col(column)).otherwise(
        try_element_at(label_lookup, normalized)
    )


def standardize_labels(
    orders: DataFrame, known_labels: Mapping[str, Sequence[str]] = KNOWN_LABELS
) -> DataFrame:
    """Normalize the case and spacing of known labels. Other values, including misspellings, are unchanged.

    Adds two counts per order: `repaired` for changed columns and `unrecognized` for columns with an unknown label.
    """
    matched = orders.withColumns(
        {
            f"_{name}": _matching_label(name, labels)
            for name, labels in known_labels.items()
        }
    )
    column_pairs = {name: (col(name), col(f"_{name}")) for name in known_labels}
    repaired = sum(
        when(label != value, 1).otherwise(0) for value, label in column_pairs.values()
    )
    unrecognized = sum(
        (value.isNotNull() & label.isNull()).cast("int")
        for value, label in column_pairs.values()
    )
    standardized = {
        name: coalesce(label, value) for name, (value, label) in column_pairs.items()
    }
    return matched.withColumns(
        {**standardized, "repaired": repaired, "unrecognized": unrecognized}
    ).drop(*(f"_{name}" for name in known_labels))
