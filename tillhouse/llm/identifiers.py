"""Detect well-formed personal identifiers (PII) and other identifier-like tokens, with their text offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    desc,
    forall,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

CANDIDATE = "identifier"

# The possessive quantifiers and lookbehinds do not change the matches. They keep matching time linear and
# stack depth constant on very long runs of letters or digits.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # A token with a digit or an at sign, and any groups of digits that follow it.
    CANDIDATE: r"(?<![\w.@/+-])(?=[A-Za-z_./+-]*+[0-9@])[\w.@/+-]*\w(?:\)? ?\(?[0-9](?:[\w.@/+-]*\w)?)*+",
}
KINDS = tuple(_PATTERNS)
BASE_KINDS = KINDS[:-1]

_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 48


def row_key() -> Column:
    """Build a non-null row key from `doc_id` and a hash of `text`."""
    return concat_ws(
        ":", col("doc_id").cast("string"), xxhash64("text").cast("string")
    ).alias("row_key")


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract the leftmost, non-overlapping matches of each `kind` that pass validation, once per `row_key`.

    Each mention has its `value`, its `start` and exclusive `end` offsets in code points, and the context `before`
    and `after` it. `is_base` indicates whether it is, or overlaps, a mention of one of the BASE_KINDS.
    """
    text = col("text")
    matches_by_kind = (
        when(
            text.rlike(pattern),
            struct(
                lit(kind).alias("kind"),
                regexp_extract_all(text, lit(pattern), 0).alias("values"),
                split(text, pattern).alias("gaps"),
            ),
        )
        for kind, pattern in _PATTERNS.items()
    )
    explode_matches_expr = f"""inline(transform(values, (value, i) -> struct(
        i, value, length(gaps[i]) + length(value), right(gaps[i], {_CONTEXT_CHARS}), left(gaps[i + 1], {_CONTEXT_CHARS})
    ))) AS (number, value, advance, before, after)"""
    matches = (
        docs.filter(may_have_mentions(text))
        .select(row_key(), array_compact(array(*matches_by_kind)).alias("found"))
        .select("row_key", inline_outer("found"))
        .selectExpr("row_key", "kind", explode_matches_expr)
        .distinct()
        .repartition("row_key")
    )
    end_offset = (
        F.sum("advance")
        .over(Window.partitionBy("row_key", "kind").orderBy("number"))
        .cast("int")
    )
    spans = matches.withColumn("end", end_offset).withColumn(
        "start", col("end") - length("value")
    )
    valid_spans = spans.filter(_passes_check(col("value")))
    return valid_spans.withColumn("is_base", _overlaps_base_mention()).drop(
        "number", "advance"
    )


def may_have_mentions(text: Column) -> Column:
    return text.rlike("[0-9@]")


def split_at_tokens(text: Column) -> tuple[Column, Column]:
    """Split on tokens with a digit or an at sign, returning (gaps, tokens). Not every token is a candidate."""
    pattern = _PATTERNS[CANDIDATE]
    may_match = may_have_mentions(text)
    gaps = when(may_match, split(text, pattern)).otherwise(array(text))
    return gaps, when(may_match, regexp_extract_all(text, lit(pattern), 0)).otherwise(
        array()
    )


def is_candidate_token(token: Column) -> Column:
    digits = regexp_replace(token, "[^0-9]+", "")
    return (length(token) >= _MIN_CANDIDATE_CHARS) & (
        (length(digits) >= 4) | token.contains("@")
    )


def _passes_check(value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]+", "")
    is_ip = forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)
    is_card = when(length(digits).between(16, 19), _passes_luhn(digits))
    checks = {
        "ip": is_ip,
        "card": is_card,
        "phone": length(digits).between(8, 15),
        CANDIDATE: is_candidate_token(value),
    }
    return coalesce(
        *(when(col("kind") == kind, checks.get(kind, True)) for kind in KINDS)
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, position: Column) -> Column:
        """Double every second digit from the right and sum the digits of the result."""
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), to_luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _overlaps_base_mention() -> Column:
    is_base = col("kind") != CANDIDATE
    doc_window = Window.partitionBy("row_key")
    max_preceding_end = F.max(when(is_base, col("end"))).over(
        doc_window.orderBy("start")
    )
    min_following_start = F.min(when(is_base, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    return coalesce(
        (max_preceding_end > col("start")) | (min_following_start < col("end")),
        lit(False),
    )
