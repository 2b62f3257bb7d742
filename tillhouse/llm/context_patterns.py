"""Extract lexical patterns such as "me at _" around identifier-like tokens, and count their corpus frequency.

Words and patterns are represented as hashes. Letter case and numeric values are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    bit_or,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.literals import lookup_by_index
from tillhouse.llm.identifiers import (
    is_candidate_token,
    may_have_mentions,
    split_at_tokens,
)
from tillhouse.llm.storing import materialize_to_parquet

# Maximum number of 64-bit cells in the Bloom filter, regardless of the number of patterns.
_CELLS = 2**20
_CELLS_PER_PATTERN = 16
_COUNT_ERROR = 0.1
_EARLY_SHARES = (0.01, 0.1)


def extract_pattern_instances(candidates: DataFrame) -> DataFrame:
    """Return distinct (`pattern`, `value`) pairs, built from the text `before` and `after` each value."""
    words = candidates.select(
        "value",
        reverse(_words("before")).alias("before"),
        _words("after").alias("after"),
    )
    patterns = _build_patterns(
        get("before", 1), get("before", 0), get("after", 0), get("after", 1)
    )
    return (
        words.select(explode(patterns).alias("pattern"), "value")
        .filter("pattern IS NOT NULL")
        .distinct()
    )


def filter_selective_patterns(
    patterns: DataFrame, docs: DataFrame, min_hit_rate: float
) -> DataFrame:
    """Keep patterns that surround a candidate in at least `min_hit_rate` of their distinct phrases in the corpus.

    Hits (phrases around candidates) are counted first, over the full corpus. Usage counts only grow with more
    text, so a pattern with too many uses in a sample also has too many in the corpus. Pruning on samples first
    does not change the result, and avoids counting every occurrence of patterns like "the _" in the full pass.
    """
    candidate_phrases = _extract_phrases(
        docs.filter(may_have_mentions(col("text"))), _patterns_if_candidate
    ).distinct()
    hits = candidate_phrases.groupBy("pattern").agg(count("*").alias("hits"))
    patterns = materialize_to_parquet(
        patterns.join(hits, "pattern", "left").fillna(0, ["hits"])
    )
    for subset in (
        *(docs.sample(fraction, seed=0) for fraction in _EARLY_SHARES),
        docs,
    ):
        patterns = materialize_to_parquet(
            with_usage_counts(patterns, subset)
            .filter(col("hits") >= min_hit_rate * col("uses"))
            .drop("uses")
        )
    return patterns.drop("hits")


def with_usage_counts(patterns: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `uses`, the approximate number of distinct five-word phrases in which each `pattern` surrounds any word.

    A bounded-size Bloom filter drops nearly all other patterns before a text is exploded, and each task emits one
    sketch per pattern. Words are therefore never exploded or shuffled, and frequent patterns cause no skew.
    """
    if patterns.isEmpty():
        return patterns.withColumn("uses", lit(0).cast("bigint"))
    might_contain = _build_bloom_filter(patterns)
    phrases = _extract_phrases(docs, lambda around, _: F.filter(around, might_contain))
    usage_count = approx_count_distinct("phrase", _COUNT_ERROR).alias("uses")
    return patterns.join(
        phrases.groupBy("pattern").agg(usage_count), "pattern", "left"
    ).fillna(0, ["uses"])


def _build_bloom_filter(patterns: DataFrame) -> Callable[[Column], Column]:
    """Build a membership predicate for `pattern`, with about 0.1% false positives until the bitmap's size cap."""
    num_cells = min(_CELLS, _CELLS_PER_PATTERN * patterns.count())

    def cell_index(pattern: Column) -> Column:
        return pmod(shiftright(pattern, 6), num_cells).cast("int")

    bit_mask = expr("shiftleft(1L, int(pattern & 63))")
    bits_by_cell = dict(
        patterns.groupBy(cell_index(col("pattern"))).agg(bit_or(bit_mask)).collect()
    )
    bitmap = [bits_by_cell.get(index, 0) for index in range(num_cells)]
    return (
        lambda pattern: bit_get(
            lookup_by_index(cell_index(pattern), bitmap),
            pattern.bitwiseAND(63).cast("int"),
        )
        == 1
    )


def _patterns_if_candidate(around: Column, candidate: Column) -> Column:
    return when(candidate.isNotNull(), around).otherwise(array())


def _extract_phrases(
    docs: DataFrame, select_patterns: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return one row per selected `pattern` around each slot, with its five-word `phrase`.

    `select_patterns` takes a slot's patterns and its candidate (or null), and returns the patterns to emit.
    Different candidates in a slot produce different phrases, even if only their digits differ.
    """

    def build_slot_phrases(candidate: Column, position: Column) -> Column:
        words = [get("word", position + offset) for offset in range(-2, 3)]
        phrase = xxhash64(*words, candidate).alias("phrase")
        patterns = select_patterns(_build_patterns(*words[:2], *words[3:]), candidate)
        return transform(
            patterns, lambda pattern: struct(pattern.alias("pattern"), phrase)
        )

    slots = docs.select(_split_into_slots(col("text")).alias("slots")).select(
        "slots.word", "slots.candidate"
    )
    return slots.select(inline(flatten(transform("candidate", build_slot_phrases))))


def _split_into_slots(text: Column) -> Column:
    """Tokenize as in mention extraction: a candidate is one slot, regardless of inner spaces or adjacent punctuation."""

    def make_slot(word: Column, candidate: Column) -> Column:
        return struct(word.alias("word"), candidate.cast("bigint").alias("candidate"))

    def build_segment_slots(gap: Column, token: Column) -> Column:
        gap_slots = transform(_words(gap), lambda word: make_slot(word, lit(None)))
        token_slot = make_slot(
            xxhash64(_normalize_text(token)),
            when(is_candidate_token(token), xxhash64(token)),
        )
        return when(token.isNull(), gap_slots).otherwise(
            concat(gap_slots, array(token_slot))
        )

    return flatten(zip_with(*split_at_tokens(text), build_segment_slots))


def _normalize_text(text: Column | str) -> Column:
    return regexp_replace(lower(text), "[0-9]+", "0")


def _words(text: Column | str) -> Column:
    return transform(
        regexp_extract_all(_normalize_text(text), lit(r"\S+"), 0),
        lambda word: xxhash64(word),
    )


def _build_patterns(
    left2: Column, left1: Column, right1: Column, right2: Column
) -> Column:
    """Build patterns from the two words on each side of a slot. A pattern with a missing word is null."""
    templates = (left1,), (left2, left1), (left1, right1), (right1, right2)
    return array(
        *(
            when(
                words[0].isNotNull() & words[-1].isNotNull(),
                xxhash64(lit(template_id), *words),
            )
            for template_id, words in enumerate(templates)
        )
    )
