"""Weighted MinHash fingerprints via consistent weighted sampling, using only DataFrame functions.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010. A text's terms are its
words, weighted by frequency. The probability that two texts match on a sample equals their generalised Jaccard
similarity: the sum of the minimum counts divided by the sum of the maximum counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    bit_or,
    btrim,
    coalesce,
    col,
    explode,
    expr,
    floor,
    format_string,
    length,
    lit,
    log,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.words import WHITE_SPACE

# Each sample is encoded as four hex digits, so four samples pack into a 64-bit long.
_HEX_DIGITS_PER_SAMPLE = 4
_SAMPLES_PER_LONG = 4
# The minimum hash value (`ticket`) is exponentially distributed with the text length as its rate. It exceeds this
# multiple of its mean once in 10**11 samples, so values certain to do so are pruned before computing any logarithm.
_PRUNING_THRESHOLD = 25


def compute_fingerprints(
    df: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Compute a hexadecimal `fingerprint` of the full `text` for each key.

    Word order and whitespace are ignored. Null, empty and blank texts all have the same fingerprint.
    Rows that share a key, including a null key, are merged using each word's maximum count, so duplicate
    rows do not affect the result. Other columns are ignored. Words are counted within each row, and only
    one value per key and sample is shuffled.
    """
    if samples < 1 or samples % _SAMPLES_PER_LONG:
        raise ValueError(f"samples must be a positive multiple of {_SAMPLES_PER_LONG}.")
    key_aliases = [f"key_{index}" for index in range(len(key_cols))]
    terms = _weighted_terms(
        df.select(*key_cols, "text").toDF(*key_aliases, "text"), key_aliases, seed
    )
    term_samples = terms.withColumn(
        "sample", explode(sequence(lit(0), lit(samples - 1)))
    )

    # With u1 to u4 uniform, r = -ln(u1 u2) and c = -ln(u3 u4) are Gamma(2, 1), and beta = -ln(u2) / r is uniform.
    # The hash value c / exp(r (t - beta + 1)), where t = floor(ln(weight) / r + beta), is then c u1 (u1 u2)^t.
    u1, u2, u3, u4 = _draw_uniforms(col("term"), col("sample"))
    weight = col("weight")
    lower_bound = (1 - u3 * u4) * u1 * when(weight == 1, 1.0).otherwise(u2 / weight)
    level = floor(log(u2 / weight) / log(u1 * u2))
    hash_value = (
        -log(u3 * u4) * u1 * when(weight * u1 < 1, 1.0).otherwise(F.pow(u1 * u2, level))
    )
    candidates = term_samples.filter(lower_bound * col("length") < _PRUNING_THRESHOLD)
    min_hashes = candidates.groupBy(*key_aliases, "sample").agg(
        F.min(hash_value).alias("ticket")
    )

    # The hash value is a function of the term and its level t, so it can represent that pair.
    bits = 4 * _HEX_DIGITS_PER_SAMPLE
    shifted_code = expr(
        f"shiftleft(xxhash64(ticket) & {2**bits - 1}, {bits} * (sample % {_SAMPLES_PER_LONG}))"
    )
    packed_longs = (
        bit_or(
            when(
                floor(col("sample") / _SAMPLES_PER_LONG) == index, shifted_code
            ).otherwise(0)
        )
        for index in range(samples // _SAMPLES_PER_LONG)
    )
    fingerprint = format_string("%016x" * (samples // _SAMPLES_PER_LONG), *packed_longs)
    return (
        min_hashes.groupBy(*key_aliases).agg(fingerprint).toDF(*key_cols, "fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    left_samples, right_samples = (
        regexp_extract_all(value, lit("." * _HEX_DIGITS_PER_SAMPLE), 0)
        for value in (left, right)
    )
    matches = array_remove(
        zip_with(left_samples, right_samples, lambda a, b: a == b), False
    )
    return array_size(matches) / (length(left) / _HEX_DIGITS_PER_SAMPLE)


def _weighted_terms(texts: DataFrame, key_cols: Sequence[str], seed: int) -> DataFrame:
    """Return each distinct word's hash (`term`) and count (`weight`), with the text's total word count (`length`)."""
    words = split(btrim(coalesce("text", lit("")), lit(WHITE_SPACE)), r"\s+")
    hashes = sort_array(transform(words, lambda word: xxhash64(lit(seed), word)))
    run_ends = "filter(sequence(1, size(hashes)), n -> n = size(hashes) OR hashes[n] != hashes[n - 1]) AS ends"
    runs = "inline(transform(ends, (n, i) -> struct(hashes[n - 1], n - if(i = 0, 0, ends[i - 1])))) AS (term, weight)"
    return (
        texts.select(*key_cols, hashes.alias("hashes"))
        .selectExpr(*key_cols, "hashes", run_ends, "size(hashes) AS length")
        .selectExpr(*key_cols, "length", runs)
    )


def _draw_uniforms(term: Column, sample: Column) -> list[Column]:
    """Draw four independent uniform values in (0, 1), determined only by the term and sample."""
    hashes = [xxhash64(term.bitwiseXOR(2 * sample + offset)) for offset in (0, 1)]
    halves = [
        half
        for bits in hashes
        for half in (shiftrightunsigned(bits, 32), bits.bitwiseAND(2**32 - 1))
    ]
    return [(half + 0.5) * 2.0**-32 for half in halves]
