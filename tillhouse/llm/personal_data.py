"""Personal data (PII) detection by pattern bootstrapping, using only DataFrame functions.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. Their surrounding
words form context patterns, such as "call me at _". If most instances of a pattern are known PII, its other
instances are accepted too and used to score further patterns. See Agichtein and Gravano, "Snowball", 2000.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.context_patterns import (
    extract_pattern_instances,
    filter_selective_patterns,
)
from tillhouse.llm.identifiers import CANDIDATE, extract_mentions, row_key
from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.operators.joins import find_hot_keys, salted_join

_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,confidence:double>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for pattern bootstrapping.

    A pattern's confidence is the total confidence of its distinct instances divided by their count plus the
    smoothing term `doubt`. Each of at most `passes` iterations accepts the instances of patterns that reach
    `min_confidence`. An instance inherits its pattern's confidence, so confidence decays with each inference step.

    A pattern must also match a candidate in at least `min_share` of its distinct phrases across the corpus.
    Otherwise "the _" would accept any number in a corpus where most long numbers happen to be PII.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    passes: int = 3
    min_share: float = 0.05


def with_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a `spans` column with the PII found anywhere in `text`, replacing any existing column of that name.

    Spans are ordered by `start`, and have an exclusive `end` in code points, a `kind` and a `confidence`.
    Well-formed identifiers have their own kind and confidence 1; learned ones have kind "identifier" and never
    overlap another span. `seeds` may supply additional known identifiers in a `value` column.

    Null or empty text has no spans. All rows and other columns are preserved. Duplicate rows and rows with
    a null `doc_id` are annotated like any other, and duplicate texts do not increase pattern confidence.
    """
    # Values and patterns are hashed from here on, because hot keys appear in query plans and therefore in logs.
    mentions = materialize_to_parquet(
        extract_mentions(docs).withColumn("value", xxhash64("value"))
    )
    candidates = mentions.filter(col("kind") == CANDIDATE)
    value_stats = materialize_to_parquet(
        candidates.groupBy("value").agg(
            count("*").alias("uses"), bool_or("is_base").alias("is_seed")
        )
    )
    hot_values = find_hot_keys(value_stats, "value", "uses")
    seed_values = value_stats.filter("is_seed").select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select(xxhash64("value"))).distinct()
    seed_values = seed_values.withColumn("confidence", lit(1.0))
    known_values = _bootstrap_identifiers(
        docs, extract_pattern_instances(candidates), seed_values, bootstrap, hot_values
    )

    base_spans = mentions.filter(col("kind") != CANDIDATE).withColumn(
        "confidence", lit(1.0)
    )
    learned_spans = salted_join(
        candidates.filter("NOT is_base"), known_values, ["value"], hot=hot_values
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "end", "kind", "confidence"))
    ).alias("spans")
    spans = materialize_to_parquet(
        base_spans.unionByName(learned_spans).groupBy("row_key").agg(sorted_spans)
    )

    # The join key's name cannot collide with another column. Joining on it lets Spark prune `text` if callers drop it.
    join_key = "_" + max(docs.columns, key=len)
    keyed = docs.drop("spans").withColumn(join_key, row_key())
    joined = keyed.join(
        spans.withColumnRenamed("row_key", join_key).hint("merge"), join_key, "left"
    ).drop(join_key)
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each PII span in `text` with its kind, such as "[EMAIL]". All rows and other columns are preserved."""
    nested = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    annotated = with_personal_data(nested, seeds, bootstrap)
    redacted = when(
        size("spans") > 0, _redact_spans(col("text"), col("spans"))
    ).otherwise(col("text"))
    return annotated.select(
        *(
            (redacted if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def _bootstrap_identifiers(
    docs: DataFrame,
    edges: DataFrame,
    known_values: DataFrame,
    bootstrap: BootstrapConfig,
    hot_values: list,
) -> DataFrame:
    """Return `known_values` plus the values bootstrapped from them, each with its `confidence`."""
    edges = materialize_to_parquet(edges)
    pattern_counts = edges.groupBy("pattern").agg(count("*").alias("instances"))
    # Prune early: most patterns have too few instances to reach `min_confidence` even if all were seeds.
    pattern_counts = materialize_to_parquet(
        pattern_counts.filter(
            col("instances") / (col("instances") + bootstrap.doubt)
            >= bootstrap.min_confidence
        )
    )
    hot_patterns = find_hot_keys(pattern_counts, "pattern", "instances")
    edges = materialize_to_parquet(
        salted_join(edges, pattern_counts, ["pattern"], hot=hot_patterns)
    )

    # Sum as decimals so the result does not depend on row order.
    confidence_sum = F.sum(col("confidence").cast("decimal(7,6)")).cast("double")
    confidence = (confidence_sum / (col("instances") + bootstrap.doubt)).alias(
        "confidence"
    )
    seen_patterns = pattern_counts.select("pattern").limit(0)
    for _ in range(bootstrap.passes):
        matches_by_pattern = salted_join(
            edges, known_values, ["value"], hot=hot_values
        ).groupBy("pattern", "instances")
        scored = matches_by_pattern.agg(confidence, count("*").alias("known")).join(
            seen_patterns, "pattern", "left_anti"
        )
        candidate_patterns = materialize_to_parquet(
            scored.filter("known < instances").filter(
                col("confidence") >= bootstrap.min_confidence
            )
        )
        if candidate_patterns.isEmpty():
            break
        seen_patterns = seen_patterns.union(candidate_patterns.select("pattern"))
        accepted_patterns = filter_selective_patterns(
            candidate_patterns, docs, bootstrap.min_share
        ).select("pattern", "confidence")
        accepted_instances = salted_join(
            edges, accepted_patterns, ["pattern"], hot=hot_patterns
        )
        value_scores = accepted_instances.groupBy("value").agg(
            F.max("confidence").alias("confidence")
        )
        new_values = materialize_to_parquet(
            value_scores.join(known_values, "value", "left_anti")
        )
        if new_values.isEmpty():
            break
        known_values = known_values.unionByName(new_values)
    return known_values


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Spans of different kinds may overlap, so starts and ends are sorted separately."""

    def rebuild_text(parts: Column) -> Column:
        def redact_span(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(parts["ends"], index - 1), lit(0))
            preceding_text = array_join(
                F.slice(parts["letters"], prev_end + 1, span["start"] - prev_end), ""
            )
            return when(
                span["start"] >= prev_end,
                concat(preceding_text, lit("["), upper(span["kind"]), lit("]")),
            )

        trailing_text = substr(text, element_at(parts["ends"], -1) + 1)
        return concat(array_join(transform(spans, redact_span), ""), trailing_text)

    # Wrapping the struct in a one-element array makes Spark split the text once, not once per span.
    parts = struct(
        split(text, "").alias("letters"), sort_array(spans["end"]).alias("ends")
    )
    return transform(array(parts), rebuild_text)[0]
