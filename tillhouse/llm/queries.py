"""Corpus jobs with their production settings. Each takes a Spark session and a data directory.

The directory holds `documents` (doc_id, text, source, ...), `labels` (doc_id, toxic), `pages` (page_id, url, html)
and `embeddings` (vec_id, embedding), each as `<name>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillhouse.llm.block_search import quantize_embeddings, top_inner_products
from tillhouse.llm.compression_classifier import CompressionClassifier
from tillhouse.llm.identifiers import BASE_KINDS, KINDS
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.page_diff import extract_main_text
from tillhouse.llm.personal_data import with_personal_data
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.shingles import ShingleSimilarity
from tillhouse.llm.toxicity import train_toxicity, with_toxicity
from tillhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sql_definition(name: str) -> str:
    """Read the DuckDB SQL that defines a query's result from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, first by the URL rules and then by its host's links."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page as a single line."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"), separator=" ")
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_shared_lines",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in packed sequences of 1,024 tokens."""
    return sequence_layout(read_table(spark, data_dir, "documents")).drop("ids")


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed segments with their token `ids` and checksum. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    segments = pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = with_toxicity(docs, toxicity_classifier(spark, data_dir, docs))
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def toxicity_classifier(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> CompressionClassifier:
    """Train the toxicity classifier on 80% of the labels, holding out the rest for evaluation."""
    return train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), ShingleSimilarity(words=4)
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and a digest of the remaining words."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours by inner product for every hundredth embedding."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts of well-formed identifiers, a digest of their offsets, and all spans."""
    spans_by_kind = {
        kind: expr(f"filter(spans, span -> span.kind = '{kind}')") for kind in KINDS
    }

    def format_spans(kinds: tuple[str, ...]) -> Column:
        spans = concat(*(spans_by_kind[kind] for kind in kinds))
        return array_join(
            transform(
                spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
            ),
            ",",
        )

    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(spans_by_kind[kind]).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(BASE_KINDS), 256).alias("base_sha256"),
        format_spans(KINDS).alias("spans"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
