"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near-duplicates, redact PII, resample sources to their target weights,
and pack the result into sequences. Each stage's output is materialized to Parquet before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.personal_data import redact_personal_data
from tillhouse.llm.queries import read_table, sequence_layout, toxicity_classifier
from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.llm.toxicity import drop_toxic


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in `sf_dir`. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_classifier(spark, sf_dir, docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars`. No rows are dropped, and `n_chars` is unchanged where the text is null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source by the square root of its size. Upsampled rows keep their ID."""
    nested_df = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("others")
    )
    columns = (
        col("text") if name == "text" else col("others")[name].alias(name)
        for name in docs.columns
    )
    return mix_sources(nested_df).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences. Null or empty text yields one EOS token."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Extra columns pass through, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
