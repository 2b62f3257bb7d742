"""Train the compression classifier on a bounded sample and score documents for toxicity."""

from __future__ import annotations

import pickle
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.compression_classifier import CompressionClassifier, fit_classifier
from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    map_partitions,
    iter_tuples,
)
from tillhouse.operators.joins import append_rows

# Each distinct word is compressed once per chunk, so larger chunks are faster but use more memory.
_CHUNK_BYTES = 16 * 2**20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_chars: int = 8_000_000,
) -> CompressionClassifier:
    """Fit a classifier on the documents whose `labels` (doc_id, toxic) are 0 or 1.

    Uses a deterministic sample of at most `sample_rows` untruncated texts and `sample_chars` characters
    per class. Null labels and ids are ignored, and a document with conflicting labels is treated as toxic.
    If there are no labelled rows, the model classifies every text as non-toxic.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic") == 1).alias("toxic"))
    )
    valid_labels = materialize_to_parquet(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
            "draw", xxhash64("doc_id")
        )
    )
    sampled_labels = append_rows(
        *(
            valid_labels.filter(col("toxic") == label)
            .orderBy("draw")
            .limit(sample_rows)
            for label in (True, False)
        )
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = materialize_to_parquet(
        texts.filter(length("text") <= sample_chars).distinct()
    )

    char_counts = texts.groupBy("toxic", "draw").agg(
        F.sum(length("text")).alias("chars")
    )
    cumulative_chars = F.sum("chars").over(Window.partitionBy("toxic").orderBy("draw"))
    within_budget = (
        char_counts.withColumn("so_far", cumulative_chars)
        .filter(col("so_far") <= sample_chars)
        .select("draw")
    )
    sample = (
        texts.join(broadcast(within_budget), "draw")
        .select("draw", "text", "toxic")
        .repartition(1)
    )

    # Fit on an executor so that only the two small dictionaries and their weights are collected to the driver.
    fit = partial(
        _fit_sample, labelled=dict(valid_labels.groupBy("toxic").count().collect())
    )
    ((pickled_model,),) = map_partitions(sample, fit, "model binary").collect() or fit(
        []
    )
    return pickle.loads(pickled_model)


def _fit_sample(batches: Batches, labelled: dict[bool, int]) -> list[tuple[bytes]]:
    rows = sorted(iter_tuples(batches))
    texts = pa.array([text for _, text, _ in rows], pa.string())
    is_toxic = np.array([label for *_, label in rows], bool)
    sampling_rates = {
        label: ((is_toxic == label).sum() + 1) / (labelled.get(label, 0) + 1)
        for label in (True, False)
    }
    return [
        (
            pickle.dumps(
                fit_classifier(
                    texts, is_toxic, sampling_rates[True] / sampling_rates[False]
                )
            ),
        )
    ]


def with_toxicity(
    docs: DataFrame, classifier: CompressionClassifier, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability that each row's full `text` is toxic.

    The score depends only on the text, so duplicate rows get the same score. Null or empty text gets the
    minimum score, the same as any text without a hit. Does not shuffle.
    """
    return _score_documents(docs.drop(output_col), classifier).select(
        "row.*", col("score").alias(output_col)
    )


def drop_toxic(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return (
        _score_documents(docs, classifier)
        .filter(col("score") < threshold)
        .select("row.*")
    )


def _score_documents(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    def score_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "row": chunk.to_struct_array(),
                    "score": classifier.scores(chunk["text"]),
                }
            )

    return map_batches(
        docs, score_batches, StructType().add("row", docs.schema).add("score", "double")
    )
