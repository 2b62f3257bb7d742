"""These tests use nonsense words as placeholders for insults."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.queries import read_table, toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, train_toxicity, with_toxicity

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["grumblesnatch", "fizzwick", "clodwhacker"]


def text(rng: random.Random, num_words: int, num_insults: int = 0) -> str:
    words = random_words(rng, num_words) + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(6)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    docs = documents(
        spark,
        [
            (None, "no id"),
            (400, None),
            *((doc_id, text(rng, 100, 3 * toxic)) for doc_id, toxic in labels),
        ],
    )
    edge_case_labels = [(None, 1), (0, 0), (1, None), (1, 0), (400, 0), (999, 1)]
    training_dfs = (
        with_conflicting_columns(df, "draw chars score")
        for df in (docs, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels))
    )
    return train_toxicity(*training_dfs, sample_rows=200, sample_chars=100_000)


def test_classifies_held_out_documents_accurately(spark, large):
    is_toxic_by_id = {
        label["doc_id"]: label["toxic"] == 1
        for label in read_parquet_rows(large, "labels")
    }
    rows = [
        row
        for row in toxicity_scores(spark, large).collect()
        if row.held_out and row.doc_id in is_toxic_by_id
    ]
    y_true = np.array([is_toxic_by_id[row.doc_id] for row in rows])
    scores = np.array([row.score for row in rows])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (scores[y_true] >= 0.5).mean() >= 0.9
    assert (scores[~y_true] >= 0.5).mean() <= 0.005


def test_held_out_labels_do_not_affect_any_score(spark, small, tmp_path):
    scores_df = toxicity_scores(spark, small)
    labels_df = read_table(spark, small, "labels").join(scores_df, "doc_id")
    labels_df.withColumn("toxic", expr("if(held_out, 1 - toxic, toxic)")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, small, "documents").drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)


def test_scores_full_text_and_edge_case_rows(spark, classifier):
    rng = random.Random(7)
    long_text = text(rng, 50_000)
    toxic_text = text(rng, 100, 4)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {toxic_text}"),
        (5, toxic_text.upper().replace(" ", "!!")),
        (None, "ba"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (6, toxic_text), (6, toxic_text)]), "score row"
    )
    scored_df = with_toxicity(docs, classifier)
    assert scored_df.columns == ["doc_id", "text", "row", "score"]
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [4, 5, 6, 6]
    assert scores[0][1] == scores[1][1] == min(score for _, score in scores)
    assert collect_sorted_rows(drop_toxic(docs, classifier)) == collect_sorted_rows(
        docs.filter("nvl(doc_id, 0) < 4")
    )
    assert drop_toxic(documents(spark, []), classifier).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_classifier_without_training_data_drops_nothing(spark, rows):
    untrained_classifier = train_toxicity(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)])
    )
    assert (
        drop_toxic(documents(spark, [(3, "fizzwick")]), untrained_classifier).count()
        == 1
    )
