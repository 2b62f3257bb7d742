from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.fingerprints import compute_fingerprints, fingerprint_similarity

NUM_PAIRS = 150


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [
        ([1, 1], [3, 0]),
        ([100, 7], [30, 21]),
        ([1] * 300, [2] * 300),
        ([200, 40, 9] + [1] * 200 + [0] * 50, [120, 60, 9] + [1] * 250),
        ([5, 0], [0, 5]),
    ],
    ids=range(5),
)
def test_fingerprint_similarity_estimates_weighted_jaccard(spark, ours, theirs):
    def make_text(pair_id: int, term_counts: list[int]) -> str:
        return " ".join(
            Counter(
                {f"{pair_id}-{term}": count for term, count in enumerate(term_counts)}
            ).elements()
        )

    left_df, right_df = (
        compute_fingerprints(
            documents(
                spark,
                [
                    (pair_id, make_text(pair_id, term_counts))
                    for pair_id in range(NUM_PAIRS)
                ],
            )
        ).toDF("doc_id", name)
        for name, term_counts in (("one", ours), ("other", theirs))
    )
    similarity = fingerprint_similarity(col("one"), col("other"))
    mean, variance = (
        left_df.join(right_df, "doc_id")
        .select(avg(similarity), F.variance(similarity))
        .first()
    )
    jaccard = sum(map(min, ours, theirs)) / sum(map(max, ours, theirs))
    assert mean == pytest.approx(jaccard, abs=0.02)
    assert variance == pytest.approx(
        jaccard * (1 - jaccard) / 64, rel=0.45, abs=1e-5
    ), "independent samples"


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(12), 100_000))
    texts = [
        None,
        "",
        " \n",
        "a b a",
        " b\ta  a\n",
        "a b",
        long_text,
        long_text + " tail" * 100_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (3, "a b a"), (None, "a b")]),
        "key_0 term sample weight",
    )
    result_df = compute_fingerprints(docs)
    rows = result_df.collect()
    fingerprints = dict(rows)
    assert len(rows) == 9 and {len(value) for value in fingerprints.values()} == {256}
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
        != fingerprints[5]
        == fingerprints[None]
    )
    assert fingerprints[6] != fingerprints[7]
    assert "Python" not in get_executed_plan(result_df)
    assert compute_fingerprints(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        compute_fingerprints(docs, samples=6)
