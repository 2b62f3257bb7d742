from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tillhouse.llm.mixing import mix_sources, poisson_quantile

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 9000 + ["books"] * 900 + [None] * 100 + ["tiny"] * 5
    rows = [
        (doc_id, "x" * (39 if source == "books" else 9), source)
        for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def shares(rows: list) -> dict:
    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(row.text) + 1
    return {source: size / sizes.total() for source, size in sizes.items()}


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(u: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > u) if mean else 0
        )

    cases = [
        (u, mean)
        for u in (1e-9, 0.2, 0.5, 0.93, 1 - 1e-7)
        for mean in (0.0, 0.01, 1.0, 7.5, 499.0, 501.0, 2e4)
    ]
    input_df = make_df(spark, {"u": "double", "mean": "double"}, cases)
    result_df = input_df.withColumn("count", poisson_quantile(col("u"), col("mean")))
    assert collect_sorted_rows(result_df) == [
        (*case, reference_quantile(*case)) for case in cases
    ]


def test_sources_match_target_weights_with_poisson_copy_counts(docs):
    rows = mix_sources(
        docs, {"web": 2, "books": 5, "tiny": 3, "absent": 7}, epochs=2
    ).collect()
    assert shares(rows) == pytest.approx(
        {"web": 0.2, "books": 0.5, "tiny": 0.3}, abs=0.015
    )
    assert sum(len(row.text) + 1 for row in rows) == pytest.approx(
        2 * 127_050, rel=0.03
    )

    copy_counts = Counter(row.doc_id for row in rows)
    assert sorted((row.doc_id, row.copy_no) for row in rows) == [
        (doc_id, i + 1)
        for doc_id in sorted(copy_counts)
        for i in range(copy_counts[doc_id])
    ]
    rate = 0.2 * 2 * 127_050 / 90_000
    histogram = Counter(copy_counts[doc_id] for doc_id in range(9000))
    expected = [math.exp(-rate) * rate**k / math.factorial(k) for k in range(4)]
    assert [histogram[k] / 9000 for k in range(4)] == pytest.approx(expected, abs=0.02)


def test_shuffle_order_is_global_and_depends_only_on_seed(docs, many_partitions):
    result_df = mix_sources(docs)
    rows = result_df.collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert (
        mix_sources(docs.repartition(3)).collect()
        == rows
        != mix_sources(docs, seed=1).collect()
    )
    weights = {
        "web": 90_000**0.5,
        "books": 36_000**0.5,
        None: 1000**0.5,
        "tiny": 50**0.5,
    }
    expected_shares = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    assert shares(rows[:4000]) == pytest.approx(expected_shares, abs=0.03)
    assert "Python" not in get_executed_plan(result_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "", "a"),
        *[(2, "twice", "a")] * 2,
        (3, "long " * 200_000, "b"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "row rate copies identity source_key copy_no",
    )
    mixed_rows = mix_sources(docs, exponent=1, epochs=12).collect()
    assert {tuple(row)[:8] for row in mixed_rows} == {
        (*row, *["extra"] * 5) for row in rows
    }
    assert set(
        Counter(row.copy_no for row in mixed_rows if row.doc_id == 2).values()
    ) == {2}
    assert (
        mix_sources(docs, {}).collect()
        == mix_sources(make_df(spark, DOCUMENTS_SCHEMA, [])).collect()
        == []
    )
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": -1})
