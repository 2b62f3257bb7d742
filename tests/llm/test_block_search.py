from __future__ import annotations

import random

import numpy as np
import pytest

from tests.builders import collect_sorted_rows
from tests.definitions import assert_matches_statement
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.block_search import (
    BlockIndex,
    quantize_embeddings,
    top_inner_products,
)
from tillhouse.llm.queries import nearest_vectors, sql_definition

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("largest", "shard_rows", "group_rows"),
    [(2, 100, 7), (1000, 10_000, 100), (10**9, 300, 30)],
)
def test_search_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, largest, shard_rows, group_rows
):
    rng = random.Random(largest)
    ids = rng.sample(range(-10_000, 10_000), 600)
    vectors = {
        vec_id: [rng.randint(-largest, largest) for _ in range(5)] for vec_id in ids
    }
    vectors |= dict.fromkeys(ids[::3], vectors[ids[0]])
    queries = {vec_id: vectors[vec_id] for vec_id in ids[:40]} | {20_000: [0] * 5}
    input_dfs = (
        spark.createDataFrame(list(table.items()), VECTORS_SCHEMA)
        for table in (queries, vectors)
    )
    result_df = top_inner_products(
        *input_dfs, k=7, block=4, shard_rows=shard_rows, group_rows=group_rows
    )
    assert collect_sorted_rows(result_df) == brute_force(queries, vectors, 7)


def test_search_prunes_most_blocks_when_adjacent_vectors_are_similar():
    rng = np.random.default_rng(13)
    vectors = (
        np.repeat(rng.normal(0, 100, (50, 16)), 128, axis=0)
        + rng.normal(0, 5, (6400, 16))
    ).round()
    ids = np.arange(6400)
    top_k = BlockIndex(ids, vectors, 32).search(np.full(64, -1), vectors[::100], 10)
    assert (top_k.scores == -np.sort(-(vectors[::100] @ vectors.T))[:, :10]).all()
    assert top_k.blocks_scored < 0.05 * 64 * 200


def test_handles_edge_case_rows(spark):
    embeddings = [
        (1, [1.0, -0.0001]),
        *[(2, [0.5])] * 2,
        (3, []),
        (4, [1e30] * 2000),
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [1.0]),
    ]
    vectors_df = quantize_embeddings(
        spark.createDataFrame(embeddings, "vec_id bigint, embedding array<float>")
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "score rank asks group shard number"
    )
    assert collect_sorted_rows(
        top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df)
    ) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, 1024 * 512),
        (1, 3, 3, 0),
    ]
    empty_df = vectors_df.filter("false")
    assert (
        top_inner_products(empty_df, vectors_df).collect()
        == top_inner_products(vectors_df, empty_df).collect()
        == []
    )


def test_nearest_vectors_match_reference_sql(spark, large):
    assert_matches_statement(
        nearest_vectors(spark, large), large, sql_definition("nearest_vectors")
    )
