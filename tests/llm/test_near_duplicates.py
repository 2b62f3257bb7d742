from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.builders import collect_sorted_rows
from tests.definitions import assert_matches_statement
from tests.llm.corpus import documents, random_words, with_conflicting_columns
from tillhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillhouse.llm.queries import duplicate_groups, sql_definition
from tillhouse.llm.setsketch import JointLikelihood, merge, sketch_sets
from tillhouse.llm.shingles import ShingleSimilarity
from tillhouse.llm.tasks import map_groups


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def brute_force(texts: dict[int, list[str]]) -> list[tuple]:
    shingles = {
        doc_id: set(zip(*(words[start:] for start in range(5))))
        for doc_id, words in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if right not in groups[left] and 5 * len(
            shingles[left] & shingles[right]
        ) >= 4 * len(shingles[left] | shingles[right]):
            merged_group = groups[left] | groups[right]
            groups |= dict.fromkeys(merged_group, merged_group)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


@pytest.mark.parametrize("size", [1, 40, 30_000])
def test_merged_sketches_equal_sketch_of_union(size):
    elements = np.random.default_rng(size).integers(
        2**64, size=3 * size, dtype=np.uint64
    )
    left, right, union, empty = sketch_sets(
        [elements[: 2 * size], elements[size:], elements, elements[:0]]
    )
    assert (merge(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize(
    ("own", "shared", "others"), [(10, 80, 10), (0, 80, 20), (30, 50, 20), (50, 0, 50)]
)
def test_joint_likelihood_estimates_jaccard_similarity(own, shared, others):
    unions = np.random.default_rng(8).integers(
        2**64, size=(500, own + shared + others), dtype=np.uint64
    )
    left_sketches = sketch_sets(list(unions[:, : own + shared]))
    right_sketches = sketch_sets(list(unions[:, own:]))
    estimator = JointLikelihood(
        left_sketches,
        right_sketches,
        np.full(500, own + shared),
        np.full(500, shared + others),
    )
    assert (left_sketches == right_sketches).mean() >= shared / 100
    assert (
        estimator.estimate().mean() == pytest.approx(shared / 100, abs=0.01)
        and estimator.estimate().std() < 0.035
    )
    assert (estimator.may_reach(0.8, 1e-5) == (shared >= 80)).all()


@pytest.mark.parametrize("block_docs", [7, 512])
def test_groups_match_brute_force_near_threshold(spark, many_partitions, block_docs):
    rng = random.Random(9)
    original = random_words(rng, 120)
    excluded_original = random_words(rng, 120)
    shared_prefix = random_words(rng, 60)
    edit_chain = [random_words(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        *[original] * 30,
        *(replace_random_words(rng, original, 2) for _ in range(80)),
        *(
            replace_random_words(rng, excluded_original, rng.choice([1, 2, 2, 2, 2, 3]))
            for _ in range(80)
        ),
        *(shared_prefix + random_words(rng, rng.randint(5, 15)) for _ in range(60)),
        *edit_chain,
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts_by_id.items()]
    )
    assert collect_sorted_rows(
        near_duplicate_groups(docs, block_docs=block_docs)
    ) == brute_force(texts_by_id)


def test_single_outlier_does_not_trigger_all_pairs_comparison_in_large_group(
    spark, monkeypatch
):
    rng, tile_row_counts = random.Random(16), []

    def map_groups_spy(df, *args):
        tile_row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr("tillhouse.llm.near_duplicates.map_groups", map_groups_spy)
    original = random_words(rng, 200)
    texts = [
        *(replace_random_words(rng, original, 1) for _ in range(300)),
        replace_random_words(rng, original, 7),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(map(" ".join, texts))), block_docs=10
    )
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [
        (0, 300),
        (300, 1),
    ]
    assert max(tile_row_counts) < 10 * len(
        texts
    ), "meeting itself would take 30 rows a document in every band"


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(10), 150_000))
    texts = [
        None,
        None,
        "",
        " \n",
        "a B",
        "A\tb ",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    pair_at_threshold = ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9"]
    rows = [
        *enumerate(texts + pair_at_threshold),
        (4, "a B"),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "row variant number kept component_id first"
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            near_duplicate_groups(docs), "doc_id", "component_id"
        )
    ] == [
        *(0, 1, 2, 3),
        *(4, 4, 6, 7),
        *(8, 8, 10, 10),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        None,
        None,
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        ShingleSimilarity(threshold=0)


def test_duplicate_groups_match_reference_sql(spark, medium):
    assert_matches_statement(
        duplicate_groups(spark, medium), medium, sql_definition("duplicate_groups")
    )
