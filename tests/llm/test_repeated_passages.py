from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests.builders import collect_sorted_rows
from tests.definitions import assert_matches_statement
from tests.llm.corpus import documents, with_conflicting_columns
from tillhouse.llm.queries import passage_removals, sql_definition
from tillhouse.llm.repeated_passages import remove_repeated_passages


def brute_force(
    words_by_doc: dict[int, list[str]], window_size: int
) -> dict[int, set[int]]:
    seen = set()
    removed_positions = {doc_id: set() for doc_id in words_by_doc}
    for doc_id, words in sorted(words_by_doc.items()):
        for start in range(len(words) - window_size + 1):
            if (passage := tuple(words[start : start + window_size])) in seen:
                removed_positions[doc_id].update(range(start, start + window_size))
            seen.add(passage)
    return removed_positions


@pytest.mark.parametrize(
    ("part_bytes", "fan_out"), [(2**20, 4096), (1000, 4096), (1000, 5)]
)
def test_removals_match_brute_force_across_partition_sizes_and_fan_outs(
    spark, many_partitions, part_bytes, fan_out
):
    rng = random.Random(11)
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 1000), 300)]
    words_by_doc = {
        doc_id: rng.choices(["a", "A", "b", "é", "cc", "d."], k=rng.randrange(60))
        for doc_id in doc_ids
    }
    words_by_doc |= dict.fromkeys(
        doc_ids[::3], "one passage in a third of all documents".split()
    )
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    ).repartition(4)

    expected = brute_force(words_by_doc, 6)
    rows = remove_repeated_passages(docs, 6, part_bytes, fan_out).collect()
    assert {
        row.doc_id: {pos for span in row.removed for pos in range(*span)}
        for row in rows
    } == expected
    for row in rows:
        words, removed_positions = words_by_doc[row.doc_id], expected[row.doc_id]
        assert row.text.split() == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in pairwise(row.removed)
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "x y z")] * 2,
        (4, " new\n\nx\ty  z end\n"),
        (5, "o " * 500_000),
        (None, "x y z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "removed n_words at starts")
    assert collect_sorted_rows(
        remove_repeated_passages(docs, window=3).drop("removed")
    ) == [
        (1, None, 0, 0),
        (2, "", 0, 0),
        *[(3, "x y z", 3, 0)] * 2,
        (4, " new\n\nend\n", 5, 3),
        (5, "o ", 500_000, 499_999),
        (None, "x y z", 3, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_passage_removals_match_sql_definition(spark, medium):
    assert_matches_statement(
        passage_removals(spark, medium), medium, sql_definition("passage_removals")
    )
