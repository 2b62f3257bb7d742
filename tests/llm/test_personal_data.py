"""All addresses, card numbers and phone numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.context_patterns import (
    extract_pattern_instances,
    filter_selective_patterns,
    with_usage_counts,
)
from tillhouse.llm.identifiers import CANDIDATE, extract_mentions
from tillhouse.llm.personal_data import (
    BootstrapConfig,
    redact_personal_data,
    with_personal_data,
)
from tillhouse.llm.queries import personal_data_spans
from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.session import override_conf

CARD = "4111 1111 1111 1111"


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def get_learned_confidences(docs, **options) -> dict[str, float]:
    rows = with_personal_data(docs, **options).collect()
    return {
        row.text[s.start : s.end]: s.confidence
        for row in rows
        for s in row.spans
        if s.kind == CANDIDATE
    }


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(14)
    fragments = [
        *" .-+@_()\n😀é",
        "a",
        "b.c",
        "a@b.c",
        "7",
        "256",
        "000000000255",
        "1.2.3.4",
        "+1 (555) 010-0000",
        CARD,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    docs = documents(spark, enumerate(texts))
    for row in with_personal_data(
        docs, bootstrap=BootstrapConfig(min_confidence=0.3, passes=1)
    ).collect():
        base_spans = sorted(
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != CANDIDATE
        )
        assert base_spans == sorted(find_base_spans(row.text)), row.text
        learned_spans = [span for span in row.spans if span.kind == CANDIDATE]
        assert not [
            span
            for span in learned_spans
            for _, start, end in base_spans
            if span.start < end and start < span.end
        ]
    assert "Python" not in get_executed_plan(extract_mentions(docs))


def test_bootstrapping_discovers_new_identifiers_across_passes(spark, many_partitions):
    texts = [
        *(f"Call me at +1 555 010 {i:04d}" for i in range(200)),
        *(f"call me at 555-01{i:02d}" for i in range(20)),
        *(f"her pager: 555-01{i:02d}" for i in range(20)),
        "his pager: 555 0199",
        "555 0199",
        *(f"it sold for {100_000 + i} euros" for i in range(40)),
        *["it sold for 10.0.0.1 euros"] * 300,
    ]
    docs = documents(spark, enumerate(texts))
    first_pass_identifiers = {f"555-01{i:02d}" for i in range(20)}
    assert (
        set(get_learned_confidences(docs, bootstrap=BootstrapConfig(passes=1)))
        == first_pass_identifiers
    )
    confidences = get_learned_confidences(docs)
    assert set(confidences) == first_pass_identifiers | {"555 0199"}
    assert 0.7 <= confidences["555 0199"] < confidences["555-0100"] == 200 / 222


def test_ignores_patterns_that_mostly_match_ordinary_words(spark, many_partitions):
    rng = random.Random(3)
    texts = [
        *(f"the 10.0.0.{i}" for i in range(20)),
        "the 1234567",
        *(" the ".join(random_words(rng, 40)) for _ in range(60)),
        *(f"fax +1 555 010 {i:04d}" for i in range(20)),
        "fax 555-0142",
        *["our fax is broken"] * 2000,
    ]
    docs = documents(spark, enumerate(texts))
    assert set(get_learned_confidences(docs)) == {"555-0142"}
    assert set(
        get_learned_confidences(docs, bootstrap=BootstrapConfig(min_share=0))
    ) == {"555-0142", "1234567"}


def generate_distinct_words() -> list[str]:
    return ["".join(letters) for letters in product("abcdefghijklmno", repeat=3)]


@pytest.mark.parametrize("ending", ["{} soon", "cc {}@example.org"])
def test_high_frequency_identifier_does_not_disqualify_its_pattern(spark, ending):
    texts = [
        "write to bob@intranet",
        *(f"write to user{i}@example.com" for i in range(20)),
        *(
            f"write to user0@example.com {ending.format(word)}"
            for word in generate_distinct_words()
        ),
    ]
    redacted_df = redact_personal_data(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(redacted_df.filter("doc_id = 0"), "text") == [
        ("write to [IDENTIFIER]",)
    ]


@pytest.mark.parametrize("sentence", ["tel:555-0100 {}", "tel: +1 555 010 0000 {}"])
def test_pattern_share_is_fraction_of_phrases_containing_a_candidate(spark, sentence):
    words = generate_distinct_words()
    texts = [
        *map(sentence.format, words[:100]),
        *(f"tel: {word}" for word in words[:900]),
    ]
    docs = documents(spark, enumerate(texts))
    pattern_df = extract_pattern_instances(
        extract_mentions(documents(spark, [(0, "tel:555-0100")]))
    )
    pattern_df = pattern_df.groupBy("pattern").count().toDF("pattern", "instances")
    assert [
        filter_selective_patterns(pattern_df, docs, min_share).count()
        for min_share in (0.07, 0.14)
    ] == [1, 0]


def test_early_pruning_of_common_patterns_matches_full_count(spark):
    rng = random.Random(4)
    texts = [
        " ".join([*random_words(rng, 20), f"ID-{10_000 + i}", *random_words(rng, 20)])
        for i in range(1500)
    ]
    docs = documents(spark, enumerate(texts))
    patterns_df = (
        extract_pattern_instances(extract_mentions(docs))
        .groupBy("pattern")
        .count()
        .toDF("pattern", "instances")
    )
    usage_counts = with_usage_counts(patterns_df, docs).collect()
    expected = sorted(
        (row.pattern,) for row in usage_counts if row.instances >= 0.5 * row.uses
    )
    assert 0 < len(expected) < len(usage_counts)
    assert (
        collect_sorted_rows(
            filter_selective_patterns(patterns_df, docs, 0.5), "pattern"
        )
        == expected
    )


def count_generated_rows(node) -> int:
    node_rows = (
        node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "Generate"
        else 0
    )
    return node_rows + sum(
        count_generated_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_counting_rare_pattern_does_not_explode_every_word(spark):
    words = generate_distinct_words()
    docs = documents(
        spark,
        enumerate([None, "", *(" ".join([*words, "fax", word]) for word in words[:5])]),
    )
    pattern_df = materialize_to_parquet(
        extract_pattern_instances(
            extract_mentions(documents(spark, [(0, "fax 555-0100")]))
        ).select("pattern")
    )
    with override_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        usage_df = with_usage_counts(pattern_df, docs)
        assert [row.uses for row in usage_df.collect()] == [5]
        assert (
            5
            <= count_generated_rows(usage_df._jdf.queryExecution().executedPlan())
            < len(words) // 10
        )


def test_custom_seeds_bootstrap_new_identifier_type(spark):
    docs = documents(spark, [(i, f"patient record MR-{7000 + i}") for i in range(12)])
    assert (
        len(
            get_learned_confidences(
                docs,
                seeds=make_df(
                    spark, {"value": "string"}, [(f"MR-{7000 + i}",) for i in range(10)]
                ),
            )
        )
        == 12
    )


def test_redaction_handles_edge_case_rows(spark):
    long_runs = "a" * 200_000 + " " + "1" * 200_000 + " x " + "1 " * 100_000
    expected = {
        None: None,
        "": "",
        f"😀 a@example.com, {CARD}. 10.0.0.1": "😀 [EMAIL], [CARD]. [IP]",
        "to x10.0.0.1y10.0.0.2@example.com or +1.20.30.40 5678!": "to [EMAIL] or [PHONE]!",
        long_runs + "é a@example.com" * 5000: long_runs + "é [EMAIL]" * 5000,
    }
    duplicate_or_null_id_rows = [
        (9, "a@example.com"),
        (9, "a@example.com"),
        (9, "other text"),
        (None, "b@example.com"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(expected), *duplicate_or_null_id_rows]),
        "spans others row_key kind value start",
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "spans") == [
        (doc_id, text, "extra")
        for doc_id, text in [
            *enumerate(expected.values()),
            *[(9, "[EMAIL]")] * 2,
            (9, "other text"),
            (None, "[EMAIL]"),
        ]
    ]
    assert redact_personal_data(documents(spark, [])).collect() == []


def test_span_digests_of_stored_documents_match_reference(spark, large):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(large, "documents")
    }
    rows = personal_data_spans(spark, large).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = (
            find_base_spans(texts[row.doc_id])
            if re.search("[0-9@]", texts[row.doc_id])
            else []
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
