"""All hosts and pages in these tests are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import pages, with_conflicting_columns
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_host_graph,
    classify_urls,
    propagate_trust,
)

SEEDS_SCHEMA = {"host": "string", "trust": "double", "distrust": "double"}


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://a.example.org/fr/1": ("a.example.org", "/fr/1", "org/", ALLOW),
        "http://Example.ORG/es/1?q=/en/#top": (
            "example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://a.example.org/en/17": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://a.example.org/EN/17": ("a.example.org", "/EN/17", "org/", ALLOW),
        "http://counterexample.org/es/1": (
            "counterexample.org",
            "/es/1",
            "org/",
            ALLOW,
        ),
        "x://b.example.com/de/://c.org/": (
            "b.example.com",
            "/de/://c.org/",
            "com/de/",
            BLOCK,
        ),
        "http://c.example.org?/es/": ("c.example.org", "", None, ALLOW),
        "http://ÉCOLE.example.net/a\nb": ("École.example.net", "/a\nb", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)]
    long_page = (None, "http://d.example.net/" + "x" * 200_000, "<a " * 100_000)
    pages_df = with_conflicting_columns(
        pages(spark, [*rows, long_page, long_page]),
        "host path rule verdict fit trust source target",
    )
    assert collect_sorted_rows(
        classify_urls(pages_df, URL_RULES), "page_id", "host", "path", "rule", "verdict"
    ) == [
        *((page_id, *outcome) for page_id, outcome in enumerate(expected.values())),
        *[(None, "d.example.net", "/" + "x" * 200_000, None, ALLOW)] * 2,
    ]


def test_host_graph_excludes_relative_nofollow_and_same_host_links(spark):
    html = """<A class=x HREF = 'HTTP://B.test/x'>b</a> <a href=//c.test>c</a> <a href="/d.test">d</a>
        <a href="http://e.test" rel="nofollow">e</a> <abbr href="http://f.test">f</abbr>"""
    rows = [
        (1, "http://a.test/1", html + make_html_links("a.test", "b.test")),
        (2, "http://a.test/2", make_html_links("b.test")),
    ]
    assert collect_sorted_rows(
        build_host_graph(pages(spark, [*rows, (3, None, html)]))
    ) == [
        ("a.test", "b.test", 2),
        ("a.test", "c.test", 1),
    ]


def test_trust_propagation_matches_power_series(spark, many_partitions):
    rng, num_hosts, steps = random.Random(1), 40, 4
    weights = np.zeros((num_hosts, num_hosts), int)
    for _ in range(150):
        source, target = rng.sample(range(1, num_hosts), 2)
        weights[source, rng.choice([0, target, target])] = rng.randint(1, 5)
    edges = [
        (str(source), str(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    edges_df = make_df(
        spark, {"source": "string", "target": "string", "pages": "bigint"}, edges
    )

    def sum_power_series(matrix: np.ndarray, seed_host: int) -> np.ndarray:
        damped_transition = (
            0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        )
        return sum(
            np.linalg.matrix_power(damped_transition, power)[seed_host]
            for power in range(steps + 1)
        )

    actual = np.zeros((num_hosts, 2))
    for row in propagate_trust(
        edges_df,
        make_df(spark, SEEDS_SCHEMA, [("5", 1.0, None), ("0", 0.0, 1.0)]),
        steps=steps,
    ).collect():
        actual[int(row.host)] = row.trust, row.distrust
    assert actual == pytest.approx(
        np.column_stack([sum_power_series(weights, 5), sum_power_series(weights.T, 0)])
    )


def test_blocks_hosts_linking_to_spam_unless_linked_from_trusted_host(spark):
    outlinks = {
        "spam.test": ["victim.test"],
        "farm.test": ["spam.test"],
        "feeder.test": ["farm.test"],
        "forum.test": ["spam.test"],
        "library.test": ["forum.test"],
        "victim.test": [],
    }
    pages_df = pages(
        spark,
        [
            (0, f"http://{host}/", make_html_links(*targets))
            for host, targets in outlinks.items()
        ],
    )
    classified_df = classify_urls(
        pages_df,
        [UrlRule(BLOCK, "spam.test")],
        make_df(spark, SEEDS_SCHEMA, [("library.test", 1.0, 0.0)]),
    )
    assert collect_sorted_rows(
        classified_df.filter(f"verdict = '{BLOCK}'"), "host"
    ) == [("farm.test",), ("feeder.test",), ("spam.test",)]


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    assert classify_urls(pages(spark, []), []).collect() == []
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages(spark, []), [UrlRule("maybe", "test")])
