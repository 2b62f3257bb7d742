"""Tests for main text extraction. All pages defined here, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import random
import re
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    pages,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.html_lines import extract_page_lines
from tillhouse.llm.page_diff import longest_common_subsequence, extract_main_text
from tillhouse.llm.queries import page_texts


def unlabelled_page(site: str, paragraphs: list[str]) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    blocks = [
        f"Welcome to {site}",
        "We use biscuits.",
        paragraphs[0],
        "Read on below",
        *paragraphs[1:],
        f"© {site}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a &amp;lt; <b>b</b>c&#233;\n\t d<br>e<p>f", ["a &lt; bcé d", "e", "f"]),
        (
            '<title>t</title><script>s="</p>x"</script><style>p{}</style><!-- <p>c -->kept',
            ["kept"],
        ),
        (
            "<header>site</header><article><header>title</header>body<footer>tags</footer></article>x",
            ["title", "body"],
        ),
        (
            '<main><p class="ad-slot">buy<p>body<div id="Comments"><article>mine</article></div></main>',
            ["body"],
        ),
        (
            '<body class="menu"><div class="has-sidebar">body<aside>side</aside><p hidden>no</div>',
            ["body"],
        ),
        (
            '<ul><li><a href="/">Home</a> |<li class=promo>buy<li>see <a href="/">it</a> here</ul>',
            ["see it here"],
        ),
        ("<form><label>Name</label><main>body</main></form>", ["body"]),
        ("</div></b><![odd[ x ]]><p>cut <i>short", ["cut short"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
        (None, []),
    ],
    ids=range(10),
)
def test_extracts_lines_from_single_page(page, lines):
    assert extract_page_lines(page).lines == lines


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
@settings(deadline=None, database=None, derandomize=True)
def test_lcs_is_common_subsequence_of_maximum_length(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in right_iter for position in positions
    )
    assert len(positions) == lcs_length(0, 0)


@pytest.mark.parametrize("run_pages", [4, 128])
def test_diff_removes_unlabelled_boilerplate_and_preserves_duplicate_articles(
    spark, many_partitions, run_pages
):
    rng, rows, expected = random.Random(2), [], []
    for site, num_articles in {
        "big.test/news": 40,
        "big.test/shop": 9,
        "small.test": 2,
    }.items():
        for article_id in range(num_articles):
            article = [" ".join(random_words(rng, 30)) for _ in range(3)]
            for copy_no in range(3 if article_id == 5 else 1):
                rows.append(
                    (
                        len(rows),
                        f"http://{site}/{article_id}?copy={copy_no}",
                        unlabelled_page(site, article),
                    )
                )
                expected.append((len(expected), "\n".join(article), 4))
    result_df = extract_main_text(
        pages(spark, rows).repartition(3), run_pages=run_pages
    )
    assert (
        collect_sorted_rows(result_df, "page_id", "text", "n_shared_lines") == expected
    )


@pytest.mark.parametrize("run_pages", [4, 128])
def test_removes_boilerplate_from_every_page_in_large_duplicate_group(
    spark, many_partitions, run_pages
):
    rng, rows, expected = random.Random(5), [], []
    for host_id, (markup, is_near_duplicate) in enumerate(
        product(["", "<article>"], [False, True])
    ):
        for article_id in range(9):
            article = [" ".join(random_words(rng, 30)) for _ in range(3)]
            for copy_no in range(1000 if article_id == 4 else 1):
                lines = [
                    *article,
                    *[f"visit {copy_no} to story {article_id}"] * is_near_duplicate,
                ]
                url = f"http://site{host_id}.test/{article_id}?copy={copy_no}"
                rows.append(
                    (len(rows), url, markup + unlabelled_page(f"site {host_id}", lines))
                )
                expected.append((len(expected), "\n".join(lines), 4))
    result_df = extract_main_text(pages(spark, rows), run_pages=run_pages)
    assert (
        collect_sorted_rows(result_df, "page_id", "text", "n_shared_lines") == expected
    )


def test_search_expands_until_nearest_comparison_pages_found_or_host_exhausted(spark):
    rng = random.Random(6)
    article = [f"sentence {i:03d} of a long story" for i in range(100)]

    def edit_article(version: int) -> list[str]:
        edit_indices = rng.sample(range(100), 9)
        return [
            f"edit {version} {i}" if i in edit_indices else line
            for i, line in enumerate(article)
        ]

    page_specs = [
        # The original is a near-duplicate of each edited version, but those are not near-duplicates of each other.
        ("a.test/0/000", "a", article),
        *(
            (f"a.test/0/{version:03d}", "a", edit_article(version))
            for version in range(1, 60)
        ),
        *((f"a.test/{i}", "a", [f"story {i}"]) for i in range(1, 4)),
        *((f"b.test/news/{i}", "news", [f"story {i}"]) for i in range(6)),
        *(
            (f"b.test/shop/0?{copy_no:02d}", "shop", [*article, f"visit {copy_no}"])
            for copy_no in range(30)
        ),
        *((f"b.test/shop/{i}", "shop", [f"offer {i}"]) for i in range(1, 4)),
        *(
            (f"c.test/?{copy_no}", "c", [*article, f"visit {copy_no}"])
            for copy_no in range(30)
        ),
    ]
    rows = [
        (page_id, f"http://{url}", unlabelled_page(*page))
        for page_id, (url, *page) in enumerate(page_specs)
    ]
    shared_line_counts = dict(
        collect_sorted_rows(
            extract_main_text(pages(spark, rows)), "url", "n_shared_lines"
        )
    )
    assert shared_line_counts["http://a.test/0/000"] == 4
    assert {count for url, count in shared_line_counts.items() if "b.test" in url} == {
        4
    }
    assert {count for url, count in shared_line_counts.items() if "c.test" in url} == {
        0
    }


def test_removes_tagged_article_lines_only_if_shared_by_all_comparison_pages(spark):
    def make_page(page_id: int, quote: str) -> tuple:
        return (
            page_id,
            f"http://a.test/{page_id}",
            f"<article><p>own story number {page_id}<p>{quote}<p>Print me",
        )

    result_df = extract_main_text(
        pages(
            spark, [make_page(0, "to be"), make_page(1, "to be"), make_page(2, "other")]
        ),
        separator="|",
    )
    assert collect_sorted_rows(result_df, "text") == [
        ("own story number 0|to be",),
        ("own story number 1|to be",),
        ("own story number 2|other",),
    ]


@pytest.mark.parametrize("run_pages", [4, 128])
def test_quote_shared_by_consecutive_articles_is_not_boilerplate(spark, run_pages):
    articles = [
        [f"own story number {page_id}", *["to be"] * (10 <= page_id < 16)]
        for page_id in range(30)
    ]
    rows = [
        (
            page_id,
            f"http://a.test/{page_id:02d}",
            "<article><p>" + "<p>".join([*lines, "Print me"]),
        )
        for page_id, lines in enumerate(articles)
    ]
    result_df = extract_main_text(pages(spark, rows), run_pages=run_pages)
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


def test_handles_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(20_000)]
    rows = [
        (1, None, "<p>no host"),
        (2, "http://a.test/", None),
        (3, "http://a.test/", ""),
        *[(None, "http://b.test/", "<p>twice")] * 2,
        (4, "http://c.test/1", "<p>".join([*lines, "shared"])),
        (5, "http://c.test/2", "<p>short<p>shared"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows), "text lines row host place shared")
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (1, "no host"),
        (2, ""),
        (3, ""),
        (4, "\n".join(lines)),
        (5, "short"),
        *[(None, "twice")] * 2,
    ]
    assert extract_main_text(pages(spark, [])).collect() == []


def test_extracts_article_text_from_stored_pages(spark, medium):
    def extract_article(page_html: str) -> str:
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = sorted(
        (page["page_id"], extract_article(page["html"]))
        for page in read_parquet_rows(medium, "pages")
    )
    assert collect_sorted_rows(page_texts(spark, medium), "page_id", "text") == expected
