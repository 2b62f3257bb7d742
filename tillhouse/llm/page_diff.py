"""Main text extraction by diffing: lines shared with neighbouring pages of the same host are boilerplate.

Pages are parsed map-side. Only their line hashes are sorted by URL and compared, in short runs of
consecutive pages, so even a very large host is distributed across many tasks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    when,
)

from tillhouse.llm.html_lines import extract_page_lines
from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.llm.tasks import Batches, map_groups, map_partitions, iter_tuples
from tillhouse.llm.url_filter import parse_host_and_path
from tillhouse.operators.joins import (
    append_rows,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tillhouse.operators.ordered import with_row_number, with_running_aggregates

# Pages that share this fraction of their text are near duplicates, so diffing them cannot identify boilerplate.
_DUPLICATE_THRESHOLD = 0.9
_OUTLINE_DTYPE = np.dtype([("hash", "<u8"), ("chars", "<u4")])
_PARSED_SCHEMA = (
    "page_id bigint, url string, lines array<string>, marked boolean, outline binary"
)
_SEARCH_RESULT_SCHEMA = (
    "content string, shared array<boolean>, settled boolean, among_copies boolean"
)
_VISIT_COLUMNS = ("place", "content", "path", "marked", "outline")
_RADIUS_GROWTH_FACTOR = 4


class _Page(NamedTuple):
    place: int
    content: str
    path: str
    marked: bool
    hashes: list[int]
    chars: list[int]


_Align = Callable[[Iterable[_Page]], Iterator[list[int]]]


def extract_main_text(
    pages: DataFrame, partners: int = 3, separator: str = "\n", run_pages: int = 128
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and `n_shared_lines`, the number of lines removed by diffing.

    Each page is aligned with the `partners` pages of the same host that are nearest by path, excluding near
    duplicates. A line is removed if it appears in a majority of the alignments. Neighbouring articles may quote
    the same sentence, so a line inside a marked article is removed only if it appears in all of the nearest
    `2 * partners` non-duplicate pages on each side, with a minimum of two pages in total. Menus, adverts and
    comments vary between pages and cannot be found by diffing, so they are filtered out first by their markup.

    Pages of a host with identical lines are deduplicated to the first path, and all receive its text. The neighbour
    search skips any number of near duplicates. A long range of them is represented by its boundary pages.

    Null or empty html gives empty text. A page with no host or no neighbour keeps its lines. Each input row gives one
    output row, including duplicates and null ids. Ties on path are broken by id; other columns are ignored.
    """
    parsed = map_partitions(
        pages.select(col("page_id").cast("bigint"), "url", "html"),
        _parse_pages,
        _PARSED_SCHEMA,
    )
    digest = sha2(
        concat_ws(" ", "host", col("marked").cast("string"), F.hex("outline")), 256
    )
    content_key = when(
        expr("host != '' AND length(outline) > 0"), substring(digest, 1, 32)
    )
    parsed = materialize_to_parquet(
        parsed.select("*", *parse_host_and_path(col("url"))).withColumn(
            "content", content_key
        )
    )

    first_page = F.min(struct("path", "page_id", "host", "marked", "outline")).alias(
        "first"
    )
    deduped = (
        parsed.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(first_page, F.count("*").alias("copies"))
    )
    deduped = materialize_to_parquet(deduped.select("content", "copies", "first.*"))
    numbered = with_row_number(
        deduped.drop("copies"), ["path", "page_id", "content"], "place", ["host"]
    )
    shared_lines = materialize_to_parquet(
        _find_shared_lines(numbered, partners, run_pages)
    )

    main_lines = F.filter(
        "lines", lambda _, index: ~coalesce(get("shared", index), lit(False))
    )
    n_shared = coalesce(array_size(array_remove("shared", False)), lit(0))
    return salted_join(
        parsed,
        shared_lines,
        ["content"],
        "left",
        find_hot_keys(deduped, "content", "copies"),
    ).select(
        "page_id",
        "url",
        array_join(main_lines, separator).alias("text"),
        n_shared.alias("n_shared_lines"),
    )


def _find_shared_lines(pages: DataFrame, partners: int, run_pages: int) -> DataFrame:
    """Return the `shared` line mask of each `content` with boilerplate, widening the search until all pages resolve."""

    def search(run_members: DataFrame, reach: int) -> DataFrame:
        diff_run = partial(_diff_run, partners=partners, reach=reach)
        run_members = run_members.select(
            "host", "run", "seeks", "offered", *_VISIT_COLUMNS
        )
        return materialize_to_parquet(
            map_groups(run_members, ["host", "run"], diff_run, _SEARCH_RESULT_SCHEMA)
        )

    # Replicate each page to every run within the search radius, so results do not depend on run boundaries.
    reach = 2 * partners
    runs = sequence(
        *(
            floor(greatest(col("place") + offset, lit(0)) / run_pages)
            for offset in (-reach, reach)
        )
    )
    pages = pages.withColumn("home", floor(col("place") / run_pages))
    run_members = pages.withColumn("run", explode(runs))
    results = [
        search(
            run_members.withColumns(
                {"seeks": expr("run = home"), "offered": lit(True)}
            ),
            reach,
        )
    ]

    # Exclude the interior of each range of near duplicates to avoid comparing all its pages pairwise.
    candidates = pages.join(
        results[0].filter("NOT among_copies"), "content", "left_semi"
    )
    while not (unresolved := results[-1].filter("NOT settled")).isEmpty():
        reach *= _RADIUS_GROWTH_FACTOR
        results.append(
            search(
                _expand_search_window(
                    pages.join(unresolved, "content", "left_semi"), candidates, reach
                ),
                reach,
            )
        )
    return (
        append_rows(*results).filter("shared IS NOT NULL").select("content", "shared")
    )


def _expand_search_window(
    targets: DataFrame, candidates: DataFrame, reach: int
) -> DataFrame:
    """Assign each target page to its own run, along with the `reach` candidate pages on each side of it."""
    candidates = lookup_join(
        candidates, targets.select("host").distinct(), ["host"], "left_semi"
    )
    combined = append_rows(
        targets.withColumn("seeks", lit(True)),
        candidates.withColumn("seeks", lit(False)),
    )
    combined = materialize_to_parquet(combined.withColumn("offered", ~col("seeks")))
    ranked = materialize_to_parquet(
        with_running_aggregates(
            combined,
            ["place", "offered"],
            ["host"],
            {"rank": col("offered").cast("int")},
        )
    )
    targets = ranked.filter("seeks").withColumn("run", col("home"))
    ranks = sequence(
        greatest(F.min("rank") - reach, lit(0)), F.max("rank") + reach
    ).alias("ranks")
    required_ranks = (
        targets.groupBy("host", "run")
        .agg(ranks)
        .select("host", "run", explode("ranks").alias("rank"))
    )
    return append_rows(
        targets, lookup_join(required_ranks, ranked.filter("offered"), ["host", "rank"])
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in `left` of a longest common subsequence."""
    codes = {value: code for code, value in enumerate(set(left).intersection(right))}
    positions = [position for position, value in enumerate(left) if value in codes]
    left_codes, right_codes = (
        [codes[value] for value in values if value in codes] for values in (left, right)
    )
    if left_codes == right_codes:
        return positions
    return [
        positions[index]
        for index in _align(np.array(left_codes), np.array(right_codes), 0)
    ]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield LCS positions in `left` using Hirschberg's algorithm, which stores only one row of the DP table."""
    min_len = min(len(left), len(right))
    prefix_len = int(np.argmax(np.append(left[:min_len] != right[:min_len], True)))
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = int(
            np.argmax(
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row


def _parse_pages(batches: Batches) -> Iterator[tuple]:
    for page_id, url, html in iter_tuples(batches):
        lines, marked = extract_page_lines(html)
        outline = np.array(
            [(xxhash.xxh3_64_intdigest(line.encode()), len(line)) for line in lines],
            _OUTLINE_DTYPE,
        )
        yield page_id, url, lines, marked, outline.tobytes()


def _diff_run(
    _: tuple, rows: list[tuple], partners: int, reach: int
) -> Iterator[tuple]:
    targets, candidates = [], []
    for is_target, is_candidate, *fields, outline_bytes in rows:
        outline = np.frombuffer(outline_bytes, _OUTLINE_DTYPE)
        page = _Page(*fields, outline["hash"].tolist(), outline["chars"].tolist())
        if is_target:
            targets.append(page)
        if is_candidate:
            candidates.append(page)
    candidates.sort()
    positions = [candidate.place for candidate in candidates]
    for page in targets:
        start = bisect_left(positions, page.place)
        end = bisect_right(positions, page.place)
        sides = (
            candidates[max(start - reach, 0) : start][::-1],
            candidates[end : end + reach],
        )
        align = partial(_alignments, page, {})
        shared_lines = (_shared_by_all if page.marked else _shared_by_most)(
            page, sides, align, partners, reach
        )
        shared_mask = (
            [index in shared_lines for index in range(len(page.hashes))]
            if shared_lines
            else None
        )
        yield page.content, shared_mask, shared_lines is not None, next(
            align(chain(*sides)), None
        ) is None


def _alignments(
    page: _Page, known: dict[int, list[int]], others: Iterable[_Page]
) -> Iterator[list[int]]:
    """Yield the line indexes `page` shares with each of `others`, skipping near duplicates and caching in `known`."""
    for other in others:
        if other.place not in known:
            known[other.place] = longest_common_subsequence(page.hashes, other.hashes)
        alignment = known[other.place]
        if sum(page.chars[index] for index in alignment) < _DUPLICATE_THRESHOLD * max(
            sum(page.chars), sum(other.chars)
        ):
            yield alignment


def _shared_by_most(
    page: _Page, sides: tuple, align: _Align, partners: int, reach: int
) -> set[int] | None:
    """Return the line indexes shared by most of the nearest neighbours, or None if one may lie beyond `reach`."""

    def distance(other: _Page) -> tuple[int, int]:
        return -len(commonprefix([page.path, other.path])), abs(
            page.place - other.place
        )

    nearest = sorted(chain(*sides), key=distance)
    cutoffs = [
        nearest.index(side[-1]) + 1 for side in sides if side and len(side) == reach
    ]
    alignments = list(islice(align(nearest[: min(cutoffs, default=None)]), partners))
    if cutoffs and len(alignments) < partners:
        return None
    votes = Counter(index for alignment in alignments for index in alignment)
    return {index for index, count in votes.items() if 2 * count > len(alignments)}


def _shared_by_all(
    page: _Page, sides: tuple, align: _Align, partners: int, reach: int
) -> set[int] | None:
    """Return the line indexes shared by all nearest neighbours, or None if pages beyond `reach` could affect them.

    The result is empty with fewer than two alignments. Stops aligning as soon as the intersection is empty.
    """
    shared_lines = set(range(len(page.hashes)))
    counts = [0, 0]
    for side_index, side in enumerate(sides):
        for alignment in islice(align(side), 2 * partners):
            counts[side_index] += 1
            shared_lines.intersection_update(alignment)
            if not shared_lines:
                return shared_lines
    if any(
        count < 2 * partners and len(side) == reach
        for count, side in zip(counts, sides)
    ):
        return None
    return shared_lines if sum(counts) >= 2 else set()
