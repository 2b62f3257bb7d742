"""Classify URLs with allow and block rules, falling back to host scores from the link graph.

Trust propagates along links from trusted hosts as a personalised PageRank (Gyongyi et al., "Combating Web Spam
with TrustRank", 2004). Distrust propagates in reverse, from blocked hosts to the hosts linking to them (Krishnan
and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Uses only built-in DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.operators.joins import append_rows, find_hot_keys, salted_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Captures the host of an absolute link. Nofollow links are skipped because they are not endorsements.
_LINK_HOST_PATTERN = r"""(?i)<a(?=\s)(?![^<>]*nofollow)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    threshold: float = 0.2,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matched `rule`, `verdict`, and host `trust` and `distrust`.

    The longest matching rule applies, with ties broken by rule order. An unmatched page is blocked if its
    host's distrust exceeds its trust by at least `threshold`. A host's initial scores are the fractions of its
    pages that the rules allow and block, plus any scores from the optional `seeds` (host, trust, distrust).

    A URL that is null or has no `://` gets an empty host and path, is excluded from the graph and is allowed.
    Null HTML has no links. Returns one row per input row, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    parsed_urls = pages.select("page_id", *parse_host_and_path(col("url")))
    rule_results = materialize_to_parquet(
        parsed_urls.withColumn("fit", _longest_matching_rule(rules)).select(
            "page_id", "host", "path", "fit.*"
        )
    )
    allow_rate, block_rate = (
        count_if(col("verdict") == verdict) / count("*") for verdict in (ALLOW, BLOCK)
    )
    host_stats = materialize_to_parquet(
        rule_results.groupBy("host").agg(
            count("*").alias("pages"),
            allow_rate.alias("trust"),
            block_rate.alias("distrust"),
        )
    )
    initial_scores = host_stats.filter("host != ''").drop("pages")
    if seeds is not None:
        initial_scores = initial_scores.unionByName(
            seeds.select("host", "trust", "distrust")
        )
    host_scores = materialize_to_parquet(
        propagate_trust(build_host_graph(pages), initial_scores, damping, steps)
    )

    scored_pages = salted_join(
        rule_results,
        host_scores,
        ["host"],
        "left",
        find_hot_keys(host_stats, "host", "pages"),
    )
    link_verdict = when(col("distrust") - col("trust") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_pages.fillna(0.0, ["trust", "distrust"]).withColumn(
        "verdict", coalesce("verdict", link_verdict)
    )


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Count the `pages` on each `source` host that link to each `target` host, excluding self-links."""
    source, _ = parse_host_and_path(col("url"))
    targets = array_distinct(
        transform(regexp_extract_all("html", lit(_LINK_HOST_PATTERN), 1), _ascii_lower)
    )
    links = pages.select(source.alias("source"), explode(targets).alias("target"))
    return (
        links.filter("source NOT IN ('', target)")
        .groupBy("source", "target")
        .agg(count("*").alias("pages"))
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` within `steps` hops of a seed.

    Each iteration propagates a `damping` fraction of the previous iteration's mass, weighted by the links'
    `pages`. The sum over all iterations is the personalised PageRank. It is scaled to a single seed rather than
    normalised over the graph, so thresholds are independent of crawl size. Mass that reaches a dangling node
    is not redistributed.
    """
    bidirectional_expr = (
        "stack(2, source, target, true, target, source, false) AS (host, next, good)"
    )
    edges = materialize_to_parquet(links.selectExpr(bidirectional_expr, "pages"))
    out_degrees = materialize_to_parquet(
        edges.groupBy("host", "good").agg(
            F.sum("pages").alias("total"), count("*").alias("ways")
        )
    )
    hot_hosts = find_hot_keys(out_degrees, "host", "ways")

    frontier = seeds.selectExpr(
        "host", "stack(2, true, double(trust), false, double(distrust)) AS (good, mass)"
    )
    frontiers = [
        frontier.filter("mass > 0")
        .groupBy("host", "good")
        .agg(F.sum("mass").alias("mass"))
    ]
    for _ in range(steps):
        mass_per_page = (damping * col("mass") / col("total")).alias("per_page")
        outgoing = (
            frontiers[-1]
            .join(out_degrees, ["host", "good"])
            .select("host", "good", mass_per_page)
        )
        incoming = salted_join(
            edges, outgoing, ["host", "good"], hot=hot_hosts
        ).groupBy(col("next").alias("host"), "good")
        frontier = materialize_to_parquet(
            incoming.agg(F.sum(col("per_page") * col("pages")).alias("mass"))
        )
        if frontier.isEmpty():
            break
        frontiers.append(frontier)
    aggregations = expr("sum(if(good, mass, 0)) AS trust"), expr(
        "sum(if(good, 0, mass)) AS distrust"
    )
    return append_rows(*frontiers).groupBy("host").agg(*aggregations)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased `host` and the `path`. Both are empty if the URL has no `://`."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `rule` and `verdict` of the longest match for a row's host and path, or null if none matches."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}."
        )
    dotted_host = concat(lit("."), "host")
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*match_exprs, lit(None).cast("struct<rule:string,verdict:string>"))
