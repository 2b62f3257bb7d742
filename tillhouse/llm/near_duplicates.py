"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded SetSketch registers.

Documents with identical shingle sets are deduplicated first. Documents that match on a band of registers share
a bucket, and each bucket is resolved in two steps, neither of which materializes its pairs:

1. Every member is compared with the bucket's centre, its most central member. This connects a group of near
   duplicates of any size at linear cost.
2. A bucket that still has unconnected members is split into a main group and outsiders. Outsiders are compared
   with each other and with the main group, one pair of blocks (a tile) per task, so no edge is missed. Main group
   members are not compared with each other, and are included once regardless of how many buckets they share.

In both steps, pairs are prefiltered by likelihood using the sketches, and text is fetched only for those that pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.shingles import BOTH, LEFT, RIGHT, ShingleSimilarity
from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.llm.tasks import map_groups, map_partitions
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import find_hot_keys, salted_join
from tillhouse.operators.ordered import top_n_rows

_BLOCK_SHINGLES = 250_000
_SKETCHES_SCHEMA = (
    "doc_id bigint, variant bigint, n_shingles bigint, digest binary, registers binary"
)
_TILE_KEY = ("band", "bucket", "low", "high")
_SCREENED_SCHEMA = (
    "band int, bucket bigint, low bigint, high bigint, "
    "doc_id bigint, side int, label bigint, n_shingles bigint, registers binary"
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_docs: int = 512,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (the lowest id in its component) and a `kept` flag.

    Edges are verified against the actual shingles. A text that is null or has no words has no shingles and forms
    its own component. Rows that share an id are deduplicated, keeping the text with the lowest hash. Rows with a
    null id are dropped, and other columns are ignored. `block_docs` controls task size and does not affect the result.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS variant", "text"
    )
    sketches = materialize_to_parquet(
        _deduplicate_by_id(map_partitions(texts, similarity.sketch, _SKETCHES_SCHEMA))
    )

    non_empty = sketches.filter("n_shingles > 0")
    exact_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    exact_groups = materialize_to_parquet(exact_groups.filter("copies > 1"))
    exact_duplicates = salted_join(
        non_empty,
        exact_groups,
        ["digest"],
        hot=find_hot_keys(exact_groups, "digest", "copies"),
    )
    exact_duplicates = materialize_to_parquet(
        exact_duplicates.filter("doc_id != first").select("doc_id", "first")
    )

    edges = _find_duplicate_edges(
        non_empty.join(exact_duplicates, "doc_id", "left_anti"),
        texts,
        similarity,
        block_docs,
    )
    nodes = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
        "node", coalesce("first", "doc_id")
    )
    components = connected_components(edges, "one", "other")
    doc_components = salted_join(
        nodes,
        components,
        ["node"],
        "left",
        find_hot_keys(exact_groups, "first", "copies"),
    )
    component_id = coalesce("component", "node").alias("component_id")
    return doc_components.select("doc_id", "n_shingles", component_id).withColumn(
        "kept", expr("doc_id = component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group, with all columns. Rows with a null id are all kept."""
    duplicate_ids = materialize_to_parquet(
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "xxhash64(text) AS variant", "struct(*) AS row"
    )
    deduplicated = _deduplicate_by_id(keyed_docs).join(
        duplicate_ids.hint("merge"), "doc_id", "left_anti"
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return top_n_rows(df, ["doc_id"], ["variant"], 1, "number").drop(
        "variant", "number"
    )


def _find_duplicate_edges(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    block_docs: int,
) -> DataFrame:
    """Return verified edges (`one`, `other`) that connect all near duplicates found by LSH banding."""
    width = similarity.band_width
    banded = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    ).selectExpr(
        f"xxhash64(band, substring(registers, band * {width} + 1, {width})) AS bucket",
        "band",
        "doc_id",
        "n_shingles",
    )
    num_blocks = _block_count(count("*"), F.sum("n_shingles"), block_docs).alias(
        "blocks"
    )
    buckets = materialize_to_parquet(
        banded.groupBy("bucket")
        .agg(count("*").alias("size"), num_blocks)
        .filter("size > 1")
    )
    hot_buckets = find_hot_keys(buckets, "bucket", "size")
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    members = materialize_to_parquet(
        salted_join(banded, buckets, ["bucket"], hot=hot_buckets).withColumn(
            "centrality", centrality
        )
    )

    candidate_sketches = sketches.join(
        members.select("doc_id").distinct(), "doc_id"
    ).select("doc_id", "n_shingles", "registers")
    candidates = materialize_to_parquet(
        _deduplicate_by_id(texts).join(candidate_sketches, "doc_id")
    )

    def find_verified_edges(tiles: DataFrame) -> DataFrame:
        with_sketches = tiles.join(candidates, "doc_id").select(
            *_TILE_KEY, "doc_id", "side", "label", "n_shingles", "registers"
        )
        screened = map_groups(
            with_sketches, _TILE_KEY, similarity.screen, _SCREENED_SCHEMA
        )
        with_text = screened.join(
            candidates.select("doc_id", col("text").cast("binary")), "doc_id"
        )
        return materialize_to_parquet(
            map_groups(
                with_text, _TILE_KEY, similarity.confirm, "one bigint, other bigint"
            )
        )

    centre_edges = find_verified_edges(_star_tiles(members, hot_buckets, similarity))
    unresolved = materialize_to_parquet(
        _filter_unresolved_buckets(
            _label_members(members, centre_edges), hot_buckets, block_docs
        )
    )
    return centre_edges.union(
        find_verified_edges(
            _outsider_tiles(unresolved).union(_main_group_tiles(unresolved, block_docs))
        )
    )


def _block_count(num_docs: Column, num_shingles: Column, block_docs: int) -> Column:
    return ceil(greatest(num_docs / block_docs, num_shingles / _BLOCK_SHINGLES))


def _block(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))


def _star_tiles(
    members: DataFrame, hot_buckets: list, similarity: ShingleSimilarity
) -> DataFrame:
    """Pair each centre with each block of similarly sized documents that share one of its buckets."""
    centre = F.max(struct("centrality", "doc_id", "n_shingles"))
    centres = members.groupBy("bucket").agg(
        centre.doc_id.alias("centre"), centre.n_shingles.alias("centre_shingles")
    )
    size_cols = "n_shingles", "centre_shingles"
    neighbours = salted_join(members, centres, ["bucket"], hot=hot_buckets).filter(
        "doc_id != centre"
    )
    blocked = (
        neighbours.filter(similarity.reaches(least(*size_cols), greatest(*size_cols)))
        .groupBy("centre", "doc_id")
        .agg(_block(F.max("blocks")).alias("block"))
    )
    sides = f"stack(2, centre, {LEFT}, centre, doc_id, {RIGHT}, doc_id) AS (doc_id, side, label)"
    return blocked.selectExpr(
        "0 AS band", "centre AS bucket", "block AS low", "block AS high", sides
    ).distinct()


def _label_members(members: DataFrame, centre_edges: DataFrame) -> DataFrame:
    """Set each member's `label` to the most central document it is linked to, or to its own id if there is none."""
    centralities = members.selectExpr("doc_id AS one", "centrality").distinct()
    scored_edges = salted_join(
        centre_edges, centralities, ["one"], hot=find_hot_keys(centre_edges, "one")
    )
    labels = scored_edges.groupBy(col("other").alias("doc_id")).agg(
        expr("max(struct(centrality, one)).one AS label")
    )
    # Skip buckets of two: their only pair includes the centre, so it has already been checked.
    joined = members.filter("size > 2").join(labels, "doc_id", "left")
    return materialize_to_parquet(
        joined.selectExpr(
            "band", "bucket", "doc_id", "n_shingles", "coalesce(label, doc_id) AS label"
        )
    )


def _filter_unresolved_buckets(
    labelled: DataFrame, hot_buckets: list, block_docs: int
) -> DataFrame:
    """Keep members of buckets with multiple `labels`, adding the `main` label and the number of outsider `blocks`."""
    groups = labelled.groupBy("bucket", "label").agg(
        count("*").alias("docs"), F.sum("n_shingles").alias("shingles")
    )
    main_group = F.max(struct("docs", "label", "shingles"))
    num_blocks = _block_count(
        F.sum("docs") - main_group.docs,
        F.sum("shingles") - main_group.shingles,
        block_docs,
    ).alias("blocks")
    buckets = groups.groupBy("bucket").agg(
        count("*").alias("labels"), main_group.label.alias("main"), num_blocks
    )
    return salted_join(
        labelled, buckets.filter("labels > 1"), ["bucket"], hot=hot_buckets
    )


def _outsider_tiles(unresolved: DataFrame) -> DataFrame:
    """Pair each block of a bucket's outsiders with itself and with every other outsider block in the bucket."""
    outsiders = unresolved.filter("label != main AND labels > 2")
    block_pairs = outsiders.withColumn("own", _block("blocks")).withColumn(
        "met", _explode_blocks(col("blocks"))
    )
    side = f"CASE WHEN own < met THEN {LEFT} WHEN own > met THEN {RIGHT} ELSE {BOTH} END AS side"
    block_exprs = "least(own, met) AS low", "greatest(own, met) AS high"
    return block_pairs.selectExpr(
        "band", "bucket", *block_exprs, "doc_id", side, "label"
    )


def _main_group_tiles(unresolved: DataFrame, block_docs: int) -> DataFrame:
    """Pair each block of a main group with each block of outsiders from all of its buckets."""
    docs = unresolved.selectExpr(
        "main", "label = main AS inside", "doc_id", "n_shingles", "label"
    ).distinct()
    in_main_group = col("inside")
    block_counts = docs.groupBy("main").agg(
        *(
            _block_count(
                count_if(condition),
                F.sum(when(condition, col("n_shingles"))),
                block_docs,
            ).alias(name)
            for name, condition in (("inner", in_main_group), ("outer", ~in_main_group))
        )
    )
    with_block_counts = salted_join(
        docs, block_counts, ["main"], hot=find_hot_keys(unresolved, "main")
    )
    own_block = _block(expr("if(inside, inner, outer)"))
    paired_block = _explode_blocks(expr("if(inside, outer, inner)"))
    block_pairs = with_block_counts.withColumn("own", own_block).withColumn(
        "met", paired_block
    )
    tile_key = "0", "main", "if(inside, own, met)", "if(inside, met, own)"
    return block_pairs.selectExpr(
        *tile_key, "doc_id", f"if(inside, {LEFT}, {RIGHT})", "label"
    )
