"""Exact top-k inner product search with block-max pruning.

See Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning", 2024. A block is a range of
documents with its own forward index and the maximum and minimum value of each term (here, each dimension).
These give an upper bound on the score of any document in the block. Each query visits blocks in descending
order of upper bound, and stops at the first that cannot beat its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.llm.tasks import map_tables
from tillhouse.llm.words import is_run_start, concat_ranges
from tillhouse.operators.joins import get_shuffle_partitions
from tillhouse.operators.ordered import top_n_rows

_INT64_MAX = 2**63 - 1
_MAX_EXACT_DOUBLE_INT = 2**53
_BLOCKS_PER_WAVE = 64
# Keep adjacent ids in the same shard, because blocks of related documents have the tightest bounds.
_IDS_PER_CHUNK = 256
_MAX_TASKS = 100_000


class TopK(NamedTuple):
    """Top-k `scores` and index `rows` per query, best first. An out-of-range row marks an empty slot."""

    scores: np.ndarray
    rows: np.ndarray
    blocks_scored: int


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and an integer `vector`, quantizing each `embedding` component x to floor(scale * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    block: int = 32,
    shard_rows: int = 16384,
    group_rows: int = 1024,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. A query never matches its own id, and ties go to
    the lower id. Each task searches one shard of about `shard_rows` vectors for one group of about `group_rows`
    queries, so neither input has to fit in memory.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Short vectors are zero-padded, scores are clamped to the 64-bit range, and other columns are
    ignored. If either input is empty, the result is empty.
    """
    queries = materialize_to_parquet(_clean_vectors(queries))
    vectors = materialize_to_parquet(_clean_vectors(vectors))
    num_groups = max(ceil(queries.count() / group_rows), 1)
    num_shards = max(ceil(vectors.count() / shard_rows), 1)
    shard_id = pmod(xxhash64(expr(f"vec_id DIV {_IDS_PER_CHUNK}")), num_shards)
    replicated_queries = queries.select(
        "*", lit(True), pmod(xxhash64("vec_id"), num_groups), _explode_range(num_shards)
    )
    replicated_vectors = vectors.select(
        "*", lit(False), _explode_range(num_groups), shard_id
    )
    tiles = replicated_queries.union(replicated_vectors).toDF(
        "vec_id", "vector", "asks", "group", "shard"
    )

    num_tasks = max(
        min(num_groups * num_shards, _MAX_TASKS), get_shuffle_partitions(tiles)
    )
    search = partial(_search_tile, k=k, block=block)
    candidates = map_tables(
        tiles,
        ["group", "shard"],
        num_tasks,
        search,
        "query_id bigint, vec_id bigint, score bigint",
    )
    ranked = top_n_rows(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


class BlockIndex:
    """Block-max index over vectors sorted by ascending id, with `block` rows per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block: int):
        self._ids = ids
        self._vectors = vectors
        self._block = block
        block_starts = np.arange(0, len(ids), block)
        self._extremes = np.hstack(
            [
                np.maximum.reduceat(vectors, block_starts),
                np.minimum.reduceat(vectors, block_starts),
            ]
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopK:
        """Return the top `k` matches for each query.

        All queries advance together through increasingly large batches of blocks, so that queries
        visiting the same block share one matrix multiplication.
        """
        upper_bounds = _inner_products(
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]), self._extremes
        )
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        top_k = TopK(
            np.full((len(queries), k), -_INT64_MAX),
            np.full((len(queries), k), len(self._ids)),
            0,
        )
        num_visited = 0
        while True:
            block_batch = block_order[
                :, num_visited : num_visited + min(num_visited + 1, _BLOCKS_PER_WAVE)
            ]
            is_candidate = _beats_kth_best(
                np.take_along_axis(upper_bounds, block_batch, 1),
                block_batch * self._block,
                top_k,
                slice(None),
            )
            if not is_candidate.any():
                return top_k
            query_indices = np.nonzero(is_candidate)[0]
            block_indices = block_batch[is_candidate]
            top_k = _merge_top_k(
                top_k,
                list(
                    self._score(query_ids, queries, query_indices, block_indices, top_k)
                ),
                len(block_indices),
            )
            num_visited += block_batch.shape[1]

    def _score(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        query_indices: np.ndarray,
        block_indices: np.ndarray,
        top_k: TopK,
    ) -> Iterator[tuple]:
        """For each block, yield the query indices, scores and rows of matches that beat the current k-th best."""
        order = np.argsort(block_indices)
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(block_indices[order])), len(order)]
        ):
            active_queries = query_indices[order[start:end]]
            block_start = block_indices[order[start]] * self._block
            rows = np.arange(
                block_start, min(block_start + self._block, len(self._ids))
            )
            scores = _inner_products(queries[active_queries], self._vectors[rows])
            hits = np.nonzero(
                _beats_kth_best(scores, rows, top_k, active_queries)
                & (query_ids[active_queries, None] != self._ids[rows])
            )
            yield active_queries[hits[0]], scores[hits], rows[hits[1]]


def _beats_kth_best(
    scores: np.ndarray, rows: np.ndarray, top_k: TopK, query_indices: np.ndarray | slice
) -> np.ndarray:
    kth_score = top_k.scores[query_indices, -1:]
    kth_row = top_k.rows[query_indices, -1:]
    return (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))


def _merge_top_k(top_k: TopK, hits: list[tuple], blocks_scored: int) -> TopK:
    num_queries, k = top_k.scores.shape
    existing_hits = (
        np.repeat(np.arange(num_queries), k),
        top_k.scores.ravel(),
        top_k.rows.ravel(),
    )
    query_indices, scores, rows = map(np.concatenate, zip(existing_hits, *hits))
    order = np.lexsort((rows, -scores, query_indices))
    top_indices = order[
        np.flatnonzero(is_run_start(query_indices[order]))[:, None] + np.arange(k)
    ]
    return TopK(
        scores[top_indices], rows[top_indices], top_k.blocks_scored + blocks_scored
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    return (
        np.clip(products, -_INT64_MAX, _INT64_MAX)
        if products.dtype == object
        else products
    ).astype(np.int64)


def _search_tile(tile: pa.Table, k: int, block: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    matrix = _to_matrix(tile["vector"])
    top_k = BlockIndex(ids[~is_query], matrix[~is_query], block).search(
        ids[is_query], matrix[is_query], k
    )
    filled_slots = np.nonzero(top_k.rows < np.count_nonzero(~is_query))
    return pa.table(
        {
            "query_id": ids[is_query][filled_slots[0]],
            "vec_id": ids[~is_query][top_k.rows[filled_slots]],
            "score": top_k.scores[filled_slots],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a zero-padded matrix of doubles, falling back to Python ints if inner products could lose precision."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(0, lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    max_abs = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    return matrix.astype(
        float if max_abs**2 * matrix.shape[1] < _MAX_EXACT_DOUBLE_INT else object
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_vectors = typed_vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return top_n_rows(valid_vectors, ["vec_id"], [desc("vector")], 1, "number").drop(
        "number"
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
