"""Corpus-wide passage deduplication that keeps only the first occurrence of each passage.

Each sliding window of a fixed number of words gets a Rabin-Karp hash. The windows are hash-partitioned into
partitions of bounded size, where all but the earliest occurrence are flagged as duplicates. Flagged windows
are grouped by document and merged into maximal intervals.

Each task deduplicates its own windows map-side and forwards only one of each for comparison. Even a passage
that makes up a third of the corpus is therefore sent once per chunk of text, which avoids partition skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    octet_length,
    sort_array,
)

from tillhouse.llm.storing import materialize_to_parquet
from tillhouse.llm.tasks import (
    Batches,
    iter_chunks,
    map_groups,
    map_partitions,
    iter_tuples,
)
from tillhouse.llm.window_packets import Windows, unpack_windows
from tillhouse.llm.words import WHITE_SPACE, rabin_karp, concat_ranges, split_words
from tillhouse.operators.repeating import repartition_for_explode

_CHUNK_BYTES = 4 * 2**20
_REPEATS_PER_ROW = 1024
_PARTITION_KEY = ("bucket", "slot")
_PACKETS_SCHEMA = (
    "bucket bigint, slot bigint, settled boolean, hashes binary, places binary"
)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, part_bytes: int = 6 * 2**20, fan_out: int = 4096
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_words`, `n_removed` and `removed` intervals.

    A word is removed if it lies in `window` consecutive words that also occur earlier: in a document with a
    lower id, or at an earlier offset in the same one. Whitespace in the remaining text is preserved. Intervals
    are zero-based word offsets with an exclusive `end`.

    Null text has no words and stays null. Rows with a null id pass through unchanged and are not compared.
    Rows that share an id are treated as one document: positions flagged in any of them are removed from all,
    and identical rows do not count as duplicates of each other. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    intervals = materialize_to_parquet(
        find_repeated_intervals(texts, window, part_bytes, fan_out)
    )
    joined = texts.join(intervals.hint("merge"), "doc_id", "left")
    annotated = joined.select(
        "doc_id",
        col("text").cast("binary"),
        coalesce("removed", array()).alias("removed"),
    )
    output_schema = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:int,end:int>>"
    return map_partitions(annotated, _remove_intervals, output_schema)


def find_repeated_intervals(
    texts: DataFrame, window: int, part_bytes: int, fan_out: int
) -> DataFrame:
    """Return the `removed` intervals for each `doc_id` that contains duplicate passages.

    Each partition holds the windows of about `part_bytes` of text, and a task writes to at most `fan_out`
    partitions; beyond that, a two-stage shuffle is used. Neither setting changes which windows are compared.
    Windows are considered equal if their 64-bit hashes match and a second, independent hash gives the same bucket.
    """
    texts = texts.filter("doc_id IS NOT NULL")
    n_partitions = ceil(
        (texts.select(F.sum(octet_length("text"))).first()[0] or 1) / part_bytes
    )
    partitioner = _WindowPartitioner(
        window, min(n_partitions, fan_out), ceil(n_partitions / fan_out)
    )
    # Sort for determinism, so a retried task flags the same duplicates as the failed attempt.
    packets = map_partitions(
        texts.sortWithinPartitions("doc_id", "text"),
        partitioner.deal_texts,
        _PACKETS_SCHEMA,
    )
    if partitioner.slots > 1:
        packets = map_groups(
            packets, _PARTITION_KEY, partitioner.deal_again, _PACKETS_SCHEMA
        )
    duplicate_batches = map_groups(
        packets,
        _PARTITION_KEY,
        _emit_repeats,
        "doc_ids array<bigint>, starts array<int>",
    )
    duplicates = duplicate_batches.selectExpr(
        "inline(arrays_zip(doc_ids, starts)) AS (doc_id, start)"
    )

    sorted_starts = sort_array(collect_list("start")).alias("at")
    starts_by_doc = (
        repartition_for_explode(duplicates, "doc_id")
        .groupBy("doc_id")
        .agg(sorted_starts)
    )
    first_starts = f"filter(at, (start, i) -> i = 0 OR start > at[i - 1] + {window})"
    last_starts = (
        f"filter(at, (start, i) -> i = size(at) - 1 OR at[i + 1] > start + {window})"
    )
    merged_intervals = f"zip_with({first_starts}, {last_starts}, (a, z) -> named_struct('start', a, 'end', z + {window})) AS removed"
    return starts_by_doc.selectExpr("doc_id", merged_intervals)


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partitions windows by (bucket, slot). The first stage assigns the bucket and the second assigns the slot."""

    window: int
    buckets: int
    slots: int

    def deal_texts(self, batches: Batches) -> Iterator[tuple]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            words, doc_ids = split_words(chunk["text"]), chunk["doc_id"].to_numpy()
            counts = np.maximum(words.counts - self.window + 1, 0)
            starts = concat_ranges(words.bounds[:-1], counts)
            hashes, bucket_hashes = (
                rabin_karp(vocab_hashes[words.codes], starts, starts + self.window)
                for vocab_hashes in words.vocabulary_hashes()
            )
            windows = Windows(
                hashes,
                np.repeat(doc_ids, counts),
                concat_ranges(0, counts).astype(np.int32),
            )
            is_duplicate = windows.are_repeats()
            buckets = (
                (bucket_hashes[~is_duplicate] >> 32) * self.buckets >> 32
            ).astype(np.min_scalar_type(self.buckets))
            _, slot = self._any_part(doc_ids[0])
            for bucket, bucket_windows in windows.take(~is_duplicate).split(buckets):
                yield bucket, slot, False, *bucket_windows.packed()
            yield from self._settled(windows.take(is_duplicate))

    def deal_again(self, partition_key: tuple, packets: list[tuple]) -> Iterator[tuple]:
        windows, is_duplicate = _flag_repeated_windows(packets)
        slots = ((windows.hashes[~is_duplicate] >> 32) * self.slots >> 32).astype(
            np.min_scalar_type(self.slots)
        )
        for slot, slot_windows in windows.take(~is_duplicate).split(slots):
            yield partition_key[0], slot, False, *slot_windows.packed()
        yield from self._settled(windows.take(is_duplicate))

    def _settled(self, duplicates: Windows) -> Iterator[tuple]:
        """Emit confirmed duplicates to an arbitrary partition, since they need no further comparison."""
        if len(duplicates.hashes):
            yield *self._any_part(duplicates.doc_ids.sum()), True, *duplicates.packed()

    def _any_part(self, seed: np.int64) -> list[int]:
        return (
            np.random.default_rng(abs(int(seed)))
            .integers([self.buckets, self.slots])
            .tolist()
        )


def _flag_repeated_windows(packets: list[tuple]) -> tuple[Windows, np.ndarray]:
    """Unpack a partition's windows and return them with a boolean mask of the duplicates."""
    windows = unpack_windows(packet[1:] for packet in packets)
    already_flagged = np.repeat(
        [packet[0] for packet in packets], [len(packet[1]) // 8 for packet in packets]
    )
    return windows, already_flagged | windows.are_repeats()


def _emit_repeats(_: tuple, packets: list[tuple]) -> Iterator[tuple]:
    windows, is_duplicate = _flag_repeated_windows(packets)
    _, doc_ids, starts = windows.take(is_duplicate)
    for offset in range(0, len(starts), _REPEATS_PER_ROW):
        yield doc_ids[offset : offset + _REPEATS_PER_ROW], starts[
            offset : offset + _REPEATS_PER_ROW
        ]


def _remove_intervals(batches: Batches) -> Iterator[tuple]:
    for doc_id, text, intervals in iter_tuples(batches):
        is_space = _IS_SPACE[np.frombuffer(b" " + (text or b""), np.uint8)]
        word_offsets = np.flatnonzero(is_space[:-1] > is_space[1:])
        n_words = len(word_offsets)
        removed = [
            (span["start"], min(span["end"], n_words))
            for span in intervals
            if span["start"] < n_words
        ]
        if removed:
            boundaries = [
                0,
                *np.append(word_offsets, len(text))[np.ravel(removed)],
                len(text),
            ]
            text = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        yield doc_id, text, n_words, sum(end - start for start, end in removed), removed
