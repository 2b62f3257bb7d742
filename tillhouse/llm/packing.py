"""Harmonic bin packing of tokenized documents into training sequences.

See Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985. Size class k holds segments longer than
1/(k + 1) and at most 1/k of the sequence capacity, packed exactly k per sequence. A segment's class depends
only on its length, so each partition is packed independently, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.tasks import Batches, iter_chunks, map_partitions
from tillhouse.llm.token_ids import get_cached_encoder

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_ID_BYTES = 4
_CHUNK_BYTES = 8 * 2**20
_SEQUENCES_PER_TASK = 2**32


@dataclass
class _Sequence:
    number: int
    pieces: int = 0
    tokens: int = 0


class HarmonicBins:
    """Online bin packer with one open sequence per size class. The last class packs all shorter segments next-fit."""

    def __init__(
        self, capacity: int, classes: int, slack: int, first_sequence_id: int = 0
    ):
        self._capacity = capacity
        self._classes = classes
        self._slack = slack
        self._numbers = count(first_sequence_id)
        self._open: dict[int, _Sequence] = {}

    def cut(self, n_tokens: int) -> Iterator[int]:
        """Yield a document's segment lengths, such that no segment needs more than `slack` padding tokens."""
        while n_tokens:
            slots = self._capacity // n_tokens
            fits_slot = slots >= self._classes or (
                slots and self._capacity // slots - n_tokens <= self._slack
            )
            length = n_tokens if fits_slot else self._capacity // (slots + 1)
            yield length
            n_tokens -= length

    def place(self, length: int) -> tuple[int, int]:
        """Assign a segment to a sequence and return the sequence id and the segment's offset."""
        size_class = min(self._capacity // length, self._classes)
        sequence = self._open.get(size_class)
        if (
            not sequence
            or sequence.tokens + length > self._capacity
            or sequence.pieces == size_class < self._classes
        ):
            sequence = self._open[size_class] = _Sequence(next(self._numbers))
        sequence.pieces += 1
        sequence.tokens += length
        return sequence.number, sequence.tokens - length


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    classes: int = 12,
    slack: int = 16,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most `capacity` tokens, returning one row per segment.

    Each document is encoded as the token ids of its `text` followed by `end_id`, `doc_tokens` in total. A
    segment covers `length` tokens from `start`, stored in `ids` as little-endian uint32, and is placed at
    `offset` in sequence `sequence_id`. A smaller `slack` means less padding and more splits; at `capacity`,
    only documents that overflow a sequence are split. Each task leaves at most `classes` sequences incomplete.

    The packing depends on the input partitioning and row order, which a stored table reproduces on task retry.
    Null or empty text encodes to the single token `end_id`. Every row is packed, including duplicates and null
    ids, and other columns are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    if min(capacity, classes) < 1 or slack < 0:
        raise ValueError(
            "capacity and classes must be positive, and slack must not be negative."
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def pack_partition(batches: Batches) -> Iterator[tuple]:
        bins = HarmonicBins(
            capacity,
            classes,
            slack,
            TaskContext.get().partitionId() * _SEQUENCES_PER_TASK,
        )
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            token_ids, offsets = get_cached_encoder(tokenizer_broadcast.value).encode(
                chunk["text"]
            )
            for doc_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                yield from _pieces(
                    doc_id, token_ids[start:end].tobytes() + eos_bytes, bins
                )

    return map_partitions(
        docs.select(col("doc_id").cast("bigint"), "text"),
        pack_partition,
        _PIECES_SCHEMA,
    )


def _pieces(
    doc_id: int | None, token_ids: bytes, bins: HarmonicBins
) -> Iterator[tuple]:
    n_tokens, start = len(token_ids) // _ID_BYTES, 0
    for length in bins.cut(n_tokens):
        yield doc_id, start, length, token_ids[
            _ID_BYTES * start : _ID_BYTES * (start + length)
        ], n_tokens, *bins.place(length)
        start += length
