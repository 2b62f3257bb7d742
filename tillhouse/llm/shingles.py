"""Shingle-based near-duplicate similarity, and pairwise comparison within a bounded tile of candidates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import xxhash

from tillhouse.llm import setsketch
from tillhouse.llm.tasks import Batches, iter_chunks
from tillhouse.llm.words import (
    counts_to_offsets,
    is_run_start,
    rabin_karp,
    concat_ranges,
    split_words,
)

# Within a tile, LEFT documents are compared with RIGHT documents. Those on BOTH sides are compared with each other.
LEFT, RIGHT, BOTH = 1, 2, 3

_CHUNK_BYTES = 4 * 2**20
_PAIRS_PER_BATCH = 8192


class Candidate(NamedTuple):
    """A document in a tile. Documents with the same `label` are already in the same connected component."""

    doc_id: int
    side: int
    label: int
    n_shingles: int
    registers: bytes
    text: bytes = b""


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    Only ASCII letters are lowercased. A text with fewer words is one shingle, and one with no words matches nothing.
    `miss` bounds the false negative rate for a pair exactly at the threshold, separately for banding and screening.
    """

    words: int = 5
    threshold: float = 0.8
    miss: float = 1e-5

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    @cached_property
    def band_width(self) -> int:
        return setsketch.band_width(self.threshold, self.miss)

    @property
    def bands(self) -> int:
        return setsketch.REGISTERS // self.band_width

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def reaches(self, numerator, denominator):
        """Return whether numerator / denominator meets the threshold, using exact integer arithmetic."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[start:] for start in range(min(self.words, len(words))))),
            )
        )

    def sketch(self, batches: Batches) -> Iterator[tuple]:
        """Replace each row's last column, `text`, with the size, digest and sketch registers of its shingle set."""
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            words = split_words(pc.ascii_lower(chunk["text"]))
            widths = np.minimum(words.counts, self.words)
            counts = np.where(widths > 0, words.counts - widths + 1, 0)
            starts = concat_ranges(words.bounds[:-1], counts)
            hashes = rabin_karp(
                words.vocabulary_hashes()[0][words.codes],
                starts,
                starts + np.repeat(widths, counts),
            )
            shingle_sets = [
                doc_hashes[is_run_start(doc_hashes)]
                for doc_hashes in map(
                    np.sort, np.split(hashes, counts_to_offsets(counts)[1:-1])
                )
            ]
            passthrough_rows = zip(
                *(column.to_pylist() for column in chunk.columns[:-1])
            )
            for row, shingle_set, registers in zip(
                passthrough_rows, shingle_sets, setsketch.sketch_sets(shingle_sets)
            ):
                yield *row, len(shingle_set), xxhash.xxh3_128_digest(
                    shingle_set.tobytes()
                ), registers.tobytes()

    def screen(self, tile_key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        """Yield the tile's rows that belong to at least one candidate pair, based on their sketches."""
        for index in np.unique(
            self._likely_pairs(tile_key[0], [Candidate(*row) for row in rows])
        ):
            yield *tile_key, *rows[index]

    def confirm(self, tile_key: tuple, rows: list[tuple]) -> Iterator[tuple[int, int]]:
        """Verify candidate pairs by exact Jaccard similarity, yielding only the edges of a spanning forest."""
        docs = [Candidate(*row) for row in rows]
        parents = {doc.label: doc.label for doc in docs}

        def find_root(label: int) -> int:
            while parents[label] != label:
                parents[label] = parents[parents[label]]
                label = parents[label]
            return label

        def get_shingles(index: int) -> set[bytes]:
            return self.shingles(docs[index].text)

        left_shingles = cache(get_shingles)
        right_shingles = lru_cache(1)(get_shingles)
        for left, right in self._likely_pairs(tile_key[0], docs).tolist():
            if (left_root := find_root(docs[left].label)) != (
                right_root := find_root(docs[right].label)
            ):
                n_shared = len(left_shingles(left) & right_shingles(right))
                if self.reaches(
                    n_shared,
                    len(left_shingles(left)) + len(right_shingles(right)) - n_shared,
                ):
                    parents[right_root] = left_root
                    yield docs[left].doc_id, docs[right].doc_id

    def _likely_pairs(self, band: int, docs: list[Candidate]) -> np.ndarray:
        """Return candidate (left, right) index pairs sorted by right. A pair must share a band, but none before `band`."""
        ids, sides, labels, sizes = np.array([doc[:4] for doc in docs], np.int64).T
        registers = np.frombuffer(
            b"".join(doc.registers for doc in docs), np.uint8
        ).reshape(len(docs), -1)
        left, right = map(
            np.ravel,
            np.meshgrid(np.flatnonzero(sides & LEFT), np.flatnonzero(sides & RIGHT)),
        )
        is_eligible = (labels[left] != labels[right]) & (
            (sides[left] != BOTH) | (ids[left] < ids[right])
        )
        is_eligible &= self.reaches(
            np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        )
        pairs = np.column_stack([left, right])[is_eligible]

        banded = (
            registers[:, : self.bands * self.band_width]
            .copy()
            .view(f"V{self.band_width}")
        )
        band_codes = (
            np.unique(banded, return_inverse=True)[1]
            .reshape(banded.shape)
            .astype(np.int32)
        )
        candidate_pairs = [pairs[:0]]
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            batch = pairs[start : start + _PAIRS_PER_BATCH]
            band_matches = np.equal(*band_codes[batch.T])
            batch = batch[
                band_matches.any(axis=1) & (band_matches.argmax(axis=1) >= band)
            ]
            if len(batch):
                likelihood = setsketch.JointLikelihood(
                    *registers[batch.T], *sizes[batch.T]
                )
                candidate_pairs.append(
                    batch[likelihood.may_reach(self.threshold, self.miss)]
                )
        return np.concatenate(candidate_pairs)
