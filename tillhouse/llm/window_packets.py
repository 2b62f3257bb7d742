"""Batches of hashed word windows and their compact serialization for shuffles.

Storing each window as a row would take about 20 bytes, three times the size of the text it represents. In a
packet, a window takes 8 bytes for its hash and one or two for its position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from tillhouse.llm.words import is_run_start


class Windows(NamedTuple):
    """Parallel arrays of each window's hash, document id and starting word offset."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def take(self, selector: np.ndarray) -> Windows:
        return Windows(*(values[selector] for values in self))

    def are_repeats(self) -> np.ndarray:
        """Flag duplicate windows: every occurrence of a hash after the first, ordered by document id and offset."""
        order = np.argsort(self.hashes)
        is_group_start = is_run_start(self.hashes[order])
        non_unique_indices = order[~(is_group_start & np.roll(is_group_start, -1))]
        hashes, doc_ids, starts = self.take(non_unique_indices)
        is_group_start = is_run_start(hashes)
        group_offsets = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        is_later_doc = doc_ids > np.minimum.reduceat(doc_ids, group_offsets)[group_ids]
        first_start = np.minimum.reduceat(
            np.where(is_later_doc, np.iinfo(starts.dtype).max, starts), group_offsets
        )[group_ids]
        is_duplicate = np.zeros(len(self.hashes), bool)
        is_duplicate[non_unique_indices] = is_later_doc | (starts > first_start)
        return is_duplicate

    def split(self, partition_ids: np.ndarray) -> Iterator[tuple[int, Windows]]:
        """Yield each partition id with its windows, preserving their order."""
        order = np.argsort(partition_ids, kind="stable")
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(partition_ids[order])), len(order)]
        ):
            yield int(partition_ids[order[start]]), self.take(order[start:end])

    def packed(self) -> tuple[bytes, bytes]:
        """Serialize to raw hashes and delta-encoded, compressed positions."""
        run_offsets = np.flatnonzero(is_run_start(self.doc_ids))
        deltas = np.diff(self.starts, prepend=0)
        deltas[run_offsets] = self.starts[run_offsets]
        encoded = np.concatenate(
            [
                deltas,
                np.diff(self.doc_ids[run_offsets], prepend=0),
                np.diff(run_offsets, append=len(deltas)),
            ]
        )
        # Group bytes by significance (byte shuffle) so that the high-order bytes form long runs of zeros.
        byte_planes = encoded.astype("<i8").view(np.uint8).reshape(-1, 8).T
        return self.hashes.astype("<u8").tobytes(), zstandard.compress(
            byte_planes.tobytes(), 1
        )


def unpack_windows(packets: Iterable[tuple[bytes, bytes]]) -> Windows:
    """Deserialize one or more packets and concatenate their windows."""
    return Windows(*map(np.concatenate, zip(*(_unpack(*packet) for packet in packets))))


def _unpack(packed_hashes: bytes, packed_positions: bytes) -> Windows:
    hashes = np.frombuffer(packed_hashes, "<u8")
    encoded = (
        np.frombuffer(zstandard.decompress(packed_positions), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .ravel()
    )
    deltas, (doc_id_deltas, run_lengths) = encoded[: len(hashes)], encoded[
        len(hashes) :
    ].reshape(2, -1)
    prefix_sums = np.cumsum(deltas)
    run_bases = (prefix_sums - deltas)[np.cumsum(run_lengths) - run_lengths]
    starts = (prefix_sums - np.repeat(run_bases, run_lengths)).astype(np.int32)
    return Windows(hashes, np.repeat(np.cumsum(doc_id_deltas), run_lengths), starts)
