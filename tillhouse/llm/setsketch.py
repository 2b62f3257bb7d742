"""SetSketch: one byte per register, mergeable like HyperLogLog and locality-sensitive like MinHash.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021. Each register takes the minimum
of one exponential draw per element and stores only its quantized logarithm, floor(1 - log_b(minimum)).
"""

from __future__ import annotations

import numpy as np

REGISTERS = 256
# With this base and rate, one byte covers the minima for set cardinalities from one to about a billion.
BASE = 1.12
RATE = 20.0

_SETS_PER_BATCH = 64
_SPLITMIX64_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GRID = np.linspace(0, 1, 51)
_EPSILON = 1e-12


def sketch_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers per set of 64-bit elements. An empty set has all-zero registers."""
    minima = np.full((len(sets), REGISTERS), np.inf)
    for start in range(0, len(sets), _SETS_PER_BATCH):
        _draw_minima(
            sets[start : start + _SETS_PER_BATCH],
            minima[start : start + _SETS_PER_BATCH],
        )
    return np.clip(
        np.floor(1 - np.log(minima / (RATE * REGISTERS)) / np.log(BASE)), 0, 255
    ).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the most registers per LSH band with a false negative rate of at most `max_miss_rate` at `threshold`."""
    valid_widths = (
        width
        for width in range(1, REGISTERS + 1)
        if (1 - threshold**width) ** (REGISTERS // width) <= max_miss_rate
    )
    return max(valid_widths, default=1)


class JointLikelihood:
    """Likelihood of the Jaccard similarity of pairs of sets, given their sketches and known cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._higher = np.count_nonzero(left > right, axis=1, keepdims=True)
        self._lower = np.count_nonzero(left < right, axis=1, keepdims=True)
        self._share = (left_sizes / (left_sizes + right_sizes))[:, None]
        self._highest = (
            np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
        )[:, None]
        self._on_grid = self._log_likelihood(_GRID * self._highest)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's similarity."""
        return _GRID[self._on_grid.argmax(axis=1)] * self._highest[:, 0]

    def may_reach(self, threshold: float, min_ratio: float) -> np.ndarray:
        """Return whether a similarity of `threshold` or more is at least `min_ratio` times as likely as the estimate."""
        log_ratio = self._log_likelihood(np.minimum(threshold, self._highest))[
            :, 0
        ] - self._on_grid.max(axis=1)
        return (self.estimate() >= threshold) | (log_ratio >= np.log(min_ratio))

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        p_higher = _prob_higher_register(self._share - (1 - self._share) * similarity)
        p_lower = _prob_higher_register(1 - self._share - self._share * similarity)
        p_equal = np.maximum(1 - p_higher - p_lower, _EPSILON)
        n_equal = REGISTERS - self._higher - self._lower
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + n_equal * np.log(p_equal)
        )


def _prob_higher_register(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is the higher one, given the fraction of the union unique to it."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), _EPSILON
    )


def _draw_minima(sets: list[np.ndarray], minima: np.ndarray) -> None:
    """Update `minima` in place from one Poisson process per element, assigning each arrival to a random register.

    An element's first arrival in each register is then an independent exponential draw. Sampling stops once its
    time exceeds all minima of its set, so a large set costs about one draw per element, not one per register.
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    last_times = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_ids = np.arange(n_draws, n_draws + max(n_draws // 2, 1), dtype=np.uint64)
        bits = _splitmix64_mix(elements + draw_ids[:, None] * _SPLITMIX64_GAMMA)
        arrival_times = last_times - np.cumsum(
            np.log(((bits >> 12).view(np.int64) + 0.5) / 2**52), axis=0
        )
        registers = set_ids * REGISTERS + (bits & (REGISTERS - 1)).view(np.int64)
        np.minimum.at(minima.reshape(-1), registers.ravel(), arrival_times.ravel())
        is_active = arrival_times[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_times = arrival_times[-1][is_active]
        n_draws += len(draw_ids)


def _splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)
