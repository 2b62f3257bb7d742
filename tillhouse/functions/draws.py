"""Deterministic pseudorandom values derived from a hash of each row's key.

`rand()` depends on partitioning, so a retried task could produce different values than the failed
attempt. Hashing a seed, a salt and the row's key gives the same result wherever it is computed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class RandomDraws:
    """Generates random values for rows keyed by the `identity` columns. Each salt gives an independent draw."""

    seed: int
    identity: Sequence[str]

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        row_hash = xxhash64(lit(self.seed).cast("bigint"), lit(salt), *self.identity)
        return shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def ticket(self, salt: str) -> Column:
        """Return a random sort key: a uniform `draw`, followed by the `identity` columns as a tiebreaker."""
        return struct(self.uniform(salt).alias("draw"), *self.identity)

    def whole_number(self, salt: str, low: int | Column, high: int | Column) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        return floor(self.uniform(salt) * (high - low + 1)) + low

    def hundredths(self, salt: str, low: Decimal, high: Decimal) -> Column:
        """Return a random decimal with two decimal places between `low` and `high`, inclusive."""
        return self.whole_number(salt, int(low * 100), int(high * 100)) * Decimal(
            "0.01"
        )

    def sometimes(self, salt: str, probabilities: Mapping[object, float]) -> Column:
        """Return each value with its given probability, or null with the remaining probability."""
        draw = self.uniform(salt)
        return coalesce(
            *(
                when(draw < threshold, value)
                for value, threshold in zip(
                    probabilities, accumulate(probabilities.values())
                )
            )
        )

    def one_of(self, salt: str, weights: Mapping[object, float]) -> Column:
        """Choose a value with probability proportional to its weight."""
        total_weight = sum(weights.values())
        probabilities = {
            value: weight / total_weight for value, weight in weights.items()
        }
        return coalesce(self.sometimes(salt, probabilities), lit(list(weights)[-1]))
