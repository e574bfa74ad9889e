"""Deterministic, hash-based random value generation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@dataclass(frozen=True)
class SeededRandom:
    """Generate random values that depend only on the seed, the row's key and a stream name.

    Unlike ``rand()``, they are stable across repartitioning and task retries. Different streams are independent.
    """

    key: Column | str
    seed: int = DEFAULT_SEED

    def bits(self, stream: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(F.lit(f"{self.seed}:{stream}"), self.key)

    def uniform(self, stream: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from ``[low, high)``."""
        return (
            F.shiftrightunsigned(self.bits(stream), 16) * ((high - low) / 2.0**48) + low
        )

    def integer(self, stream: str, low: int, high: Column | int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(stream), F.lit(high - low + 1)) + low

    def normal(
        self, stream: str, mean: Column | float = 0.0, stddev: Column | float = 1.0
    ) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(self.exponential(f"{stream}.radius", 2.0))
        return (
            radius * F.cos(self.uniform(f"{stream}.angle", 0.0, math.tau)) * stddev
            + mean
        )

    def exponential(self, stream: str, mean: Column | float = 1.0) -> Column:
        """Sample from an exponential distribution."""
        return -F.log1p(-self.uniform(stream)) * mean

    def choice(
        self, stream: str, values: Sequence, weights: Sequence[float] | None = None
    ) -> Column:
        """Sample one of ``values``, which may include None, uniformly or according to ``weights``."""
        if weights is None:
            index = self.integer(stream, 0, len(values) - 1)
        else:
            sample = self.uniform(stream, 0.0, sum(weights))
            index = sum(
                ((sample >= bound).cast("int") for bound in accumulate(weights[:-1])),
                F.lit(0),
            )
        return F.get(F.lit(list(values)), index.cast("int"))
