"""Seeded random draws keyed by a row identifier.

A draw depends only on (seed, key), never on partitioning, row order or a
task's position, so a recomputed partition (after an executor is lost) or a
repartitioned input gives exactly the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_MINUS_53 = 2.0 ** -53


def uniform(seed: int, *keys: Column, stream: int = 0) -> Column:
    """Uniform double in [0, 1) from a 64-bit hash of seed, stream and keys."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(stream)), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(_TWO_POW_MINUS_53)


def standard_normal(seed: int, *keys: Column) -> Column:
    """Standard normal double by the Box-Muller transform of two draws."""
    u1 = uniform(seed, *keys, stream=1)
    u2 = uniform(seed, *keys, stream=2)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
