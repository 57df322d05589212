"""Seeded pseudo-random values hashed from row content.

A value depends only on the seed and the row's own columns, never on the
partitioning or arrival order, so recomputing a lost partition (or running
on a different cluster size) reproduces exactly the same draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *cols)


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double strictly inside (0, 1), from the seed and columns."""
    h = seeded_hash(seed, *cols)
    return (F.pmod(h, F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def seeded_below(seed: int, bound: Column, *cols: Column | str) -> Column:
    """A uniform whole number in ``[0, bound)`` for a positive ``bound``."""
    return F.pmod(seeded_hash(seed, *cols), bound)
