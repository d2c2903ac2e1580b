"""Seeded pseudo-random draws that depend only on the seed and the row's identity.

A draw is a 64-bit hash of the seed and the identifying columns, so it is the same on any cluster size,
partitioning or retry, and it runs as a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_int(seed: int, lo: int, hi: int, *identity: Column | str) -> Column:
    """An integer drawn uniformly from ``[lo, hi)`` for each row, keyed by ``identity``."""
    if hi <= lo:
        raise ValueError("hi must exceed lo")
    cols = [F.col(c) if isinstance(c, str) else c for c in identity]
    return (F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(hi - lo))).cast("int")
