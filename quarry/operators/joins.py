"""Join helpers that broadcast only inputs of a proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side that may be shipped to every executor: its rows, and the bytes of its values as JSON.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes, reading no more than ``max_rows + 1`` rows."""
    values = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    sizes = df.select(F.octet_length(values).alias("bytes")).limit(max_rows + 1)
    rows, size = sizes.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is proven to have at most ``max_rows`` rows, none of them huge.

    Beyond the bound the frame is returned unhinted, so the join falls back to a shuffle join (which
    adaptive execution may still turn into a broadcast from the actual shuffle sizes).
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
