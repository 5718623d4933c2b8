"""Broadcast joins only behind a measured size bound.

The dimension sides the jobs join with (latest models, locations, per-symbol
summaries) are small in practice, but their size is data. ``join_small``
counts the side (bounded work: at most ``max_rows + 1`` rows are read after
the side's own plan) and broadcasts it only when the count is within the
bound; otherwise the join is left to a shuffle join, where AQE may still
switch strategy at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(side: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    return side.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(side: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(side)`` when it has at most ``max_rows`` rows, else ``side``."""
    return F.broadcast(side) if fits_broadcast(side, max_rows) else side


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    return big.join(maybe_broadcast(small, max_rows), on, how)
