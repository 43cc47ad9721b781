"""Broadcast a join side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined by shuffle instead.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`broadcast(df)` when `df` has at most `max_rows` rows, else `df` unchanged.

    The count stops at `max_rows + 1`. Beyond the bound the join falls back to
    Spark's own choice (sort-merge, or AQE's runtime broadcast).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
