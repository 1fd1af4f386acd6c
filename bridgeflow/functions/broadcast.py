"""Broadcast a join side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides (token lists, bridge books, target days, price grids) above this many rows (about 50 MB at 100 bytes a row) are
# left to a shuffle join instead of being copied to every executor.
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows of the (already filtered and
    projected) side, so its cost is bounded; beyond the limit Spark plans a shuffle
    join, and adaptive execution may still convert it once real sizes are known.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
