"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a join side is broadcast (a few tens of MB of short keys).
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a large side.
    Beyond the bound the join stays a shuffle join, where adaptive execution splits skewed
    partitions (a hot key on the other side) at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
