"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table shipped whole to every task.  Bookmaker lists hold a
# few hundred rows; anything beyond this joins by shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is checked with a bounded scan (``limit(max_rows + 1)``),
    so a table that has grown past the limit falls back to a shuffle join
    rather than exhausting executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
