"""Broadcast only what has a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables with at most this many rows are shipped to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``limit`` rows.

    The count runs on the (small) dimension itself.  Past the limit the hint is left
    off and Spark plans an ordinary shuffle join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
