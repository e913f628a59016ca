"""Joins of a large table to a code list, broadcast only behind a size check.

Port and country lists are small and fixed in size, so broadcasting them
saves shuffling the arrivals. The check makes that an explicit, proven
bound: if a list ever grows past it, the join falls back to a shuffle join,
which AQE can still convert or split at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest code list, in rows, that is shipped to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
