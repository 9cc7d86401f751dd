"""Joins against lookup tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every executor. A code lookup of
# a few hundred bytes per row stays far below executor memory at this bound.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    Counting the lookup is one small job; beyond the bound the join falls back
    to Spark's own choice (a shuffled sort-merge or hash join), so a lookup that
    grows never exhausts executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def left_lookup(entries: DataFrame, lookup: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left equi-join on ``key``: unmatched and null keys stay once, repeated lookup keys multiply."""
    return entries.join(bounded_broadcast(lookup, max_rows), on=key, how="left")
