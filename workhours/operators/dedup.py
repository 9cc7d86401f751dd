"""Keep one preferred row per key.

The plan is a ``row_number() == 1`` filter over a window on the key. Spark
turns it into a ``WindowGroupLimit`` on both sides of the shuffle, so each map
task already reduces every key to its single best row before anything is
exchanged: a key holding a third of all rows costs one row per map task in
the shuffle, not a third of the data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preferred_order(spec) -> list[Column]:
    """Sort columns for ``spec``: (column, "desc"|"asc") pairs, nulls always last."""
    out = []
    for c, direction in spec:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out


def keep_preferred(df: DataFrame, keys, order: list[Column], rank_col: str = "_pick") -> DataFrame:
    """Rows of ``df`` that come first in ``order`` within their key; null keys group together."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)
