"""Publishing the finished models for readers outside the catalog, with control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhours.sinks.published import sink_parquet


def control_totals(name: str, published: DataFrame) -> DataFrame:
    """One row on a published model: model, rows, first and last week, and hours, null where it has none."""
    hours = next((c for c in ("hours", "total_hours") if c in published.columns), None)
    week = F.col("week_date") if "week_date" in published.columns else F.lit(None).cast("date")
    return published.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(week).alias("first_week"),
        F.max(week).alias("last_week"),
        F.sum(F.col(hours) if hours else F.lit(None).cast("decimal(18,2)")).cast("decimal(38,2)").alias("hours"),
    ).select(F.lit(name).alias("model"), "*")


def publish(editions: dict[str, DataFrame], root: str, stored: bool = False) -> DataFrame:
    """Put each model at its fixed place ``<root>/<model>`` and return the totals of the files now lying there.

    ``stored`` says that all editions are tables read back from files outside ``root`` (see :func:`sink_parquet`).
    """
    published = {name: sink_parquet(df, f"{root.rstrip('/')}/{name}", stored) for name, df in editions.items()}
    return reduce(DataFrame.unionByName, [control_totals(name, df) for name, df in published.items()])
