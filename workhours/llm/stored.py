"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from workhours.session import scratch_folder


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so a lost executor costs only its own tasks, and nothing above the
    write runs twice. The folder is new for every call; whoever owns the checkpoint folder decides how
    long it is kept.
    """
    folder = scratch_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
