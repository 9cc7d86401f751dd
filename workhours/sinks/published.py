"""Publishing tables as plain Parquet at fixed places, for readers outside the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from workhours.sinks.warehouse import scratch_table


def sink_parquet(df: DataFrame, place: str, stored: bool = False) -> DataFrame:
    """Replace the edition at ``place`` by ``df``, whatever that edition's size and columns, and return what lies there.

    The new edition is worked out and stored beside it first, so a failure there leaves the old edition alone, and
    ``df`` may read from ``place``. That copy is left out if ``df`` is ``stored``: a table read back from files elsewhere,
    with nothing left to work out. A place that holds anything but Parquet files is refused.
    """
    spark = df.sparkSession
    edition = df if stored else scratch_table(df, "edition")
    _refuse_other_files(df, place)
    edition.write.mode("overwrite").parquet(place)
    return spark.read.parquet(place)


def _refuse_other_files(df: DataFrame, place: str) -> None:
    """Raise if ``place`` holds files that no Parquet writer made."""
    files = df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        other = files.load(place).select("path").where("path not like '%.parquet'").first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return
        raise
    if other:
        raise ValueError(f"{place} holds {other['path']}, which is no Parquet file; publish to a place of its own")
