"""Running a function over the batches of a table in Spark's Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_shared: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that they need no installed copy."""
    context = spark.sparkContext
    if context.applicationId in _shared:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="code-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shared.add(context.applicationId)


def map_batches(table: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` for functions that use modules of this package."""
    share_code(table.sparkSession)
    return table.mapInPandas(run, schema)


def map_arrow(table: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` for functions that use modules of this package; ids keep their type, nulls included."""
    share_code(table.sparkSession)
    return table.mapInArrow(run, schema)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` as a long and ``text`` as UTF-8 bytes, empty where null; other columns are left out."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
