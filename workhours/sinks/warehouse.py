"""Storing models as catalog tables.

A model is written to a new version folder under its layer, and only after the
write succeeds is the catalog table pointed at it. A failed or stopped write
therefore never leaves the layer without its previous table, and a rerun simply
writes another version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhours.session import run_id, scratch_folder, warehouse_root

DEFAULT_NAMESPACE = "default"


def layer_namespace(layer: str | None) -> str:
    """Namespace of a layer: its trimmed name, or the default namespace if there is none."""
    if layer is None or not layer.strip():
        return DEFAULT_NAMESPACE
    return layer.strip()


def table_name(name: str, layer: str | None = None) -> str:
    return f"`{layer_namespace(layer)}`.`{name}`"


def point_table(spark: SparkSession, name: str, layer: str | None, path: str) -> DataFrame:
    """(Re)point catalog table ``layer.name`` at the Parquet folder ``path``."""
    ns = layer_namespace(layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")
    full = table_name(name, layer)
    if spark.catalog.tableExists(f"{ns}.{name}"):
        if spark.table(full).schema == spark.read.parquet(path).schema:  # one statement: readers never miss the table
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.catalog.refreshTable(full)
            return spark.table(full)
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(f"{ns}.{name}", path=path, source="parquet")
    return spark.table(full)


def write_version(df: DataFrame, name: str, layer: str | None = None, root: str | None = None) -> str:
    """Write ``df`` as a new version of table ``layer.name``, which still shows its old one; returns the folder."""
    base = (root or warehouse_root(df.sparkSession)).rstrip("/")
    path = f"{base}/{layer_namespace(layer)}.db/{name}/version={run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def materialize_table(df: DataFrame, name: str, layer: str | None = None, root: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``layer.name`` and return the stored table."""
    return point_table(df.sparkSession, name, layer, write_version(df, name, layer, root))


RELEASES = "release string, tables array<struct<name: string, layer: string, path: string>>, done boolean"


def release_tables(spark: SparkSession, versions: list[tuple[str, str | None, str]], root: str) -> None:
    """Make the written ``versions`` (name, layer, folder) the current ones, all together.

    The whole release is one row of a ledger below ``root``. Before it is written, every table shows its old
    version. If the run stops after it, while tables are being pointed at their new versions,
    :func:`finish_release` does the rest.
    """
    _note_release(spark, root, run_id(), versions, False)
    finish_release(spark, root)


def _note_release(spark: SparkSession, root: str, release: str, versions: list, done: bool) -> None:
    row = spark.createDataFrame([(release, versions, done)], RELEASES)
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/releases")


def finish_release(spark: SparkSession, root: str) -> None:
    """Point all tables at the versions of the last release, unless that was done."""
    try:
        releases = spark.read.schema(RELEASES).parquet(f"{root.rstrip('/')}/releases")
    except Exception as err:  # the ledger folder does not exist before the first release
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return
        raise
    last = releases.orderBy(F.desc("release"), F.desc("done")).first()
    if not last["done"]:
        for table in last["tables"]:
            point_table(spark, table["name"], table["layer"], table["path"])
        _note_release(spark, root, last["release"], last["tables"], True)


def scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the session's checkpoint folder and read back.

    For tables that several later steps read: they read only the columns they
    need, and a lost executor doesn't cost the steps before the write.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
