"""Readers for the landed tables: the conformed export rows, the file list and the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("export_rows", "export_files", "project_codes", "task_codes")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def export_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_rows")


def export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_files")


def project_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "project_codes")


def task_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_codes")


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "events")
