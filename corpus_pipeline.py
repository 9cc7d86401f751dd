"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the stage before kept and returns a table that is written as Parquet and read again
before the next one, so a failed stage starts from files. All stages but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhours.llm import exact_dedup, packing, quality_rules, rule_ensemble, simhash
from workhours.llm.expressions import id_bucket
from workhours.llm.stored import stored
from workhours.llm.tokens import default_tokenizer
from workhours.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    return quality_rules.keep_good(docs)


def classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score low for quality. A fifth of the labels is never learned from, to measure with.

    The model learns from all documents in ``sf_dir``, as ``docs`` has hardly any bad ones left to learn from.
    """
    labels = read_table(spark, sf_dir, "labels").where(id_bucket(F.col("doc_id"), 5) != 0)
    return rule_ensemble.keep_good(docs, rule_ensemble.fit(read_table(spark, sf_dir, "documents"), labels))


def exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text another document with a smaller id has."""
    return exact_dedup.drop_exact_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 ids; one row per piece, with its ids."""
    return packing.pack(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality),
    ("quality classifier", classifier),
    ("exact dedup", exact),
    ("near-duplicate removal", near),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
