"""The pipeline's stages, each on what the one before kept."""

import corpus_pipeline
from llm.helpers import ROWS, documents
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
        now = {r.doc_id for r in docs.collect()}
        assert now <= left and len(now) > 0.5 * len(left), name
        left = now
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == left


def test_stages_take_awkward_rows(spark, data_dir):
    for rows in (ROWS, []):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, documents(spark, rows), f"{data_dir}/sf0.001").count()


def test_classifier_drops_bad_documents_that_pass_the_rules(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = corpus_pipeline.quality(spark, spark.read.parquet(f"{root}/documents.parquet"), root)
    # Made up for the test: the first words of good texts, each said five times in a row.
    stutter = F.concat_ws(" ", F.flatten(F.transform(F.slice(F.split("text", " "), 1, 10), lambda w: F.array_repeat(w, 5))))
    bad = docs.orderBy("doc_id").limit(20).withColumns({"doc_id": -F.col("doc_id") - 1, "text": stutter})
    bad = corpus_pipeline.quality(spark, bad, root)
    assert bad.count() > 5
    left = corpus_pipeline.classifier(spark, docs.unionByName(bad), root)
    assert left.where("doc_id < 0").count() == 0
    assert left.count() > 0.95 * docs.count()
