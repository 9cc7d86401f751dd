"""One job per text operator: each takes a session and the folder of tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workhours.llm import exact_dedup, html_extraction, language_id, language_model, packing, pieces, quality_rules, repeated_passages, rule_ensemble, simhash, token_files
from workhours.llm.expressions import id_bucket
from workhours.llm.tokens import default_tokenizer
from workhours.session import scratch_folder
from workhours.sources.tables import read_table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which document with the same text stays, and how many share the text."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def token_files_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as range-coded token files, read them back, and list where each document lies."""
    folder = scratch_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder, default_tokenizer())
    return token_files.read_token_files(spark, folder, with_ids=False)


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    return quality_rules.ledger(read_table(spark, root, "documents"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 ids."""
    return packing.pack(read_table(spark, root, "documents"), default_tokenizer(), with_ids=False)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    model = rule_ensemble.fit(docs, read_table(spark, root, "labels").where(~held_out))
    return rule_ensemble.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    held_out = id_bucket(F.col("doc_id"), 3) == 1
    network = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, counted and checked by decoding them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(read_table(spark, root, "documents"), model, with_ids=False)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a language model trained on four fifths of them."""
    docs = read_table(spark, root, "documents")
    scored = language_model.score_corpus(docs, id_bucket(F.col("doc_id"), 5) != 1)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *columns)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_extraction.extract(read_table(spark, root, "pages"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    return repeated_passages.remove_repeats(read_table(spark, root, "documents"), with_text=False)
