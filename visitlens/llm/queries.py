"""Corpus jobs over a table folder: each applies one operator to the whole of its table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (byte_language, licenses, mixing, near_duplicates, packing, passage_quality, quality_rules,
                           ranked_search, repeated_passages, secret_ledger, surrogates, token_alignment)
from visitlens.llm.common import held_out, read_documents, word_count
from visitlens.session import work_dir

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# For trials; a release takes its own key from a secret store.
SURROGATE_KEY = "trial key"


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that each document gives to a mix of all sources by weight, at most three times its own."""
    docs = read_documents(spark, table_dir).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mixing.mix_sources(docs, F.col("words"), lambda s: mixing.cyclic_weights(s, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 2,048 tokens."""
    pieces = packing.token_pieces(read_documents(spark, table_dir), capacity=2048)
    return packing.pack_pieces(packing.with_digest(pieces), capacity=2048)


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which one of each stays."""
    plan = near_duplicates.Plan(shingle_words=4, percent=80)
    return near_duplicates.near_duplicates(read_documents(spark, table_dir), plan)


def line_cleaning(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measures and verdict of every document after its bad lines are removed."""
    return quality_rules.clean_documents(read_documents(spark, table_dir)).drop("clean_text")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of documents that are not held out."""
    docs = read_documents(spark, table_dir)
    labels = spark.read.parquet(f"{table_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = passage_quality.score_quality(docs, passage_quality.fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_documents(spark, table_dir)
    network = byte_language.fit_languages(docs, ~held_out(F.col("doc_id")))
    return byte_language.predict_languages(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def surrogate_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    docs = read_documents(spark, table_dir).select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return licenses.find_licenses(read_documents(spark, table_dir), licenses.known_licenses(spark))


def texts_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    cleaned = repeated_passages.remove_repeats(read_documents(spark, table_dir), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten best matches in all documents for the whole text of every twentieth."""
    return ranked_search.search(read_documents(spark, table_dir), F.col("doc_id") % 20 == 0, k=10)


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in all documents. Each call keeps a ledger of its own; a release names one that lasts."""
    ledger = os.path.join(work_dir(spark), f"secret-ledger-{uuid.uuid4().hex}")
    found = F.col("found")
    base = F.filter(found, lambda f: f["place"] <= len(secret_ledger.BASE_RULES))
    kinds = F.transform(found, lambda f: f["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in secret_ledger.BASE_RULES]
    return secret_ledger.scan_versions(read_documents(spark, table_dir).select("doc_id", "text"), ledger).select(
        "doc_id", *counts, F.sha2(secret_ledger.span_list(base), 256).alias("base_sha256"),
        secret_ledger.span_list(found).alias("spans"))


def aligned_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual each meeting is in all of them."""
    return token_alignment.align_documents(read_documents(spark, table_dir).select("doc_id", "text"))
