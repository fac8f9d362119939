"""From raw documents to packed training sequences, stage by stage.

`run(spark, table_dir)` applies the stages to the documents table. Each stage's result is
written as Parquet in the shared checkpoint folder and read again by the next, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import mixing, near_duplicates, packing, passage_quality, surrogates
from visitlens.llm.common import word_count
from visitlens.llm.queries import SOURCE_WEIGHTS, SURROGATE_KEY
from visitlens.session import work_dir

LEAST_QUALITY = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{table_dir}/labels.parquet")
    model = passage_quality.fit_quality(docs, labels)
    return passage_quality.keep_good(docs, model, LEAST_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are told apart by id and text, so a repeated id loses only its copies, and rows without an id are copies too.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.coalesce(F.md5("text"), F.lit("")).alias("text_digest"))
    found = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text"), near_duplicates.Plan(shingle_words=5, percent=80))
    copies = found.where(~F.col("kept")).select(F.col("doc_id").alias("row")).distinct()
    # Equal rows share their key, so texts move once, for both steps.
    return docs.withColumn("row", row).join(copies, "row", "left_anti").dropDuplicates(["row"]).drop("row")


def without_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def mixed_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    mixed = mixing.mix_sources(docs, word_count(F.col("text")),
                               lambda sources: mixing.cyclic_weights(sources, SOURCE_WEIGHTS))
    return mixing.repeat_rows(mixed, docs.columns)


def packed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Place all documents' tokens in sequences of 2,048: one row for each piece, with its token ids."""
    return packing.pack_tokens(packing.token_pieces(docs, 2048), 2048).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    folder = os.path.join(work_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
