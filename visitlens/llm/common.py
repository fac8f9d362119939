"""Column helpers shared by the corpus operators.

Every operator keeps what it adds apart from the caller's columns: an input
column of the same name as a result column is replaced, others pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 256


def read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/documents.parquet")


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A join key without NULLs: NULL sources form a group of their own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("~"))


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small pieces, so that few texts at a time become Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def join_heavy(rows: DataFrame, facts: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """Left join of `rows` with `facts` (one row for each key), where few keys may hold most rows.

    Keys with more than a `share`-th of all rows number fewer than `share`; their facts are
    broadcast, so their rows stay where they are. All other keys are joined by shuffle.
    `rows` is read several times and should be a checkpoint or a stored table.
    """
    total = rows.count()
    heavy = rows.groupBy(key).count().where(F.col("count") * share > total).where(F.col(key).isNotNull()).select(key)
    known = heavy.join(facts, key, "left")
    names = [*rows.columns, *[c for c in facts.columns if c != key]]
    light = rows.join(F.broadcast(heavy), key, "left_anti").join(facts, key, "left")
    return rows.join(F.broadcast(known), key).select(names).union(light.select(names))
