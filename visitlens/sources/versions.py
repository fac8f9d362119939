"""Append-only versions: replace a named output without deleting the old one.

A save writes into a fresh version folder and then appends one row to a small
catalog table; readers take the latest catalog row of a name. Nothing is ever
removed, a half-written version is never visible (its catalog row comes last),
and a rerun "replaces" by adding a newer version.

Per-batch logs written by streams use the same idea: each write appends its
rows tagged with the batch id and a fresh attempt id, and readers keep one
attempt per batch, so a replayed batch neither deletes nor double counts.
"""

from __future__ import annotations

import os
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG = "_catalog"

_clock = threading.Lock()
_publishing = threading.Lock()
_last_ns = 0


def new_version() -> str:
    """Sortable, unique version id: nanoseconds since 1970 and a random suffix.

    Ids made by one process strictly increase, even within one clock tick, so a
    later save always sorts after an earlier one.
    """
    global _last_ns
    with _clock:
        _last_ns = max(time.time_ns(), _last_ns + 1)
        stamp = _last_ns
    return f"{stamp:020d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path is there, in whatever file system it names."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()).exists(place)


def version_path(root: str, version: str) -> str:
    return os.path.join(root, f"version={version}")


def commit_version(spark: SparkSession, root: str, name: str, version: str) -> None:
    """Publish `version` as the current one of `name` under `root`."""
    with _publishing:  # writers that append to one folder at once remove each other's unfinished files
        spark.createDataFrame([(name, version)], "name string, version string").coalesce(1).write.mode(
            "append"
        ).parquet(os.path.join(root, CATALOG))


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version of `name`, or None when there is none."""
    if not path_exists(spark, os.path.join(root, CATALOG)):  # nothing was ever saved here
        return None
    catalog = spark.read.parquet(os.path.join(root, CATALOG))
    row = catalog.where(F.col("name") == name).agg(F.max("version")).first()
    return row[0] if row else None


def append_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch's rows, tagged with the batch id and a fresh attempt id."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .withColumn("attempt", F.lit(new_version()))
        .write.mode("append")
        .parquet(path)
    )


def one_attempt_per_batch(log: DataFrame) -> DataFrame:
    """Rows of the latest attempt of each batch id (replays wrote earlier attempts too)."""
    attempts = log.select("batch_id", "attempt").distinct()
    latest = attempts.groupBy("batch_id").agg(F.max("attempt").alias("latest"))
    stale = attempts.join(latest, "batch_id").where("attempt < latest").drop("latest")
    # Only replays leave stale attempts. Leaving those out keeps the log where it is; choosing
    # the latest by a shuffled join would send all rows of a batch to one task.
    return log.join(F.broadcast(stale), ["batch_id", "attempt"], "left_anti")
