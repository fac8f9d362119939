"""Session settings the jobs rely on, and the shared work folder.

Jobs write models, checkpoints and output tables under the folder named by
`spark.checkpoint.dir`, which a cluster points at shared storage. Only when a
local session has no such setting (a test run) does the library create a fresh
local folder, record it under `visitlens.local.work.dir` and make it the
context's checkpoint folder (`spark.checkpoint.dir` itself cannot be set on a
running session). On a cluster a missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_KEY = "spark.checkpoint.dir"
LOCAL_WORK_KEY = "visitlens.local.work.dir"
STORE_KEY = "visitlens.store.dir"
# Bumped when the layout of stored models, stream state or written tables changes,
# so a new release never restarts from state written by an incompatible one.
STORE_LAYOUT = "layout4"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, models and written tables."""
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.conf.get(LOCAL_WORK_KEY, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="visitlens-")
        spark.conf.set(LOCAL_WORK_KEY, path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def store_dir(spark: SparkSession) -> str:
    """Root of the model store and of written result tables."""
    path = spark.conf.get(STORE_KEY, None) or os.path.join(work_dir(spark), "visitlens_store")
    return os.path.join(path, STORE_LAYOUT)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder: cuts lineage and survives lost executors."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(jobs: list[Callable[[], T]], most: int = 4) -> list[T]:
    """Results of independent jobs in their order; up to `most` run at once, so short stages leave no core idle."""
    with ThreadPool(max(1, min(most, len(jobs)))) as pool:
        return pool.map(lambda job: job(), jobs, chunksize=1)


def build_session(app_name: str = "visitlens", master: str | None = None, cores: int = 8) -> SparkSession:
    """Session for command-line runs. On a cluster the master and resources come from spark-submit."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master).config("spark.sql.shuffle.partitions", str(cores))
    return builder.getOrCreate()
