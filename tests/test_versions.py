"""Append-only outputs: a newer save wins on read, replayed stream batches count once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from visitlens.session import side_by_side
from visitlens.sources.versions import (
    append_batch, commit_version, latest_version, new_version, one_attempt_per_batch, version_path,
)


def test_latest_committed_version_wins(spark, tmp_path):
    root = str(tmp_path / "outputs")
    assert latest_version(spark, root, "target_list") is None
    first, second = new_version(), new_version()
    assert first < second
    commit_version(spark, root, "target_list", first)
    commit_version(spark, root, "other", "0")
    commit_version(spark, root, "target_list", second)
    assert latest_version(spark, root, "target_list") == second
    assert latest_version(spark, root, "other") == "0"
    assert version_path(root, second).startswith(root)


def test_uncommitted_version_is_not_read(spark, tmp_path):
    root = str(tmp_path / "outputs")
    committed = new_version()
    spark.range(3).write.parquet(version_path(root, committed))
    commit_version(spark, root, "t", committed)
    # written but never committed, as after a crash before the catalog row
    spark.range(5).write.parquet(version_path(root, new_version()))
    assert latest_version(spark, root, "t") == committed
    assert spark.read.parquet(version_path(root, latest_version(spark, root, "t"))).count() == 3


def test_replayed_batch_is_read_once(spark, tmp_path):
    path = str(tmp_path / "log")
    append_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), path, 0)
    append_batch(spark.createDataFrame([("a", 5)], "k string, n long"), path, 1)
    # the replay of batch 1 wrote different rows; only its latest attempt counts
    append_batch(spark.createDataFrame([("a", 7), ("c", 1)], "k string, n long"), path, 1)
    rows = one_attempt_per_batch(spark.read.parquet(path)).select("k", "n", "batch_id").collect()
    assert sorted(map(tuple, rows)) == [("a", 1, 0), ("a", 7, 1), ("b", 2, 0), ("c", 1, 1)]


def test_names_published_at_once_all_stay(spark, tmp_path):
    names = [f"model_{i}" for i in range(12)]
    side_by_side([partial(commit_version, spark, str(tmp_path), name, f"v_{name}") for name in names])
    assert [latest_version(spark, str(tmp_path), name) for name in names] == [f"v_{name}" for name in names]


def test_reading_a_log_leaves_its_rows_in_place(spark, tmp_path):
    path = str(tmp_path / "log")
    append_batch(spark.range(0, 4000, numPartitions=4), path, 0)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a log too large to broadcast
    try:
        log = spark.read.parquet(path)
        shares = one_attempt_per_batch(log).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(threshold, before)
    assert sum(r["count"] for r in shares) == 4000 and max(r["count"] for r in shares) < 2000
