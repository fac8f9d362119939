"""Streams end with the batch answer, survive a restart, and the label refresh matches a full run."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import rows_of_duck, rows_of_spark, same_rows
from visitlens.plans import refresh
from visitlens.sources.tables import read_sessions
from visitlens.streaming import jobs as streams


def test_streams_over_many_files_and_a_restart(spark, sf_dir, duck):
    """Split the table into several files, stream half, restart, stream the rest."""
    folder = tempfile.mkdtemp(prefix="visitlens-stream-")
    target = os.path.join(folder, "web_sessions.parquet")
    sessions = read_sessions(spark, sf_dir)
    # Repeated rows land in different files, so de-duplication must work across batches.
    sessions.repartition(6).write.parquet(target)
    files = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    hidden = os.path.join(folder, "later")
    os.makedirs(hidden)
    for name in files[3:]:
        os.rename(os.path.join(target, name), os.path.join(hidden, name))
    streams.stream_daily_summary(spark, folder)
    streams.stream_return_buyer_labels(spark, folder)
    for name in files[3:]:
        os.rename(os.path.join(hidden, name), os.path.join(target, name))
    daily = rows_of_spark(streams.stream_daily_summary(spark, folder))
    labels = rows_of_spark(streams.stream_return_buyer_labels(spark, folder))
    assert same_rows(daily, rows_of_duck(duck, streams.STREAM_DAILY_SUMMARY_SQL)) is None
    assert same_rows(labels, rows_of_duck(duck, streams.STREAM_RETURN_BUYER_LABELS_SQL)) is None


def test_stream_scores_equal_batch_scores_of_latest_exports(spark, sf_dir):
    from pyspark.sql import functions as F

    from visitlens.functions.columns import has_hits, is_first_visit, session_id, session_progress
    from visitlens.operators.features import extended_columns
    from visitlens.operators.merge import latest_exports
    from visitlens.operators.models import class1_probability
    from visitlens.plans.modeling import EXTENDED, _stored
    from visitlens.sources.tables import read_intraday

    streamed = {(r["unique_session_id"], r["date"]): (r["latest_ecommerce_progress"], r["prob"])
                for r in streams.stream_score_new_visitors(spark, sf_dir).collect()}
    latest = latest_exports(read_intraday(spark, sf_dir)).where(
        F.coalesce(is_first_visit(), F.lit(False)) & has_hits())
    rows = latest.select("date", session_id("-").alias("unique_session_id"),
                         session_progress().alias("latest_ecommerce_progress"), *extended_columns())
    batch = class1_probability(_stored(spark, sf_dir, EXTENDED), rows, "prob").collect()
    expected = {(r["unique_session_id"], r["date"]): (r["latest_ecommerce_progress"], r["prob"]) for r in batch}
    assert streamed.keys() == expected.keys()
    for key, (progress, prob) in expected.items():
        assert streamed[key][0] == progress
        assert streamed[key][1] == pytest.approx(prob, rel=1e-12)


def test_a_key_exported_many_times_keeps_its_latest_export(spark, sf_dir):
    from pyspark.sql import functions as F

    from visitlens.operators.merge import SESSION_KEY, latest_exports
    from visitlens.sources.tables import read_intraday

    intraday = read_intraday(spark, sf_dir)
    one = intraday.orderBy(*SESSION_KEY).limit(1)
    # made up for the test: the same session exported 300 times, each later export with one more pageview
    copies = one.withColumn("id", F.explode(F.sequence(F.lit(0), F.lit(299)))).select(
        *[c for c in intraday.columns if c not in ("totals", "exported_at")],
        F.col("totals").withField("pageviews", F.col("id")).alias("totals"),
        (F.col("exported_at") + F.make_interval(secs=F.col("id"))).alias("exported_at"),
    ).select(*intraday.columns)
    # and once more at the same time as the last export, differing only in pageviews
    tie = copies.where(F.col("totals.pageviews") == 299).withColumn(
        "totals", F.col("totals").withField("pageviews", F.lit(1000).cast("long")))
    key = one.select(*SESSION_KEY).first()
    for parts in (1, 8):
        many = intraday.unionByName(copies).unionByName(tie).repartition(parts, F.rand(parts))
        got = latest_exports(many)
        assert got.columns == intraday.columns
        assert got.count() == intraday.select(*SESSION_KEY).distinct().count()
        row = got.where(
            (F.col("fullVisitorId") == key[0]) & (F.col("visitId") == key[1]) & (F.col("date") == key[2])
        ).first()
        # the latest time wins; among equal times the larger row, whatever the partitioning
        assert row["totals"]["pageviews"] == 1000
