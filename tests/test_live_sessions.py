"""Live sessions end with the batch answer, in whatever order exports arrive and over a restart."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import rows_of_duck, rows_of_spark, same_rows
from tests.conftest import duck_views, scale_dir
from visitlens.sources.tables import INTRADAY_SCHEMA, read_intraday
from visitlens.streaming.live_sessions import LIVE_SESSIONS_SQL, PAUSE_MS, live_sessions


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_equals_the_batch_answer(spark, scale):
    table_dir = scale_dir(scale)
    assert same_rows(rows_of_spark(live_sessions(spark, table_dir)), rows_of_duck(duck_views(table_dir), LIVE_SESSIONS_SQL)) is None


def export(visitor, visit, start, hits):
    """An exported session, made up for the test: hits are (hitNumber, ms after the start, step)."""
    row = {"fullVisitorId": visitor, "visitId": visit, "visitStartTime": start,
           "hits": [{"hitNumber": n, "time": ms, "eCommerceAction": {"action_type": step}} for n, ms, step in hits]}
    return tuple(row.get(f.name) for f in INTRADAY_SCHEMA)


def test_a_late_hit_joins_two_sessions(spark):
    folder = tempfile.mkdtemp(prefix="visitlens-live-")
    target = os.path.join(folder, "intraday_sessions.parquet")
    midnight = 86_400 * 17_000

    def arrive(*rows):
        spark.createDataFrame(list(rows), INTRADAY_SCHEMA).coalesce(1).write.mode("append").parquet(target)
        return sorted((r["fullVisitorId"], int(r["started_at"].timestamp()) - midnight, int(r["ended_at"].timestamp()) - midnight,
                       r["hits"], r["visits"], r["latest_ecommerce_progress"]) for r in live_sessions(spark, folder).collect())

    early, late = export("v", 1, midnight - 1200, [(1, 0, "1"), (2, None, "6")]), export("v", 2, midnight + 1200, [(1, 0, None), (2, PAUSE_MS, "x")])
    apart = [("v", -1200, -1200, 1, 1, 1), ("v", 1200, 1200, 1, 1, None), ("v", 3000, 3000, 1, 1, None)]
    assert arrive(early, late) == apart  # exactly 30 minutes part two hits
    assert arrive(early, early) == apart
    joined = ("v", -1200, 1200, 3, 2, 3)
    assert arrive(export("v", 1, midnight - 1200, [(1, 0, "1"), (3, 1_200_000, "3")])) == [joined, apart[2]]
    assert arrive(export("v", 1, midnight - 1200, [(1, 0, "5")]))[0] == (*joined[:5], 5)


def test_order_of_arrival_does_not_matter(spark):
    folder = tempfile.mkdtemp(prefix="visitlens-live-")
    exports = read_intraday(spark, scale_dir())
    exports.repartition(5, "visitNumber", "visitStartTime").write.parquet(os.path.join(folder, "intraday_sessions.parquet"))
    found = rows_of_spark(live_sessions(spark, folder, files_per_batch=1))
    assert same_rows(found, rows_of_duck(duck_views(scale_dir()), LIVE_SESSIONS_SQL)) is None
