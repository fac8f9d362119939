"""Merge intraday re-exports into the daily session table.

Daily rows win. A session key (fullVisitorId, visitId, date) that has no daily
row takes its latest intraday export by `exported_at`. The latest export is
picked with an aggregation (a maximum) rather than a window, so each map task
first keeps one row per key: a key exported many times over costs one row per
task in the shuffle, not all of its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_KEY = ["fullVisitorId", "visitId", "date"]


def latest_exports(intraday: DataFrame) -> DataFrame:
    """One row per session key: its latest export (exported_at kept)."""
    rest = [c for c in intraday.columns if c not in SESSION_KEY and c != "exported_at"]
    # The largest (exported_at, row) pair: the latest export, and among exports
    # with the same time always the same one, so a recomputed task agrees.
    latest = F.max(F.struct(F.col("exported_at").alias("_at"), F.struct(*rest).alias("_row")))
    return (
        intraday.groupBy(*SESSION_KEY)
        .agg(latest.alias("_latest"))
        .select(*SESSION_KEY, F.col("_latest._at").alias("exported_at"), "_latest._row.*")
        .select(*intraday.columns)
    )


def new_intraday_rows(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Latest exports of keys the daily table does not have, in the daily schema."""
    latest = latest_exports(intraday)
    lo, hi = intraday.agg(F.min("date"), F.max("date")).first()
    # Only daily keys inside the export span can collide; as literals, its dates reach the scan.
    in_span = F.col("date").between(F.lit(lo).cast("string"), F.lit(hi).cast("string"))
    daily_keys = daily.where(in_span).select(*SESSION_KEY).distinct()
    return latest.join(daily_keys, SESSION_KEY, "left_anti").select(*daily.columns)


def merge_intraday_sessions(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """The daily table plus the latest export of every key it lacks."""
    return daily.unionByName(new_intraday_rows(daily, intraday))
