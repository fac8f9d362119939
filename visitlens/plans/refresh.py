"""Daily refresh: merge intraday exports, then update labels only for touched visitors.

Labels live in a log; the newest run's label of a visitor counts. Beside it, each run
records a count and checksum of every table's rows by date: what is already folded
in. A refresh compares those, takes the visitors with rows on dates that differ, and
computes their labels anew from all their merged rows. So new days, late rows and daily
rows that replace an intraday export all reach the labels. The record is written last: a
run that stops half-way is done again by the next. Tables gain and replace rows, they
do not lose visitors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens import LABEL
from visitlens.operators.labels import return_buyer_labels
from visitlens.operators.merge import merge_intraday_sessions
from visitlens.session import checkpoint, store_dir
from visitlens.sources.model_store import namespace
from visitlens.sources.tables import read_intraday, read_sessions
from visitlens.sources.versions import new_version, path_exists


def label_home(spark: SparkSession, table_dir: str) -> str:
    return os.path.join(store_dir(spark), "labels", namespace(table_dir), "by_date")


def current_labels(spark: SparkSession, home: str) -> DataFrame:
    """One label per visitor: the newest run's."""
    log = spark.read.parquet(os.path.join(home, "labels"))
    return log.groupBy("fullVisitorId").agg(F.max_by(LABEL, "run").cast("long").alias(LABEL))


def _slim(sessions: DataFrame) -> DataFrame:
    """The few columns that a label depends on."""
    totals = F.struct("totals.transactions", "totals.newVisits").alias("totals")
    more = [c for c in ("exported_at",) if c in sessions.columns]
    return sessions.select("fullVisitorId", "visitId", "date", totals, *more)


def _by_date(sessions: DataFrame, table: str) -> DataFrame:
    """Count and checksum of a table's rows for each date."""
    mark = F.xxhash64(*[F.col(c) for c in sessions.columns]).cast("decimal(38,0)")
    return sessions.groupBy("date").agg(F.count("*").alias("rows"), F.sum(mark).alias("checksum")).select(
        F.lit(table).alias("table"), F.coalesce("date", F.lit("")).alias("date"), "rows", "checksum")


def incremental_label_refresh(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labels of the merged session table, updating only visitors touched by new rows."""
    home = label_home(spark, table_dir)
    days_path = os.path.join(home, "days")
    daily, intraday = _slim(read_sessions(spark, table_dir)), _slim(read_intraday(spark, table_dir))
    days = checkpoint(_by_date(daily, "daily").union(_by_date(intraday, "intraday")))
    changed = days
    if path_exists(spark, days_path):
        folded = spark.read.parquet(days_path).groupBy("table", "date").agg(
            F.max_by(F.struct("rows", "checksum"), "run").alias("last")).select("table", "date", "last.*")
        changed = checkpoint(days.join(folded, days.columns, "left_anti"))
    if not changed.isEmpty():
        def visitors(sessions: DataFrame, table: str) -> DataFrame:
            dates = changed.where(F.col("table") == table).select(F.col("date").alias("_date"))
            return sessions.join(dates, F.coalesce("date", F.lit("")) == F.col("_date"), "left_semi").select(
                F.col("fullVisitorId").alias("_visitor"))

        touched = checkpoint(visitors(daily, "daily").union(visitors(intraday, "intraday")).distinct())
        same = F.col("fullVisitorId").eqNullSafe(F.col("_visitor"))
        merged = merge_intraday_sessions(daily.join(touched, same, "left_semi"), intraday.join(touched, same, "left_semi"))
        run = F.lit(new_version()).alias("run")
        return_buyer_labels(merged).select("*", run).write.mode("append").parquet(os.path.join(home, "labels"))
        changed.select("*", run).write.mode("append").parquet(days_path)
    return current_labels(spark, home)


def merged_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The session table after merging intraday exports (daily rows win)."""
    return merge_intraday_sessions(read_sessions(spark, table_dir), read_intraday(spark, table_dir))


MERGED_SESSIONS_CTE_SQL = """
merged AS (
    SELECT * EXCLUDE (exported_at, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY fullVisitorId, visitId, date ORDER BY exported_at DESC) AS rn
        FROM intraday_sessions) i
    WHERE rn = 1 AND NOT EXISTS (
        SELECT 1 FROM web_sessions d
        WHERE d.fullVisitorId = i.fullVisitorId AND d.visitId = i.visitId AND d.date = i.date)
    UNION ALL
    SELECT * FROM web_sessions
)"""

INCREMENTAL_LABEL_REFRESH_SQL = f"""
WITH {MERGED_SESSIONS_CTE_SQL.strip()}
SELECT fullVisitorId,
       CAST(max(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS will_buy_on_return_visit
FROM merged GROUP BY fullVisitorId
"""

MERGE_INTRADAY_SESSIONS_SQL = f"WITH {MERGED_SESSIONS_CTE_SQL.strip()} SELECT * FROM merged"
