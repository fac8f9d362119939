"""Follow each visitor's current session while exports stream in.

A live session is a longest run of a visitor's hits with less than a given pause between neighbours. Each
batch turns its hits into spans: what one visit did within one run. A late hit can only join runs, never
part them, so the spans of all batches, in any order, give the same sessions as all hits at once. They are
appended to a log and joined when it is read; no watermark drops a hit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.streaming.jobs import _append_log, _read_log, _run, first_seen, stream_home, stream_table

PAUSE_MS = 30 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000
SPAN_SCHEMA = "fullVisitorId string, visitId long, began long, ended long, hits long, progress long"

LIVE_SESSIONS_SQL = f"""
WITH hit AS (SELECT fullVisitorId, visitId, visitStartTime, unnest(hits) AS h FROM intraday_sessions),
moments AS (SELECT fullVisitorId, visitId, h.hitNumber AS n, visitStartTime * 1000 + h.time AS moment,
                   max(TRY_CAST(h.eCommerceAction.action_type AS BIGINT)) AS progress
            FROM hit WHERE h.time IS NOT NULL GROUP BY ALL),
opened AS (SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY fullVisitorId ORDER BY moment) >= {PAUSE_MS}, true) AS opens FROM moments),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY fullVisitorId ORDER BY moment ROWS UNBOUNDED PRECEDING) AS run FROM opened)
SELECT fullVisitorId, make_timestamp(min(moment) * 1000) AS started_at, make_timestamp(max(moment) * 1000) AS ended_at, count(*) AS hits,
       count(DISTINCT visitId) AS visits, max(progress) AS latest_ecommerce_progress
FROM runs GROUP BY fullVisitorId, run
"""


def in_runs(spans: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Spans with `run`, the moment at which the run they belong to began.

    Spans are ordered within a visitor's day. Days pass on only their latest end and latest beginning of a
    run, so a visitor who holds a large share of the table is spread over as many tasks as there are days.
    """
    dated = spans.withColumn("day", F.floor(F.col("began") / DAY_MS))
    day = Window.partitionBy("fullVisitorId", "day").orderBy("began", "ended")
    before, so_far = (day.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))
    earlier = Window.partitionBy("fullVisitorId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, column: str) -> DataFrame:
        days = rows.groupBy("fullVisitorId", "day").agg(F.max(column).alias("_latest"))
        passed = days.select(F.col("fullVisitorId").alias("_visitor"), F.col("day").alias("_day"), F.max("_latest").over(earlier).alias("_carried"))
        return rows.join(passed, F.col("fullVisitorId").eqNullSafe(F.col("_visitor")) & (F.col("day") == F.col("_day"))).drop("_visitor", "_day")

    last_end = F.greatest(F.max("ended").over(before), F.col("_carried"))
    apart = F.coalesce(F.col("began") - last_end >= pause_ms, F.lit(True))
    opened = carried(dated, "ended").withColumn("opens", F.when(apart, F.col("began"))).drop("_carried")
    return carried(opened, "opens").withColumn("run", F.greatest(F.max("opens").over(so_far), F.col("_carried"))).drop("day", "opens", "_carried")


def joined_spans(spans: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One span for each visit in each run."""
    return in_runs(spans, pause_ms).groupBy("fullVisitorId", "run", "visitId").agg(
        F.min("began").alias("began"), F.max("ended").alias("ended"), F.sum("hits").alias("hits"), F.max("progress").alias("progress"))


def live_sessions(spark: SparkSession, table_dir: str, pause_ms: int = PAUSE_MS, files_per_batch: int | None = None) -> DataFrame:
    """Each visitor's sessions as far as exports have arrived, with the furthest checkout step: who left a full cart?

    A hit that a later export repeats counts once. Hits without a time are left out. A run with the same
    checkpoint goes on where the last one stopped. The state holds one small row for each hit.
    """
    home = stream_home(spark, table_dir, f"live_sessions_{pause_ms}")
    fields = F.arrays_zip(F.col("hits.hitNumber"), F.col("hits.time"), F.col("hits.eCommerceAction.action_type"))
    hits = stream_table(spark, table_dir, "intraday_sessions", files_per_batch).select(
        "fullVisitorId", "visitId", "visitStartTime", F.inline(fields).alias("hitNumber", "time", "action_type")).where("time is not null")
    moments = hits.select("fullVisitorId", "visitId", "hitNumber", (F.col("visitStartTime") * 1000 + F.col("time")).alias("began"),
                          F.col("action_type").try_cast("long").alias("progress"))
    log = os.path.join(home, "span_log")
    append = _append_log(log)

    def add_spans(batch: DataFrame, batch_id: int) -> None:
        # A repeated hit adds nothing to the count, but may report a further step.
        new = F.when(F.col("_first") == F.col("_last"), 1).otherwise(0).cast("long")
        spans = batch.select("fullVisitorId", "visitId", "began", F.col("began").alias("ended"), new.alias("hits"), "progress")
        append(joined_spans(spans, pause_ms).drop("run"), batch_id)

    seen = first_seen(moments, ["fullVisitorId", "visitId", "hitNumber", "began"], F.max("progress").alias("progress"))
    _run(seen.writeStream.outputMode("update").foreachBatch(add_spans), home)
    visits = joined_spans(_read_log(spark, log, SPAN_SCHEMA), pause_ms)
    return visits.groupBy("fullVisitorId", "run").agg(
        F.timestamp_millis(F.min("began")).alias("started_at"), F.timestamp_millis(F.max("ended")).alias("ended_at"),
        F.sum("hits").alias("hits"), F.count("visitId").alias("visits"), F.max("progress").alias("latest_ecommerce_progress")).drop("run")
