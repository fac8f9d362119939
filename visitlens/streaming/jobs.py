"""Structured Streaming jobs over the session table and the intraday exports.

Each job reads its table as a file stream, keeps its state in the state store
under a checkpoint in the shared folder, and writes results with
`foreachBatch` in a way that is idempotent per batch id, so a restart that
replays a batch yields the same result. The job functions run the stream to
the end of the available input (`availableNow`) and return the result table;
run again with the same checkpoint they process only new files.

Results are append-only logs tagged with the batch id and an attempt id and
merged on read (counts, daily deltas, labels, scores, the latest top list), so
no batch deletes or rewrites earlier output and a replayed batch is read once.
Keys are counted with streaming aggregations, which combine rows map-side,
rather than streaming de-duplication.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens import LABEL
from visitlens.functions.columns import (
    row_fingerprint,
    has_hits,
    is_first_visit,
    is_return_purchase,
    micros_to_cents_rounded,
    session_id,
    session_progress,
)
from visitlens.operators import models
from visitlens.operators.features import extended_columns
from visitlens.operators.merge import SESSION_KEY
from visitlens.sources.model_store import namespace
from visitlens.sources.tables import SCHEMAS, table_path
from visitlens.sources.versions import append_batch, one_attempt_per_batch, path_exists
from visitlens.session import store_dir


def stream_table(spark: SparkSession, table_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table as a file stream in file order; works for one file or a folder of part files.

    `files_per_batch` throttles the stream; by default a batch takes all files that are there.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(table_dir, name)
    # A single file can only be streamed through a pattern; this one matches the exact name.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_home(spark: SparkSession, table_dir: str, job: str) -> str:
    return os.path.join(store_dir(spark), "streams", namespace(table_dir), job)


def _run(query_writer, home: str) -> None:
    query = (
        query_writer.option("checkpointLocation", os.path.join(home, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _append_log(path: str):
    """Append a batch to a log, tagged with its batch id and a fresh attempt id.

    Nothing is deleted: a replayed batch writes a second attempt, and
    `_read_log` keeps only the latest attempt of each batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, path, batch_id)

    return write


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    log = _read_or_empty(spark, path, f"{schema}, batch_id long, attempt string")
    return one_attempt_per_batch(log)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)  # no batch has written yet: the input was empty


# --- first sightings -------------------------------------------------------------------------

def first_seen(keyed: DataFrame, key_cols: list[str], *extra: Column) -> DataFrame:
    """Streaming aggregation per key with the batch time of its first and latest sighting.

    A streaming aggregation combines rows inside each map task before the
    shuffle, so a key holding a large share of rows (a busy visitor, a row
    repeated many times) costs one row per task, unlike streaming
    de-duplication, which ships every row to the key's task. In update mode a
    batch emits the keys it touched; those first seen in this batch have equal
    first and latest times (the batch time is fixed per batch, also on replay).
    `extra` aggregates are kept for each key, too.
    """
    stamped = keyed.withColumn("_now", F.current_timestamp())
    return stamped.groupBy(*key_cols).agg(F.min("_now").alias("_first"), F.max("_now").alias("_last"), *extra)


def _new_keys(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("_first") == F.col("_last")).drop("_first", "_last")


# --- conversion rate -----------------------------------------------------------------------

def stream_conversion_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Visitor conversion kept current: each visitor, and each purchasing visitor, counted once.

    Every row yields a visitor key and, when its transactions is not NULL, a
    purchaser key. Each batch appends the count of keys it saw for the first
    time to a log; the result sums the log.
    """
    home = stream_home(spark, table_dir, "stream_conversion_rate")
    rows = stream_table(spark, table_dir, "web_sessions")
    keys = rows.select(F.explode(F.array_compact(F.array(
        F.concat(F.lit("v:"), "fullVisitorId"),
        F.when(F.col("totals.transactions").isNotNull(), F.concat(F.lit("p:"), "fullVisitorId")),
    ))).alias("key"))
    log = os.path.join(home, "count_log")
    append = _append_log(log)

    def count_new(batch: DataFrame, batch_id: int) -> None:
        delta = _new_keys(batch).agg(
            F.count_if(F.col("key").startswith("v:")).alias("visitors"),
            F.count_if(F.col("key").startswith("p:")).alias("purchasers"),
        )
        append(delta, batch_id)

    _run(first_seen(keys, ["key"]).writeStream.outputMode("update").foreachBatch(count_new), home)
    table = _read_log(spark, log, "visitors long, purchasers long")
    totals = table.agg(
        F.coalesce(F.sum("visitors"), F.lit(0)).cast("long").alias("total_visitors"),
        F.coalesce(F.sum("purchasers"), F.lit(0)).cast("long").alias("total_purchasers"),
    )
    return totals.select(
        "total_visitors", "total_purchasers",
        F.try_divide(F.col("total_purchasers").cast("double"), F.col("total_visitors").cast("double"))
        .alias("conversion_rate"),
    )


# --- daily summary ------------------------------------------------------------------------------

def stream_daily_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-date sessions, bounces, transactions and revenue, exact repeats dropped across batches.

    Distinct rows are keyed by a fingerprint of the whole row; each batch adds
    the rows it saw for the first time to per-date deltas in a log, and the
    result sums the log per date.
    """
    home = stream_home(spark, table_dir, "stream_daily_summary")
    rows = stream_table(spark, table_dir, "web_sessions")
    keyed = rows.select(
        row_fingerprint(rows.columns).alias("_row"), "date",
        F.col("totals.bounces").alias("bounces"),
        F.col("totals.transactions").alias("transactions"),
        F.col("totals.transactionRevenue").alias("revenue"),
    )
    log = os.path.join(home, "daily_log")
    append = _append_log(log)

    def add_new(batch: DataFrame, batch_id: int) -> None:
        delta = _new_keys(batch).groupBy("date").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.coalesce(F.col("bounces") == 1, F.lit(False))).cast("long").alias("bounces"),
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
        )
        append(delta, batch_id)

    distinct_rows = first_seen(keyed, ["_row", "date", "bounces", "transactions", "revenue"])
    _run(distinct_rows.writeStream.outputMode("update").foreachBatch(add_new), home)
    table = _read_log(spark, log, "date string, sessions long, bounces long, transactions long, revenue long")
    return table.groupBy("date").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("bounces").cast("long").alias("bounces"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("transactions"),
        (F.coalesce(F.sum("revenue"), F.lit(0)).cast("double") / F.lit(1000000.0)).alias("revenue"),
    )


# --- return-buyer labels --------------------------------------------------------------------------

def stream_return_buyer_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-visitor label kept in the state store; each change is upserted to a label log.

    Labels only move from 0 to 1 and the labelling date only moves earlier, so
    merging the log by visitor (max label, min date) gives the current table.
    """
    home = stream_home(spark, table_dir, "stream_return_buyer_labels")
    rows = stream_table(spark, table_dir, "web_sessions")
    bought = F.coalesce(is_return_purchase(), F.lit(False))
    labels = rows.groupBy("fullVisitorId").agg(
        F.max(bought.cast("long")).alias(LABEL),
        F.min(F.when(bought, F.col("date"))).alias("labelled_on"),
    )
    log = os.path.join(home, "label_log")
    _run(labels.writeStream.outputMode("update").foreachBatch(_append_log(log)), home)
    table = _read_log(spark, log, f"fullVisitorId string, {LABEL} long, labelled_on string")
    return table.groupBy("fullVisitorId").agg(
        F.max(LABEL).cast("long").alias(LABEL), F.min("labelled_on").alias("labelled_on")
    )


# --- top products -----------------------------------------------------------------------------------

def stream_top_products(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """Product totals kept in the state store; after each batch the top k by revenue is rewritten."""
    home = stream_home(spark, table_dir, "stream_top_products")
    rows = stream_table(spark, table_dir, "web_sessions")
    products = rows.select(F.explode("hits.product").alias("plist")).select(F.explode("plist").alias("p"))
    totals = products.groupBy(
        F.col("p.v2ProductName").alias("v2ProductName"),
        F.col("p.v2ProductCategory").alias("v2ProductCategory"),
    ).agg(F.sum("p.productQuantity").alias("units_sold"), F.sum("p.localProductRevenue").alias("micros"))

    def top(batch: DataFrame) -> DataFrame:
        return (
            batch.select("v2ProductName", "v2ProductCategory", "units_sold",
                         micros_to_cents_rounded(F.col("micros")).alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("v2ProductName"),
                     F.asc_nulls_first("v2ProductCategory"))
            .limit(k)
        )

    result = os.path.join(home, "top_log")
    write = _append_log(result)
    _run(totals.writeStream.outputMode("complete").foreachBatch(lambda b, i: write(top(b), i)), home)
    log = _read_log(spark, result, "v2ProductName string, v2ProductCategory string, "
                                   "units_sold long, revenue double")
    # complete mode: the latest batch's list is the whole current answer
    latest = log.agg(F.max("batch_id").alias("batch_id"))
    table = log.join(F.broadcast(latest), "batch_id", "left_semi").drop("batch_id", "attempt")
    return table.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("v2ProductName"),
                         F.asc_nulls_first("v2ProductCategory"))


# --- scoring intraday exports -------------------------------------------------------------------------

def stream_score_new_visitors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score first visits from intraday exports as they arrive; a later export rescores its session.

    Each batch keeps the latest export per session key, scores the eligible
    ones with the stored nine-feature model (loaded once) and appends them to a
    score log; reading the log keeps each key's latest export, and only keys
    whose latest export is an eligible first visit appear.
    """
    from visitlens.plans.modeling import EXTENDED, _stored

    model = _stored(spark, table_dir, EXTENDED)
    home = stream_home(spark, table_dir, "stream_score_new_visitors")
    exports = stream_table(spark, table_dir, "intraday_sessions")

    def score(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(*SESSION_KEY).agg(F.max(F.struct(
            "exported_at",
            (F.coalesce(is_first_visit(), F.lit(False)) & has_hits()).alias("eligible"),
            session_id("-").alias("unique_session_id"),
            session_progress().alias("latest_ecommerce_progress"),
            F.struct(*extended_columns()).alias("f"),
        )).alias("e")).select(*SESSION_KEY, "e.*")
        rows = latest.select(
            *SESSION_KEY, "exported_at", "eligible", "unique_session_id", "latest_ecommerce_progress",
            "f.*",
        )
        scored = models.class1_probability(model, rows.where("eligible"), "prob")
        out = scored.select(*SESSION_KEY, "exported_at", "eligible", "unique_session_id",
                            "latest_ecommerce_progress", "prob")
        ineligible = rows.where(~F.col("eligible")).select(
            *SESSION_KEY, "exported_at", "eligible", "unique_session_id", "latest_ecommerce_progress",
            F.lit(None).cast("double").alias("prob"),
        )
        _append_log(os.path.join(home, "score_log"))(out.unionByName(ineligible), batch_id)

    _run(exports.writeStream.foreachBatch(score), home)
    log = _read_log(spark, os.path.join(home, "score_log"),
                         "fullVisitorId string, visitId long, date string, exported_at timestamp, "
                         "eligible boolean, unique_session_id string, latest_ecommerce_progress long, "
                         "prob double")
    current = log.groupBy(*SESSION_KEY).agg(F.max(F.struct(
        "exported_at", "eligible", "unique_session_id", "latest_ecommerce_progress", "prob"
    )).alias("s")).select(*SESSION_KEY, "s.*")
    return current.where("eligible").select("unique_session_id", "date", "latest_ecommerce_progress", "prob")


# --- reference SQL: the batch result each stream must end with --------------------------------------

STREAM_DAILY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_sessions)
SELECT date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE totals.bounces = 1) AS BIGINT) AS bounces,
       CAST(coalesce(sum(totals.transactions), 0) AS BIGINT) AS transactions,
       CAST(coalesce(sum(totals.transactionRevenue), 0) AS DOUBLE) / 1000000 AS revenue
FROM d GROUP BY date
"""

STREAM_RETURN_BUYER_LABELS_SQL = """
SELECT fullVisitorId,
       CAST(max(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS will_buy_on_return_visit,
       min(date) FILTER (WHERE totals.transactions > 0 AND totals.newVisits IS NULL) AS labelled_on
FROM web_sessions GROUP BY fullVisitorId
"""
