"""Scores and reports of the models that the specifications name, as they are stored now.

`score_by_spec` writes its scores in the layout of the stored score table, so every
report on stored scores also runs on them.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens import EVAL_WINDOW, LABEL, SCORE_WINDOW
from visitlens.functions.columns import has_hits, is_first_visit, session_progress
from visitlens.operators import features as feats
from visitlens.operators import metrics, models
from visitlens.operators.labels import attach_label
from visitlens.plans.ml_jobs import checked_specs, train_spec
from visitlens.session import checkpoint, side_by_side, store_dir
from visitlens.sources.model_store import has_model, load_model, namespace
from visitlens.sources.tables import SCORE_SCHEMA, read_sessions, read_specs
from visitlens.sources.versions import commit_version, new_version, version_path

TARGETED = 0.06


def first_visits(sessions: DataFrame, window: tuple[str, str]) -> DataFrame:
    """One row per first visit of the window that has hits: its keys, first date and nine features."""
    rows = sessions.where(is_first_visit() & feats.in_window(window) & has_hits()).select(
        "fullVisitorId", "visitId", "date", session_progress().alias("_progress"), *feats.extended_columns()
    )
    # A visit exported under two dates takes its features from the earlier one.
    earliest = F.min(F.struct("date", *feats.EXTENDED_FEATURES[1:]))
    return (
        rows.groupBy("fullVisitorId", "visitId")
        .agg(F.max("_progress").alias("latest_ecommerce_progress"), earliest.alias("_first"))
        .select("fullVisitorId", "visitId", "latest_ecommerce_progress", "_first.*")
        .withColumnRenamed("date", "session_date")
    )


def score_by_spec(spark: SparkSession, table_dir: str, window: tuple[str, str] = (EVAL_WINDOW[0], SCORE_WINDOW[1]),
                  names: list[str] | None = None) -> DataFrame:
    """Score first visits of the window with the stored classifier of every valid specification.

    A model that is not in the store yet is trained first; one whose training fails gives no rows.
    """
    sessions = read_sessions(spark, table_dir)
    specs = checked_specs(read_specs(spark, table_dir)).where("reason is null and model_type != 'linear_reg'")
    if names is not None:
        specs = specs.where(F.col("model_name").isin(names))
    visits = checkpoint(first_visits(sessions, window))
    scores = spark.createDataFrame([], SCORE_SCHEMA).drop("score_id", "scored_at")
    wanted = specs.collect()  # a catalogue of a few models
    side_by_side([partial(train_spec, spark, table_dir, sessions, spec) for spec in wanted
                  if not has_model(spark, table_dir, spec["model_name"])])
    for name in [spec["model_name"] for spec in wanted]:
        if has_model(spark, table_dir, name):
            scored = models.class1_probability(load_model(spark, table_dir, name), visits, "score")
            scores = scores.unionByName(
                scored.select(F.lit(name).alias("model_name"), "fullVisitorId", "visitId", "session_date", "score"))
    root = os.path.join(store_dir(spark), "scores", namespace(table_dir))
    version = new_version()
    scores.select(F.monotonically_increasing_id().alias("score_id"), "*",
                  F.current_timestamp().alias("scored_at")).write.parquet(version_path(root, version))
    commit_version(spark, root, "visitor_scores", version)
    return spark.read.schema(SCORE_SCHEMA).parquet(version_path(root, version))


def model_report(scores: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per model: AUC and confusion rates on the evaluation window, worth of the top 6% on the scoring window."""
    rows = checkpoint(attach_label(scores, sessions).select(
        "model_name", "fullVisitorId", "visitId", "session_date", "score", F.col(LABEL).alias("label")))
    judged = F.col("session_date").between(*EVAL_WINDOW)
    ranked = F.col("session_date").between(*SCORE_WINDOW)
    counts = rows.groupBy("model_name").agg(
        F.count_if(judged).alias("evaluated_rows"), F.count_if(judged & (F.col("label") == 1)).alias("positives"),
        F.count_if(ranked).alias("scored_rows"), F.count_if(ranked & (F.col("label") == 1)).alias("buyers"),
    )
    auc = metrics.auc_table(rows.where(judged), ["model_name"]).select("model_name", "roc_auc")
    confusion = metrics.confusion_metrics(rows.where(judged), ["model_name"])
    lift = metrics.lift_table(rows.where(ranked), ["model_name"], ["fullVisitorId", "visitId"], (TARGETED,)).select(
        "model_name", "targeted", F.col("buyers").alias("targeted_buyers"), "buyer_rate", "capture_rate", "lift")
    report = counts.join(auc, "model_name", "left").join(confusion, "model_name", "left").join(lift, "model_name", "left")
    return report.fillna(0, ["tp", "fp", "tn", "fn", "targeted", "targeted_buyers"]).select(
        "model_name", "evaluated_rows", "positives", "roc_auc", "tp", "fp", "tn", "fn", "accuracy", "precision",
        "recall", "scored_rows", "buyers", "targeted", "targeted_buyers", "buyer_rate", "capture_rate", "lift")


def fitted_model_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """`model_report` of every stored classifier that the specifications name, scored anew."""
    return model_report(score_by_spec(spark, table_dir), read_sessions(spark, table_dir))
