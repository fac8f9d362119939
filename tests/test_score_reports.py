"""Stored-score reports against their reference SQL, and the laws they must keep."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_duck, rows_of_spark, same_rows
from visitlens.operators import metrics
from visitlens.plans import score_reports as sr

CASES = {
    "latest_visitor_scores": (sr.latest_visitor_scores, sr.LATEST_VISITOR_SCORES_SQL),
    "score_auc": (sr.score_auc, sr.SCORE_AUC_SQL),
    "compare_models": (sr.compare_models, sr.COMPARE_MODELS_SQL),
    "roc_curve": (sr.roc_curve, sr.ROC_CURVE_SQL),
    "classification_metrics": (sr.classification_metrics, sr.CLASSIFICATION_METRICS_SQL),
    "rank_by_probability": (sr.rank_by_probability, sr.RANK_BY_PROBABILITY_SQL),
    "targeting_lift": (sr.targeting_lift, sr.TARGETING_LIFT_SQL),
    "score_calibration": (sr.score_calibration, sr.SCORE_CALIBRATION_SQL),
    "score_rerun_drift": (sr.score_rerun_drift, sr.SCORE_RERUN_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_score_report_matches_sql(name, spark, sf_dir, duck):
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, sf_dir))
    want = rows_of_duck(duck, sql)
    problem = same_rows(got, want, ordered=name == "compare_models")
    assert problem is None, f"{name}: {problem}"


def test_approx_auc_is_close(spark, sf_dir):
    exact = {r["model_name"]: r["roc_auc"] for r in sr.score_auc(spark, sf_dir).collect()}
    approx = sr.approx_score_auc(spark, sf_dir).collect()
    assert {r["model_name"] for r in approx} == set(exact)
    for row in approx:
        assert abs(row["approx_auc"] - exact[row["model_name"]]) <= 0.005


def test_approx_auc_of_closely_packed_scores(spark):
    # Made-up scores: nearly all within three ten-thousandths, a few far off, and one value that a third share.
    rng = np.random.default_rng(4)
    label = (rng.random(20_000) < 0.05).astype(int)
    score = 0.0070 + 0.0003 * np.clip(rng.normal(0.4 + 0.2 * label, 0.2), 0, 1)
    score[::3], score[:9] = 0.0071, 0.9
    rows = pd.DataFrame({"model": "m", "score": score, "label": label})
    table = spark.createDataFrame(rows)
    got = metrics.approx_auc_table(table, ["model"]).first()
    assert got["rows"] == len(rows)
    assert abs(got["approx_auc"] - metrics.auc_table(table, ["model"]).first()["roc_auc"]) <= 0.002


def test_lift_laws(spark, sf_dir):
    rows = sr.targeting_lift(spark, sf_dir).where(F.col("fraction") == 1.0).collect()
    assert rows
    for row in rows:
        assert row["capture_rate"] == pytest.approx(1.0)
        assert row["lift"] == pytest.approx(1.0)


def test_roc_totals_constant(spark, sf_dir):
    roc = sr.roc_curve(spark, sf_dir)
    per_model = roc.groupBy("model_name").agg(
        F.countDistinct(F.col("tp") + F.col("fn")).alias("p"),
        F.countDistinct(F.col("fp") + F.col("tn")).alias("n"),
    ).collect()
    assert per_model and all(r["p"] == 1 and r["n"] == 1 for r in per_model)
