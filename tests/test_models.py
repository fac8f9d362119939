"""Model jobs against brute-force computations, and the properties stored models must keep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_views, scale_dir
from tests.compare import rows_of_duck
from visitlens import EVAL_WINDOW, LABEL, TRAIN_WINDOW
from visitlens.operators import features as feats
from visitlens.operators import models
from visitlens.operators.boosting import BoostedTreesModel
from visitlens.plans import approx, modeling
from visitlens.sources.model_store import load_model, save_model
from visitlens.sources.tables import read_sessions


def newton_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Unpenalised maximum-likelihood logistic weights by Newton's method (intercept first)."""
    design = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(design.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-design @ w))
        grad = design.T @ (y - p)
        hess = design.T @ (design * (p * (1 - p))[:, None])
        w += np.linalg.solve(hess, grad)
    return w


def test_basic_logistic_is_the_likelihood_maximum(spark, sf_dir):
    got = {r["term"]: r["weight"] for r in modeling.train_model_basic(spark, sf_dir).collect()}
    rows = feats.features_basic(read_sessions(spark, sf_dir), TRAIN_WINDOW).toPandas()
    w = newton_logistic(rows[["bounces", "time_on_site"]].to_numpy(float), rows[LABEL].to_numpy(float))
    assert [got["intercept"], got["bounces"], got["time_on_site"]] == pytest.approx(w, rel=1e-4, abs=1e-7)


def test_evaluation_band_matches_auc(spark, sf_dir):
    row = modeling.evaluate_model_basic(spark, sf_dir).first()
    band = "good" if row["roc_auc"] > 0.9 else "fair" if row["roc_auc"] > 0.8 else \
        "not great" if row["roc_auc"] > 0.7 else "poor"
    assert row["model_quality"] == band and row["evaluated_rows"] > row["positives"] > 0


def test_one_class_training_fails(spark):
    # Made-up rows with no buyer at all.
    rows = spark.createDataFrame([(0, 10, 0), (1, 0, 0)], f"bounces long, time_on_site long, {LABEL} long")
    with pytest.raises(models.ModelError):
        models.create_model(rows, "logistic_reg", feats.BASIC_FEATURES)


def test_unknown_option_is_rejected(spark, sf_dir):
    rows = feats.features_basic(read_sessions(spark, sf_dir), TRAIN_WINDOW)
    with pytest.raises(models.ModelError):
        models.create_model(rows, "logistic_reg", feats.BASIC_FEATURES, LABEL, {"max_tree_depth": 3})


@pytest.fixture(scope="module")
def small_extended(spark):
    sessions = read_sessions(spark, scale_dir("sf0.01"))
    return feats.features_extended(sessions, TRAIN_WINDOW).persist(), feats.features_extended(sessions, EVAL_WINDOW)


def test_boosted_options_take_effect_and_reload(spark, small_extended, tmp_path):
    train, valid = small_extended
    base = {"num_parallel_tree": 3, "max_tree_depth": 3, "l2_reg": 0.1, "rounds": 2}
    model = models.create_model(train, "boosted_tree_classifier", feats.EXTENDED_FEATURES, LABEL, base)
    assert isinstance(model, BoostedTreesModel)
    assert all(f.getNumTrees == 3 for f in model.forests)
    assert all(t.depth <= 3 for f in model.forests for t in f.trees)
    heavier = models.create_model(train, "boosted_tree_classifier", feats.EXTENDED_FEATURES, LABEL,
                                  dict(base, l2_reg=50.0))
    light = sum(abs(v) for *_, v in model.leaves.entries)
    heavy = sum(abs(v) for *_, v in heavier.leaves.entries)
    assert heavy < light
    save_model(spark, str(tmp_path), "gbt_roundtrip", model)
    loaded = load_model(spark, str(tmp_path), "gbt_roundtrip")
    a = models.class1_probability(model, valid, "p").select("p").toPandas()["p"].to_numpy()
    b = models.class1_probability(loaded, valid, "p").select("p").toPandas()["p"].to_numpy()
    assert np.allclose(a, b, rtol=0, atol=1e-12)
    assert ((a > 0) & (a < 1)).all()


def test_prediction_shape(spark, sf_dir):
    out = modeling.predict_model_extended(spark, sf_dir)
    assert out.columns[-2:] == [f"predicted_{LABEL}", f"predicted_{LABEL}_probs"]
    rows = out.collect()
    assert rows
    for r in rows:
        probs = r[f"predicted_{LABEL}_probs"]
        assert [p["label"] for p in probs] == [1, 0]
        assert probs[0]["prob"] + probs[1]["prob"] == pytest.approx(1.0)
        assert r[f"predicted_{LABEL}"] == int(probs[0]["prob"] > 0.5)
    classes = [r[f"predicted_{LABEL}"] for r in rows]
    assert classes == sorted(classes, reverse=True)


def test_approximate_reports_within_bounds(spark, sf_dir, duck):
    exact = dict(rows_of_duck(duck, approx.EXACT_DAILY_VISITORS_SQL))
    est = {r["date"]: r["approx_visitors"] for r in approx.approx_daily_visitors(spark, sf_dir).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    units = dict(rows_of_duck(duck, approx.EXACT_PRODUCT_UNITS_SQL))
    top = approx.approx_top_products_by_units(spark, sf_dir).collect()
    total = sum(units.values())
    for r in top:
        assert abs(r["approx_units"] - units[r["v2ProductName"]]) <= 0.001 * total


def test_quantiles_within_rank_error(spark, sf_dir):
    sessions = read_sessions(spark, sf_dir)
    values = sessions.where(F.col("totals.timeOnSite").isNotNull()).select(
        F.col("device.deviceCategory").alias("d"), F.col("totals.timeOnSite").alias("t")).toPandas()
    for r in approx.approx_time_on_site_quantiles(spark, sf_dir).collect():
        group = values[values["d"] == r["deviceCategory"]]["t"].to_numpy()
        assert r["sessions"] == len(group)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert abs((group <= r[name]).mean() - q) <= 0.01


def test_odd_tables_run_through_the_reports(spark):
    odd = scale_dir("odd")
    con = duck_views(odd)
    from tests.test_reports import CASES, ORDERED
    from tests.compare import rows_of_spark, same_rows

    for name, (job, sql) in CASES.items():
        problem = same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(con, sql), ordered=name in ORDERED)
        assert problem is None, f"{name}: {problem}"
