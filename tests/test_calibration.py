"""Calibrated probabilities against the definition of isotonic regression, and on held-out rows."""

from __future__ import annotations

import numpy as np

from tests.conftest import scale_dir
from visitlens import SCORE_WINDOW
from visitlens.operators.calibration import apply_curves, fit_curves
from visitlens.plans import score_reports


def closest_rising_curve(scores, labels):
    """Value at each distinct score: the largest over starts of the smallest mean over ends."""
    points = np.unique(scores)
    own = [labels[scores == s] for s in points]
    mean = lambda a, b: np.concatenate(own[a:b + 1]).mean()
    return points, np.array([max(min(mean(a, b) for b in range(i, len(points))) for a in range(i + 1)) for i in range(len(points))])


def test_equals_the_definition(spark):
    rng = np.random.default_rng(5)
    rows, curves = [], {}
    for name, decimals in (("fine", 6), ("tied", 1)):
        scores = rng.random(60).round(decimals)
        labels = (rng.random(60) < scores ** 2).astype(int)
        rows += [(name, float(s), int(y)) for s, y in zip(scores, labels)]
        curves[name] = closest_rising_curve(scores, labels)
    known = spark.createDataFrame(rows, "model_name string, score double, label long").repartition(7)
    asked = [(name, x) for name in ("fine", "tied", "unknown") for x in np.linspace(-0.2, 1.2, 57).tolist()]
    got = apply_curves(spark.createDataFrame(asked, "model_name string, score double"), fit_curves(known)).collect()
    assert len(got) == len(asked)
    for name, score, probability in got:
        if name == "unknown":
            assert probability is None
        else:
            assert np.isclose(probability, np.interp(score, *curves[name]))
    assert fit_curves(known.limit(0)) == {}


def test_held_out_error_falls_and_order_stays(spark):
    table_dir = scale_dir()
    labelled = score_reports._scored(spark, table_dir, SCORE_WINDOW).select("model_name", "fullVisitorId", "visitId", "label")
    result = score_reports.calibrated_scores(spark, table_dir).join(labelled, ["model_name", "fullVisitorId", "visitId"]).toPandas()
    assert len(result) == labelled.count() and result["probability"].between(0, 1).all()
    for _, rows in result.groupby("model_name"):
        assert rows.sort_values("score")["probability"].diff().min() >= -1e-12 or len(rows) < 2
        assert ((rows["probability"] - rows["label"]) ** 2).mean() < ((rows["score"] - rows["label"]) ** 2).mean()
