"""Whether an AUC gain is more than chance: against a duel of every buyer with every other, and on planted models."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import rows_of_duck, rows_of_spark, same_rows
from tests.conftest import duck_views, scale_dir
from visitlens.operators.comparison import auc_gains
from visitlens.plans import score_reports


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    found = rows_of_spark(score_reports.model_gain_significance(spark, scale_dir(scale)))
    assert found and same_rows(found, rows_of_duck(duck_views(scale_dir(scale)), score_reports.MODEL_GAIN_SIGNIFICANCE_SQL)) is None


def test_planted_models(spark):
    rng = np.random.default_rng(2)
    label = (rng.random(600) < 0.3).astype(int)
    sharp, blunt = label + rng.normal(0, 0.5, 600), label + rng.normal(0, 3, 600)
    models = {"blunt": blunt, "sharp": sharp, "twin": sharp * 2 + 1}
    rows = [(name, i, float(s), int(y)) for name, scores in models.items() for i, (s, y) in enumerate(zip(scores, label))]
    buyer, plain = int(label.argmax()), int(label.argmin())
    rows += [("few", i, 0.5, int(label[i])) for i in (buyer, plain)] + [("none", plain, 0.5, 0), ("alone", 9999, 0.5, 1)]
    found = {(r["model_a"], r["model_b"]): r for r in auc_gains(spark.createDataFrame(rows, "model_name string, id long, score double, label long"), ["id"]).collect()}
    assert found["blunt", "sharp"]["significant"] and found["blunt", "sharp"]["gain"] > 0.1
    twins = found["sharp", "twin"]
    assert twins["gain"] == twins["standard_error"] == 0 and twins["significant"] is False
    few = found["few", "sharp"]
    assert (few["buyers"], few["others"], few["auc_a"], few["standard_error"], few["significant"]) == (1, 1, 0.5, None, None)
    assert found["none", "sharp"][4:] == (None,) * 5
    assert not [pair for pair in found if "alone" in pair]
