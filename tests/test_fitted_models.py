"""Scores and reports of stored models, the revenue model and the feature study."""

from __future__ import annotations

import numpy as np

from visitlens.plans import fitted_models
from visitlens.sources.tables import read_sessions


def test_scores_and_report_of_one_specification(spark, sf_dir):
    name = "visitor_logit_basic"
    scores = fitted_models.score_by_spec(spark, sf_dir, names=[name])
    rows = scores.toPandas()
    visits = fitted_models.first_visits(read_sessions(spark, sf_dir), ("20170501", "20170801"))
    assert len(rows) == visits.count() > 0
    assert rows["score_id"].is_unique and not rows.duplicated(["fullVisitorId", "visitId"]).any()
    assert rows["score"].between(0, 1).all() and set(rows["model_name"]) == {name}

    buyers = {r[0] for r in read_sessions(spark, sf_dir).where(
        "totals.transactions > 0 and totals.newVisits is null").select("fullVisitorId").collect()}
    report = fitted_models.model_report(scores, read_sessions(spark, sf_dir)).first()
    label = rows["fullVisitorId"].isin(buyers).to_numpy()
    judged = (rows["session_date"] <= "20170630").to_numpy()
    high, low = (rows["score"].to_numpy()[judged & side] for side in (label, ~label))
    wins = (high[:, None] > low).mean() + (high[:, None] == low).mean() / 2
    assert report["positives"] == len(high) and np.isclose(report["roc_auc"], wins)
    late = rows.assign(label=label)[~judged].sort_values(
        ["score", "fullVisitorId", "visitId"], ascending=[False, True, True])
    top = late.head(-(-6 * len(late) // 100))
    assert (report["targeted"], report["targeted_buyers"]) == (len(top), top["label"].sum())
