"""Jobs that train, encode and search: what they return agrees with the tables and with the stored models."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import scale_dir
from visitlens import EVAL_WINDOW, LABEL, TRAIN_WINDOW
from visitlens.operators import features as feats
from visitlens.operators import models, selection
from visitlens.plans import modeling
from visitlens.sources.model_store import has_model, load_model
from visitlens.sources.tables import read_sessions


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows: a visitor buys later exactly if time on site and page views are both high or both low."""
    rng = np.random.default_rng(8)
    time, views = rng.integers(0, 100, (2, 1200))
    rows = [(int(t), int(v), int((t > 50) == (v > 50))) for t, v in zip(time, views)]
    table = spark.createDataFrame(rows, f"time_on_site long, pageviews long, {LABEL} long").repartition(4).persist()
    return table.where("time_on_site % 3 != 0"), table.where("time_on_site % 3 = 0")


def test_network_learns_what_a_linear_model_cannot(planted):
    train, valid = planted
    columns = ["time_on_site", "pageviews"]
    network = models.create_model(train, "dnn_classifier", columns, LABEL, {"hidden_units": [16]})
    assert selection.validation_auc(network, valid) > 0.9
    linear = models.create_model(train, "logistic_reg", columns, LABEL)
    assert selection.validation_auc(linear, valid) < 0.7


def test_search_flags_the_best_trial(planted):
    train, valid = planted
    found = selection.grid_search(train, valid, "boosted_tree_classifier", ["time_on_site", "pageviews"],
                                  {"max_tree_depth": [1, 4], "rounds": [2]})
    board = found.leaderboard.toPandas()
    assert len(board) == 2 and board["is_best"].sum() == 1
    best = board[board["is_best"]].iloc[0]
    assert "('max_tree_depth', 4)" in best["options"] and best["roc_auc"] == board["roc_auc"].max() > 0.9
    assert selection.validation_auc(found.model, valid) == pytest.approx(best["roc_auc"])


def test_boosted_jobs_share_the_stored_model(spark):
    table_dir = scale_dir("sf0.001")
    report = modeling.train_boosted_trees(spark, table_dir).first()
    train = feats.features_extended(read_sessions(spark, table_dir), TRAIN_WINDOW).toPandas()
    assert (report["training_rows"], report["positives"]) == (len(train), train[LABEL].sum())
    assert has_model(spark, table_dir, modeling.BOOSTED)
    model = load_model(spark, table_dir, modeling.BOOSTED)
    assert all(forest.getNumTrees == report["num_parallel_tree"] == 8 for forest in model.forests)
    rows = feats.features_extended(read_sessions(spark, table_dir), EVAL_WINDOW)
    judged = modeling.evaluate_boosted_trees(spark, table_dir).first()
    assert judged["evaluated_rows"] == rows.count()
    assert judged["roc_auc"] == pytest.approx(selection.validation_auc(model, rows))
    predicted = modeling.predict_boosted_trees(spark, table_dir).toPandas()
    assert len(predicted) == feats.features_scoring(read_sessions(spark, table_dir)).count()
