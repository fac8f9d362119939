"""Scoring with a weights document handed over from another system."""

from __future__ import annotations

import json

import numpy as np
import pytest

from visitlens import EVAL_WINDOW
from visitlens.operators import features as feats
from visitlens.plans import imported
from visitlens.sources.tables import read_sessions


def test_first_visits_get_the_probability_of_the_document(spark, sf_dir, tmp_path):
    # Made-up weights of a logistic model on two features.
    document = {"inputs": ["bounces", "pageviews"],
                "layers": [{"weights": [[-0.7], [0.2]], "bias": [-0.5], "activation": "sigmoid"}]}
    path = tmp_path / "weights.json"
    path.write_text(json.dumps(document))
    rows = imported.score_first_visits(spark, sf_dir, str(path)).toPandas()
    assert len(rows) == feats.features_extended(read_sessions(spark, sf_dir), EVAL_WINDOW).count() > 0
    logit = -0.7 * rows["bounces"].fillna(0).astype(float) + 0.2 * rows["pageviews"].fillna(0).astype(float) - 0.5
    assert np.allclose(rows["prob"], 1 / (1 + np.exp(-logit)))
    assert (rows["predicted"] == (rows["prob"] > 0.5)).all()


def test_layers_that_do_not_chain_are_refused():
    with pytest.raises(ValueError, match="chain"):
        imported.parse_weights('{"inputs": ["a"], "layers": [{"weights": [[1], [2]], "bias": [0], "activation": "sigmoid"}]}')
