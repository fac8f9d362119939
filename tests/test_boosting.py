"""Trees that grow from sums by node, feature and code."""

from __future__ import annotations

import numpy as np
import pytest

from visitlens.operators import boosting, models


@pytest.fixture(scope="module")
def visits(spark):
    """Made-up visits: buyers stay long, or come from one country."""
    random = np.random.default_rng(7)
    stay, country = random.integers(0, 300, 600), random.choice(["Norway", "Peru", "Chad"], 600)
    buys = ((stay > 200) ^ (country == "Peru")) & (random.random(600) < 0.8)
    rows = [(int(s), str(c), int(b)) for s, c, b in zip(stay, country, buys)]
    return spark.createDataFrame(rows, "time_on_site long, country string, bought long").repartition(3).persist()


def fitted(visits, **options):
    return models.create_model(visits, "boosted_tree_classifier", ["time_on_site", "country"], "bought", options)


def test_first_split_lowers_the_loss_most(visits):
    model = fitted(visits, max_tree_depth=1, rounds=1)
    rows = visits.toPandas()
    y, p = rows["bought"].to_numpy(), rows["bought"].mean()

    def gain(side: np.ndarray) -> float:
        return sum((p - y[part]).sum() ** 2 / (p * (1 - p) * part.sum()) for part in (side, ~side) if part.any())

    sides = [rows["time_on_site"].to_numpy() <= cut for cut in model.cuts[0]]
    sides += [(rows["country"] == c).to_numpy() for c in ("Chad", "Norway", "Peru")]
    best = max(sides, key=gain)
    expected = np.where(best, y[best].mean(), y[~best].mean())
    step = np.where(best, (y[best] - p).sum() / (p * (1 - p) * best.sum()), (y[~best] - p).sum() / (p * (1 - p) * (~best).sum()))
    chance = 1 / (1 + np.exp(-(np.log(p / (1 - p)) + 0.3 * step)))
    got = model.transform(visits).toPandas()
    assert got["prob"].to_numpy() == pytest.approx(chance, abs=1e-12)
    assert np.array_equal(chance > p, expected > p)


def test_a_level_in_several_passes_gives_the_same_trees(visits, monkeypatch):
    whole = fitted(visits, max_tree_depth=4, num_parallel_tree=3, rounds=2)
    monkeypatch.setattr(boosting, "MAX_SUMS", 80)
    parts = fitted(visits, max_tree_depth=4, num_parallel_tree=3, rounds=2)
    assert parts.forests == whole.forests
    assert any(len(tree.child) > 7 for forest in whole.forests for tree in forest.trees)


def test_unseen_and_missing_values_are_scored(spark, visits):
    model = fitted(visits, max_tree_depth=3, rounds=2)
    new = spark.createDataFrame([(None, "Peru"), (10, "Atlantis"), (9999, None)], "time_on_site long, country string")
    assert all(0 < r["prob"] < 1 for r in model.transform(new).collect())
