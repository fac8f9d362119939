"""The network's gradient, its search and its fit on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from visitlens.operators import neural

LAYERS = [3, 4, 2]


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(50, 3)), rng.integers(0, 2, 50).astype(np.uint8)
    weights = rng.normal(size=3 * 4 + 4 + 4 * 2 + 2)
    _, gradient = neural.loss_and_gradient(x, y, weights, LAYERS)
    for i, step in enumerate(np.eye(len(weights)) * 1e-5):
        up, down = (neural.loss_and_gradient(x, y, weights + s, LAYERS)[0] for s in (step, -step))
        assert gradient[i] == pytest.approx((up - down) / 2e-5, abs=1e-5)


def test_search_finds_the_minimum_of_a_curved_valley():
    def valley(at):
        a, b = at
        return (1 - a) ** 2 + 100 * (b - a * a) ** 2, np.array([2 * (a - 1) - 400 * a * (b - a * a), 200 * (b - a * a)])

    assert neural.minimise(valley, np.array([-1.2, 1.0]), 200, 1e-12) == pytest.approx([1, 1], abs=1e-4)


def test_each_core_sends_one_gradient_however_many_partitions(spark):
    rows = [(Vectors.sparse(3, [i % 3], [float(i)]), i % 2) for i in range(600)]
    blocks = neural.pack_rows(spark.createDataFrame(rows, ["features", "label"]).repartition(40), "features", "label")
    assert blocks.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert sum(len(b["labels"]) for b in blocks.collect()) == 600
