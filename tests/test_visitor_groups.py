"""Visitor segments: planted groups are found, and the laws of a good grouping hold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_duck, rows_of_spark, same_rows
from tests.conftest import duck_views, scale_dir
from visitlens.operators.segments import fit_groups, nearest_group
from visitlens.plans import visitor_groups
from visitlens.sources.tables import read_sessions


def grouped(spark, rows, k):
    table = spark.createDataFrame(rows, "a long, b long, same long")
    groups = fit_groups(table, table.columns, k)
    return groups, table.withColumn("segment", nearest_group(groups, table.columns)).collect() if groups else []


def test_finds_planted_groups_largest_first(spark):
    rng = np.random.default_rng(1)
    centres, sizes = [(1, 1), (1, 3000), (3000, 1), (3000, 3000)], [400, 300, 200, 100]
    rows = [(int(a * rng.uniform(1, 1.5)), int(b * rng.uniform(1, 1.5)), 7) for (a, b), n in zip(centres, sizes) for _ in range(n)]
    groups, found = grouped(spark, rows, 4)
    assert [g["members"] for g in groups] == sizes
    assert [r["segment"] for r in found] == [i + 1 for i, n in enumerate(sizes) for _ in range(n)]


def test_few_different_rows(spark):
    groups, found = grouped(spark, [(0, 0, 7)] * 5 + [(9, 0, 7)] * 6 + [(0, 1, 7)], 5)
    assert [g["members"] for g in groups] == [6, 5, 1] and [r["segment"] for r in found] == [2] * 5 + [1] * 6 + [3]
    assert [r["segment"] for r in grouped(spark, [(3, 3, 7)] * 4, 5)[1]] == [1] * 4
    assert [r["segment"] for r in grouped(spark, [(3, 3, 7), (4, 4, 7)], 1)[1]] == [1, 1]
    assert grouped(spark, [], 5) == ([], [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_of_all_visitors(spark, scale):
    table_dir = scale_dir(scale)
    result = visitor_groups.visitor_segments(spark, table_dir)
    assert same_rows(rows_of_spark(result.drop("segment")), rows_of_duck(duck_views(table_dir), visitor_groups.VISITOR_BEHAVIOUR_SQL)) is None
    table = result.toPandas()
    sizes = table["segment"].value_counts()
    assert sizes.index.tolist() == [1, 2, 3, 4, 5]
    place = np.log1p(table[visitor_groups.MEASURES].to_numpy(float))
    place = (place - place.mean(axis=0)) / place.std(axis=0)
    centres = np.array([place[table["segment"] == s].mean(axis=0) for s in range(1, 6)])
    far = ((place[:, None] - centres) ** 2).sum(axis=2)
    assert (far.argmin(axis=1) + 1 == table["segment"]).mean() >= 0.99
    assert table.groupby(visitor_groups.MEASURES)["segment"].nunique().max() == 1
    cost, best = far[np.arange(len(far)), table["segment"] - 1].sum(), min(lloyd(place, seed) for seed in range(20))
    assert cost <= 1.1 * best

    # The stored grouping gives a part of the visitors the same segments without a fit.
    some = read_sessions(spark, table_dir).where(F.col("fullVisitorId").endswith("7"))
    again = dict(visitor_groups.assign_segments(some, table_dir).select("fullVisitorId", "segment").collect())
    stored = dict(zip(table["fullVisitorId"], table["segment"]))
    assert again and all(stored[visitor] == segment for visitor, segment in again.items())


def lloyd(place, seed, k=5):
    centres = place[np.random.default_rng(seed).choice(len(place), k, replace=False)]
    for _ in range(60):
        near = ((place[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([place[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(k)])
    return ((place[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()
