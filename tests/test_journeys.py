"""Journeys, the return curve and the backtest on small rows, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.compare import rows_of_duck, rows_of_spark, same_rows
from tests.conftest import duck_views, scale_dir
from visitlens import LABEL
from visitlens.operators import features as feats
from visitlens.operators import models
from visitlens.plans import journeys, model_studies
from visitlens.sources.tables import SESSION_SCHEMA

CASES = {"channel_attribution": (journeys.channel_attribution, journeys.CHANNEL_ATTRIBUTION_SQL),
         "return_purchase_curve": (journeys.return_purchase_curve, journeys.RETURN_PURCHASE_CURVE_SQL)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    table_dir = scale_dir(scale)
    assert same_rows(rows_of_spark(job(spark, table_dir)), rows_of_duck(duck_views(table_dir), sql), rel=1e-7) is None


def sessions(spark, rows):
    """Rows of (visitor, visit, date, channel, newVisits, revenue), made up for the test."""
    def one(visitor, visit, date, channel, new, revenue):
        totals = {"newVisits": new, "transactions": 1 if revenue is not None else None, "transactionRevenue": revenue, "pageviews": visit % 5}
        return {"fullVisitorId": visitor, "visitId": visit, "visitStartTime": visit, "date": date, "channelGrouping": channel, "totals": totals,
                "trafficSource": {"source": "s"}, "device": {"deviceCategory": "d"}, "geoNetwork": {}, "hits": [{"eCommerceAction": {"action_type": "1"}}]}
    return spark.createDataFrame([tuple(one(*r).get(f.name) for f in SESSION_SCHEMA) for r in rows], SESSION_SCHEMA)


PATHS = {"v1": "AbC", "v2": "ABBc", "v3": "C", "v4": "BA", "v5": "aaB"}  # lower case: a visit that buys


def test_totals_agree_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(journeys, "BLOCK_VISITS", 2)
    table = sessions(spark, [(v, i, "20170101", c.upper(), None, 6_000_000 if c.islower() else None) for v, path in PATHS.items() for i, c in enumerate(path)])
    found = {r[0]: r[1:] for r in journeys.channel_attribution_of(table.union(table)).collect()}
    # B's purchase is shared by A and B, C's by four visits; the last two are A's alone.
    assert found == {"A": (24.0, 12.0, 3 + 1.5 + 12), "B": (0.0, 6.0, 3 + 3.0), "C": (0.0, 6.0, 1.5)}


def test_removal_equals_a_direct_solve(spark):
    table = sessions(spark, [(v, i, "20170101", c.upper(), None, 6_000_000 if c.islower() else None) for v, path in PATHS.items() for i, c in enumerate(path)])
    steps, sizes = defaultdict(int), defaultdict(int)
    for path in PATHS.values():
        at = "start"
        for i, c in enumerate(path):
            steps[at, c.upper()] += 1
            at = c.upper()
            sizes[at] += 1
            if c.islower():
                steps[at, "bought"] += 1
                at = "start"
        if at != "start":
            steps[at, "lost"] += 1
    names = ["start", "A", "B", "C"]

    def bought(removed=None):
        matrix, ends = np.eye(4), np.zeros(4)
        for i, before in enumerate(names):
            out = sum(n for (a, _), n in steps.items() if a == before)
            for (a, after), n in steps.items():
                if a == before and after == "bought":
                    ends[i] += n / out
                elif a == before and after in names and after != removed:
                    matrix[i, names.index(after)] -= n / out
        return np.linalg.solve(matrix, ends)[0]

    found = {r["channelGrouping"]: r for r in journeys.channel_removal_effect_of(table.union(table)).collect()}
    effects = {c: 1 - bought(c) / bought() for c in "ABC"}
    for channel, effect in effects.items():
        assert found[channel]["visits"] == sizes[channel]
        assert np.isclose(found[channel]["removal_effect"], effect)
        assert np.isclose(found[channel]["revenue"], 24 * effect / sum(effects.values()))
    nothing = journeys.channel_removal_effect_of(table.where("totals.transactions is null")).collect()
    assert {(r["removal_effect"], r["revenue"]) for r in nothing} == {(None, 0.0)}
    assert journeys.channel_removal_effect_of(table.limit(0)).count() == journeys.return_purchase_curve_of(table.limit(0)).count() == 0


def test_backtest_learns_nothing_from_later_purchases(spark):
    rows = []
    for m, month in enumerate(["201701", "201702", "201703"]):
        for i in range(40):
            visitor = f"{month}-{i}"
            rows.append((visitor, 100 * m + i, month + "05", "A", 1, None))
            if i % 4 == 0:  # half of the buyers come back at once, the others after the last month began
                rows.append((visitor, 1000 + 100 * m + i, (month if i % 8 == 0 else "201703") + "25", "A", None, 1))
    found = [tuple(r) for r in model_studies.model_backtest_of(sessions(spark, rows)).orderBy("month").collect()]
    assert [r[:5] for r in found] == [("201702", 40, 5, 40, 10), ("201703", 80, 10, 40, 10)]
    assert all(0 <= r[5] <= 1 for r in found)
    none = model_studies.model_backtest_of(sessions(spark, [r for r in rows if r[2] < "201703" and r[5] is None])).collect()
    assert [tuple(r) for r in none] == [("201702", 40, 0, 40, 0, None)]


def test_only_separated_classes_have_no_maximum(spark):
    rng = np.random.default_rng(3)
    time = rng.integers(0, 60, 3000)
    label = (rng.random(3000) < 1 / (1 + np.exp(4 - time / 12))).astype(int)
    rows = [(0, int(t), int(y)) for t, y in zip(time, label)]
    shape = f"bounces long, time_on_site long, {LABEL} long"
    fit = lambda table: models.create_model(spark.createDataFrame(table, shape), "logistic_reg", feats.BASIC_FEATURES)
    mixed = [(i % 2, t, y) for i, (_, t, y) in enumerate(rows)]
    assert fit(mixed) and fit([*mixed, (0, 900, 1)]) and fit([*mixed, (0, 90_000, 1)])
    for separated in ([(b, t, int(t > 30)) for b, t, _ in mixed], [(b, t, 0 if b else y) for b, t, y in mixed]):
        with pytest.raises(models.ModelError):
            fit(separated)
