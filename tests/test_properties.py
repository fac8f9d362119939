"""Properties on generated sessions, checked against plain-Python versions of the same rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from visitlens import LABEL
from visitlens.operators.features import checkout_progress
from visitlens.operators.labels import return_buyer_counts, return_buyer_labels
from visitlens.plans.traffic import conversion_rate_of
from visitlens.sources.tables import SESSION_SCHEMA

# Generated rows are made up for the test: a few visitors, visits and steps,
# with NULLs, zero transactions and repeats on purpose.
visitors = st.sampled_from(["1", "12", "7000000000000000007", "b"])
steps = st.lists(st.sampled_from(["0", "1", "2", "3", "4", "5", "6", "x"]), max_size=4)
rows = st.lists(
    st.tuples(visitors, st.integers(1, 3), st.sampled_from([None, 0, 1]),
              st.sampled_from([None, 0, 1, 2]), st.one_of(st.none(), steps)),
    min_size=1, max_size=12,
)


def _session(visitor, visit, new, tx, actions):
    hits = None if actions is None else [
        {"hitNumber": i, "time": 0, "type": "PAGE", "page": None,
         "eCommerceAction": {"action_type": a, "step": None}, "product": []}
        for i, a in enumerate(actions)
    ]
    return {"fullVisitorId": visitor, "visitId": visit, "visitNumber": 1, "visitStartTime": visit,
            "date": "20170101", "channelGrouping": "Direct",
            "totals": {"visits": 1, "hits": None, "pageviews": None, "timeOnSite": None, "bounces": None,
                       "transactions": tx, "transactionRevenue": None, "newVisits": new},
            "trafficSource": None, "device": None, "geoNetwork": None, "hits": hits}


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows)
def test_labels_counts_and_conversion(spark, generated):
    df = spark.createDataFrame([_session(*r) for r in generated], SESSION_SCHEMA).repartition(3)
    expected = {}
    for visitor, _, new, tx, _ in generated:
        expected[visitor] = max(expected.get(visitor, 0), int(new is None and tx is not None and tx > 0))
    got = {r["fullVisitorId"]: r[LABEL] for r in return_buyer_labels(df).collect()}
    assert got == expected
    counts = {r[LABEL]: r["total_visitors"] for r in return_buyer_counts(df).collect()}
    assert sum(counts.values()) == len(expected)
    row = conversion_rate_of(df).first()
    buyers = {v for v, _, _, tx, _ in generated if tx is not None}
    assert (row["total_visitors"], row["total_purchasers"]) == (len(expected), len(buyers))


@SETTINGS
@given(rows)
def test_progress_is_the_numeric_maximum(spark, generated):
    df = spark.createDataFrame([_session(*r) for r in generated], SESSION_SCHEMA).repartition(2)
    expected = {}
    for visitor, visit, _, _, actions in generated:
        if not actions:
            continue
        numbers = [int(a) for a in actions if a.isdigit()]
        best = max(numbers) if numbers else None
        key = (visitor, visit)
        if key in expected:
            old = expected[key]
            best = old if best is None else best if old is None else max(old, best)
        expected[key] = best
    got = {(r["fullVisitorId"], r["visitId"]): r["latest_ecommerce_progress"]
           for r in checkout_progress(df).collect()}
    assert got == expected


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_results_do_not_depend_on_partitioning(spark):
    import os

    from pyspark.sql import functions as F

    from tests.conftest import data_root
    from visitlens import TRAIN_WINDOW
    from visitlens.operators.features import features_extended
    from visitlens.operators.merge import latest_exports
    from visitlens.plans.products import top_products_of
    from visitlens.plans.quality import session_quality_report_of
    from visitlens.sources.tables import read_intraday, read_sessions

    table_dir = os.path.join(data_root(), "odd")
    sessions = read_sessions(spark, table_dir)
    intraday = read_intraday(spark, table_dir)
    reports = {
        "labels": lambda s, i: return_buyer_labels(s),
        "conversion": lambda s, i: conversion_rate_of(s),
        "progress": lambda s, i: checkout_progress(s),
        "features": lambda s, i: features_extended(s, TRAIN_WINDOW),
        "quality": lambda s, i: session_quality_report_of(s),
        "top_products": lambda s, i: top_products_of(s),
        "latest_exports": lambda s, i: latest_exports(i).drop("hits"),
    }
    base = {name: _rows(job(sessions, intraday)) for name, job in reports.items()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, shuffle in ((1, "1"), (7, "3"), (23, "16")):
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            s = sessions.repartition(parts, F.rand(parts))
            i = intraday.repartition(parts, F.rand(parts + 1))
            for name, job in reports.items():
                assert _rows(job(s, i)) == base[name], (name, parts)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
