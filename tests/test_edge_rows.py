"""Small sessions built here, with exact expected answers.

All rows below are made up for the test: fifteen sessions that hit the edge
cases (a label from a later window, a first-visit purchase, NULL fills, zero
transactions, empty and NULL hits, a buyer without a first visit, id
collisions without a separator, one session across midnight), and ten scored
rows for the metric operators.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from visitlens import EVAL_WINDOW, LABEL, SCORE_WINDOW, TRAIN_WINDOW
from visitlens.functions.columns import quality_band
from visitlens.operators import features as feats
from visitlens.operators import metrics
from visitlens.operators.labels import return_buyer_counts, return_buyer_labels
from visitlens.plans.products import top_products_of
from visitlens.plans.traffic import conversion_rate_of
from visitlens.sources.tables import SESSION_SCHEMA

MUG2 = ("Mug", "Home", 2, None)
PRODUCTS = {
    (2, "3"): [MUG2],
    (2, "6"): [("Mug", "Home", 2, 25000000), ("Cap", "Wear", 1, 10500000)],
    (3, "6"): [("Mug", "Home", 1, 12500000)],
    (5, "2"): [("Pen", "Office", None, None)],
    (10, "6"): [("Cap", "Wear", 1, 10500000)],
}

# row, visitor, visitId, date, newVisits, transactions, bounces, timeOnSite, pageviews, country, actions
ROWS = [
    (1, "A", 1, "20160801", 1, None, None, 300, 5, "US", ["1", "2"]),
    (2, "A", 2, "20170715", None, 1, None, 600, 9, "US", ["3", "6"]),
    (3, "B", 1, "20170430", 1, 1, None, 200, 4, "US", ["6", "2"]),
    (4, "C", 1, "20170501", 1, None, 1, None, None, None, ["0"]),
    (5, "C", 2, "20170502", None, 0, None, 10, 2, None, ["2"]),
    (6, "D", 1, "20170630", 1, None, None, 50, 1, "US", []),
    (7, "E", 1, "20170701", 1, None, None, 40, 1, "US", None),
    (8, "F", 1, "20170801", 1, None, None, 30, 2, "NZ", ["5"]),
    (9, "G", 1, "20170802", 1, None, None, 20, 2, "US", ["1"]),
    (10, "H", 5, "20170110", None, 2, None, 90, 3, "US", ["6"]),
    (11, "I", 1, "20170111", 0, 1, None, 80, 3, "US", ["6"]),
    (12, "1", 23, "20161001", 1, None, None, 60, 2, "US", ["1"]),
    (13, "12", 3, "20161001", 1, None, None, 60, 2, "US", ["4"]),
    (14, "J", 7, "20161101", 1, None, None, 70, 2, "US", ["1"]),
    (15, "J", 7, "20161102", 1, None, None, 70, 2, "US", ["3"]),
]


def _product(name, category, qty, revenue):
    return {"productSKU": None, "v2ProductName": name, "v2ProductCategory": category,
            "productQuantity": qty, "productPrice": None, "localProductRevenue": revenue,
            "isImpression": False}


def _session(row):
    n, visitor, visit, date, new, tx, bounces, tos, pv, country, actions = row
    hits = None
    if actions is not None:
        hits = [
            {"hitNumber": i + 1, "time": 0, "type": "PAGE", "page": {"hostname": "h", "pagePath": "/"},
             "eCommerceAction": {"action_type": a, "step": None},
             "product": [_product(*p) for p in PRODUCTS.get((n, a), [])]}
            for i, a in enumerate(actions)
        ]
    return {
        "fullVisitorId": visitor, "visitId": visit, "visitNumber": 1, "visitStartTime": visit,
        "date": date, "channelGrouping": "Direct",
        "totals": {"visits": 1, "hits": None, "pageviews": pv, "timeOnSite": tos, "bounces": bounces,
                   "transactions": tx, "transactionRevenue": None, "newVisits": new},
        "trafficSource": {"source": "(direct)", "medium": "(none)", "campaign": None, "keyword": None},
        "device": {"deviceCategory": "desktop", "browser": None, "operatingSystem": None, "isMobile": False},
        "geoNetwork": {"country": country, "city": None, "continent": None},
        "hits": hits,
    }


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame([_session(r) for r in ROWS], SESSION_SCHEMA)


def test_conversion_rate(sessions):
    row = conversion_rate_of(sessions).first()
    assert (row["total_visitors"], row["total_purchasers"]) == (12, 5)
    assert row["conversion_rate"] == pytest.approx(5 / 12)


def test_top_products(sessions):
    rows = [tuple(r) for r in top_products_of(sessions).collect()]
    assert rows == [("Mug", "Home", 5, 37.5), ("Cap", "Wear", 2, 21.0), ("Pen", "Office", None, None)]


def test_labels_and_counts(sessions):
    labels = {r["fullVisitorId"]: r[LABEL] for r in return_buyer_labels(sessions).collect()}
    assert {v for v, label in labels.items() if label == 1} == {"A", "H"}
    assert len(labels) == 12
    counts = {r[LABEL]: r["total_visitors"] for r in return_buyer_counts(sessions).collect()}
    assert counts == {0: 10, 1: 2}


def test_basic_windows(sessions):
    sizes = [feats.features_basic(sessions, w).count() for w in (TRAIN_WINDOW, EVAL_WINDOW, SCORE_WINDOW, None)]
    assert sizes == [6, 2, 2, 11]


def test_longest_first_visits(sessions):
    tos = [r["time_on_site"] for r in feats.longest_first_visits(sessions).collect()]
    assert tos == [300, 200, 70, 70, 60, 60, 50, 40, 30, 20]


def test_extended_training_rows(sessions):
    rows = feats.extended_rows(sessions, TRAIN_WINDOW, "").collect()
    progress = {r["unique_session_id"]: r["latest_ecommerce_progress"] for r in rows}
    assert progress == {"A1": 2, "B1": 6, "123": 4, "J7": 3}
    assert feats.features_extended(sessions, TRAIN_WINDOW).count() == 4
    assert feats.extended_rows(sessions, TRAIN_WINDOW, "-").count() == 5


def test_extended_evaluation_row(sessions):
    (row,) = feats.features_extended(sessions, EVAL_WINDOW).collect()
    assert (row[LABEL], row["latest_ecommerce_progress"], row["bounces"], row["time_on_site"],
            row["pageviews"], row["country"]) == (0, 0, 1, 0, None, "")


def test_scoring_row(sessions):
    (row,) = feats.features_scoring(sessions, SCORE_WINDOW).collect()
    assert (row["unique_session_id"], row["latest_ecommerce_progress"]) == ("F-1", 5)


SCORES = [(1, 0.9, 1), (2, 0.8, 1), (3, 0.8, 0), (4, 0.5, 1), (5, 0.45, 0),
          (6, 0.4, 0), (7, 0.3, 0), (8, 0.3, 0), (9, 0.2, 1), (10, 0.1, 0)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORES, "id long, score double, label long").withColumn("g", F.lit("m"))


def test_auc_and_band(scored):
    row = metrics.evaluate_auc(scored, ["g"]).first()
    assert row["roc_auc"] == pytest.approx(17.5 / 24)
    assert row["model_quality"] == "not great"


def test_quality_band_bounds(spark):
    df = spark.createDataFrame([(0.91,), (0.9,), (0.8,), (0.7,), (None,)], "a double")
    assert [r[0] for r in df.select(quality_band(F.col("a"))).collect()] == [
        "good", "fair", "not great", "poor", "poor"]


def test_top_fraction_breaks_ties_by_id(scored):
    rows = metrics.top_fraction(scored, ["g"], ["id"], 0.2).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in rows] == [(1, 1), (2, 2)]


def test_lift(scored):
    row = metrics.lift_table(scored, ["g"], ["id"], (0.2,)).first()
    assert (row["buyer_rate"], row["capture_rate"], row["base_rate"], row["lift"]) == pytest.approx(
        (1.0, 0.5, 0.4, 2.5))


def test_roc_points(scored):
    assert metrics.roc_points(scored, ["g"]).count() == 8


def test_confusion(scored):
    row = metrics.confusion_metrics(scored, ["g"], 0.5).first()
    assert (row["tp"], row["fp"], row["tn"], row["fn"]) == (2, 1, 5, 2)
    assert (row["accuracy"], row["precision"], row["recall"]) == pytest.approx((0.7, 2 / 3, 0.5))


def test_auc_on_one_class_is_null(spark):
    one_class = spark.createDataFrame([(1, 0.3, 0), (2, 0.6, 0)], "id long, score double, label long")
    row = metrics.evaluate_auc(one_class.withColumn("g", F.lit(1)), ["g"]).first()
    assert row["roc_auc"] is None and row["model_quality"] == "poor"


def test_ranks_are_a_permutation_under_heavy_ties(spark):
    # Made-up scores: a third of the rows share one score.
    rows = [(i, 0.5 if i % 3 == 0 else i / 1000.0, i % 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score double, label long").withColumn("g", F.lit(1))
    ranked = metrics.ranked(df, ["g"], ["id"]).toPandas()
    assert sorted(ranked["rank"]) == list(range(1, 3001))
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_rank = ranked.sort_values("rank")["id"].tolist()
    assert by_rank == [r[0] for r in expected]


def test_auc_and_roc_match_all_pairs(spark):
    # Made-up scores over three groups, with ties inside each.
    rows = [(g, i, round((i * 7919 % 1000) / 1000.0, 2), (i * 31) % 5 == 0) for g in "abc" for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, score double, label boolean").withColumn(
        "label", F.col("label").cast("long"))
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        pos = part[part.label == 1].score.to_numpy()
        neg = part[part.label == 0].score.to_numpy()
        wins = sum((p > neg).sum() + 0.5 * (p == neg).sum() for p in pos)
        expected = wins / (len(pos) * len(neg))
        got = metrics.auc_table(df, ["g"]).where(F.col("g") == g).first()["roc_auc"]
        assert got == pytest.approx(expected, rel=1e-12)
    roc = metrics.roc_points(df, ["g"]).toPandas()
    for _, r in roc.iterrows():
        part = pdf[pdf.g == r["g"]]
        hit = part[part.score >= r["threshold"]]
        assert (r["tp"], r["fp"]) == (int(hit.label.sum()), int((1 - hit.label).sum()))
