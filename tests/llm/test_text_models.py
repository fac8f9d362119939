"""Learned operators on invented documents: held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from visitlens.llm import byte_language, passage_quality
from visitlens.llm.common import held_out

SYLLABLES = {"aa": ("ba", "lo", "mi", "tar", "eno"), "bb": ("sch", "ü", "gek", "urf", "tz")}


def prose(rng: random.Random, language: str, words: int = 90) -> str:
    made = ["".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(made) + "."


def invented(spark, n: int = 600):
    """Invented prose; every third text is spoiled by shouting or by symbols."""
    rng, rows = random.Random(4), []
    for i in range(n):
        language = "aabb"[2 * (i % 2):][:2]
        text, good = prose(rng, language), int(i % 3 > 0)
        if not good:
            text = text.replace(" ", "!! " if i % 2 else " ### ").upper()
        rows.append((i, text, language, good))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(2)


ODD = [(9001, None, None, 1), (9002, "", "aa", 0), (9003, " \n\t ", "aa", None), (9004, "1234 %% 5", "bb", 1)]


def test_language_of_unseen_documents(spark):
    docs = invented(spark)
    odd = spark.createDataFrame(ODD, docs.schema)
    network = byte_language.fit_languages(docs.union(odd), ~held_out(F.col("doc_id")), epochs=3)
    found = {r["doc_id"]: r for r in byte_language.predict_languages(docs.union(odd), network).collect()}
    assert len(found) == 604
    for doc_id in (9001, 9002, 9003, 9004):
        assert (found[doc_id]["lang_pred"], found[doc_id]["score"]) == ("und", 0.0)
    unseen = docs.where(held_out(F.col("doc_id"))).select("doc_id", "lang").collect()
    assert np.mean([found[r["doc_id"]]["lang_pred"] == r["lang"] for r in unseen]) > 0.97


def test_quality_of_unseen_documents(spark):
    docs = invented(spark)
    odd = spark.createDataFrame(ODD, docs.schema)
    labels = docs.union(odd).select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    model = passage_quality.fit_quality(docs.union(odd), labels)
    scores = {r["doc_id"]: r["score"] for r in passage_quality.score_quality(docs.union(odd), model).collect()}
    assert np.allclose([scores[9001], scores[9002]], scores[9003]) and 0 < scores[9001] < 1
    assert all(0 <= s <= 1 for s in scores.values())
    unseen = docs.where(held_out(F.col("doc_id"))).select("doc_id", "quality").collect()
    assert np.mean([(scores[r["doc_id"]] >= 0.5) == bool(r["quality"]) for r in unseen]) > 0.97
    kept = passage_quality.keep_good(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert kept.count() == sum(scores[i] >= 0.5 for i in range(600))


def test_attention_gradient_matches_differences():
    rng = np.random.default_rng(0)
    model = passage_quality.AttentionPooling()
    rows = rng.normal(size=(9, passage_quality.FEATURES))
    first, labels = np.array([0, 4]), np.array([1.0, 0.0])
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss() -> float:
        p = model.forward(rows, first)["p"]
        return -float(np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    for name, gradient in model.gradients(rows, first, labels).items():
        weight, at = model.weights[name].reshape(-1), 0
        weight[at] += 1e-5
        up = loss()
        weight[at] -= 2e-5
        down = loss()
        weight[at] += 1e-5
        assert abs((up - down) / 2e-5 - gradient.reshape(-1)[at]) < 1e-6, name


def test_models_without_any_label(spark):
    empty = invented(spark, 3).limit(0)
    network = byte_language.fit_languages(empty, F.lit(True))
    assert byte_language.predict_languages(empty, network).count() == 0
    model = passage_quality.fit_quality(empty, empty.select("doc_id", "quality"))
    assert passage_quality.score_quality(empty, model).count() == 0


def test_quality_of_empty_texts_is_learned(spark):
    docs = invented(spark).where("doc_id < 300")
    for quality in (0, 1):
        empty = spark.createDataFrame([(5000 + i, "" if i % 2 else None, "aa", quality) for i in range(60)], docs.schema)
        model = passage_quality.fit_quality(docs.union(empty), docs.union(empty).select("doc_id", "quality"))
        scores = passage_quality.score_texts(["", None, " \n"], model)
        assert np.allclose(scores, scores[0]) and (scores[0] > 0.5) == bool(quality)
