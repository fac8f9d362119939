"""Train, store, evaluate and apply the purchase models.

Three models predict whether a first-time visitor buys on a later visit: a
two-feature logistic model, a nine-feature logistic model, and boosted trees
on the nine features (L2 0.1, 8 parallel trees, depth 10). Training rows are first visits of
20160801-20170430, evaluation rows 20170501-20170630 and scoring rows
20170701-20170801; labels always look at the whole table.

Evaluation and prediction jobs load the stored model by name; when a name has
never been trained on this dataset they train it first, so each job can run on
its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens import EVAL_WINDOW, LABEL, SCORE_WINDOW, TRAIN_WINDOW
from visitlens.functions.columns import quality_band
from visitlens.operators import features as feats
from visitlens.operators import models
from visitlens.operators.metrics import auc_table
from visitlens.sources.model_store import has_model, load_model, save_model
from visitlens.sources.tables import read_sessions

BASIC = "visitor_logit_basic"
EXTENDED = "visitor_logit_ext"
BOOSTED = "visitor_gbt"
BOOSTED_OPTIONS = {"l2_reg": 0.1, "num_parallel_tree": 8, "max_tree_depth": 10}


def _evaluation(model, rows: DataFrame) -> DataFrame:
    """roc_auc, model_quality, evaluated_rows, positives of `model` on labelled rows."""
    scored = models.class1_probability(model, rows, "_p").select(
        F.lit(1).alias("_g"), F.col("_p").alias("score"), F.col(LABEL).alias("label")
    )
    return auc_table(scored, ["_g"]).select(
        "roc_auc",
        quality_band(F.col("roc_auc")).alias("model_quality"),
        F.col("rows").alias("evaluated_rows"),
        "positives",
    )


# --- two-feature logistic model ----------------------------------------------------

def fit_basic(sessions: DataFrame, window: tuple[str, str] = TRAIN_WINDOW):
    """Maximum-likelihood logistic model on (bounces, time_on_site); fails without a finite optimum."""
    rows = feats.features_basic(sessions, window).persist()
    try:
        models.require_two_classes(rows)
        model = models.create_model(rows, "logistic_reg", feats.BASIC_FEATURES, counted=True)
        lr = model.stages[-1]
        weights = [lr.intercept, *lr.coefficients.toArray().tolist()]
        if not all(math.isfinite(w) for w in weights):
            raise models.ModelError("logistic fit did not converge to finite weights")
    finally:
        rows.unpersist()
    return model, weights


def train_model_basic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit and store the two-feature model; one row per term with its weight."""
    model, weights = fit_basic(read_sessions(spark, table_dir))
    save_model(spark, table_dir, BASIC, model)
    terms = ["intercept", *feats.BASIC_FEATURES]
    return spark.createDataFrame(list(zip(terms, weights)), "term string, weight double")


def _stored(spark: SparkSession, table_dir: str, name: str):
    if not has_model(spark, table_dir, name):
        TRAINERS[name](spark, table_dir)
    return load_model(spark, table_dir, name)


def evaluate_model_basic(spark: SparkSession, table_dir: str) -> DataFrame:
    model = _stored(spark, table_dir, BASIC)
    rows = feats.features_basic(read_sessions(spark, table_dir), EVAL_WINDOW)
    return _evaluation(model, rows)


# --- nine-feature models --------------------------------------------------------------

def _train_extended_model(spark: SparkSession, table_dir: str, name: str, model_type: str,
                          options: dict | None) -> tuple[object, int, int]:
    rows = feats.features_extended(read_sessions(spark, table_dir), TRAIN_WINDOW).persist()
    try:
        n, pos = models.require_two_classes(rows)
        model = models.create_model(rows, model_type, feats.EXTENDED_FEATURES, LABEL, options, counted=True)
    finally:
        rows.unpersist()
    save_model(spark, table_dir, name, model)
    return model, n, pos


def train_model_extended(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit and store the nine-feature logistic model with its encoder."""
    _, n, pos = _train_extended_model(spark, table_dir, EXTENDED, "logistic_reg", None)
    return spark.createDataFrame(
        [(EXTENDED, "logistic_reg", n, pos)],
        "model_name string, model_type string, training_rows long, positives long",
    )


def train_boosted_trees(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit and store the boosted-tree classifier with all three options in effect."""
    _, n, pos = _train_extended_model(spark, table_dir, BOOSTED, "boosted_tree_classifier",
                                      BOOSTED_OPTIONS)
    o = BOOSTED_OPTIONS
    return spark.createDataFrame(
        [(BOOSTED, "boosted_tree_classifier", n, pos, o["l2_reg"], o["num_parallel_tree"],
          o["max_tree_depth"])],
        "model_name string, model_type string, training_rows long, positives long, l2_reg double, "
        "num_parallel_tree long, max_tree_depth long",
    )


def evaluate_model_extended(spark: SparkSession, table_dir: str) -> DataFrame:
    model = _stored(spark, table_dir, EXTENDED)
    return _evaluation(model, feats.features_extended(read_sessions(spark, table_dir), EVAL_WINDOW))


def evaluate_boosted_trees(spark: SparkSession, table_dir: str) -> DataFrame:
    model = _stored(spark, table_dir, BOOSTED)
    return _evaluation(model, feats.features_extended(read_sessions(spark, table_dir), EVAL_WINDOW))


def predict_model_extended(spark: SparkSession, table_dir: str) -> DataFrame:
    model = _stored(spark, table_dir, EXTENDED)
    return models.predict(model, feats.features_scoring(read_sessions(spark, table_dir), SCORE_WINDOW))


def predict_boosted_trees(spark: SparkSession, table_dir: str) -> DataFrame:
    model = _stored(spark, table_dir, BOOSTED)
    return models.predict(model, feats.features_scoring(read_sessions(spark, table_dir), SCORE_WINDOW))


TRAINERS = {
    BASIC: train_model_basic,
    EXTENDED: train_model_extended,
    BOOSTED: train_boosted_trees,
}
