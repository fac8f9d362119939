"""Create, apply and describe classifiers and regressors on feature tables.

`create_model` maps a model type and its options to a fitted model; every
option it accepts takes effect (an option the chosen learner cannot honour is
an error, never silently dropped). `class1_probability` adds the probability
of label 1 for any stored model, and `predict` gives the scoring output with
the predicted class and the per-class probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens import LABEL
from visitlens.operators.boosting import BoostedTreesModel, fit_boosted_trees
from visitlens.operators.encoding import encoder_stages, feature_encoder
from visitlens.operators.features import CATEGORICAL_FEATURES
from visitlens.operators.neural import fit_network

SUPPORTED_TYPES = ("logistic_reg", "boosted_tree_classifier", "linear_reg", "dnn_classifier",
                   "automl_classifier")
PROB = "prob"


class ModelError(ValueError):
    """The training rows or options cannot give a model."""


def split_features(features: list[str]) -> tuple[list[str], list[str]]:
    """Numeric and categorical features, in the given order."""
    numeric = [f for f in features if f not in CATEGORICAL_FEATURES]
    categorical = [f for f in features if f in CATEGORICAL_FEATURES]
    return numeric, categorical


def class_counts(rows: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(rows, rows with label 1) in one aggregation."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos")).first()
    return int(stats["n"]), int(stats["pos"] or 0)


def require_two_classes(rows: DataFrame, label: str = LABEL) -> tuple[int, int]:
    n, pos = class_counts(rows, label)
    if n == 0 or pos == 0 or pos == n:
        raise ModelError(f"training rows need both classes of {label}: {n} rows, {pos} positive")
    return n, pos


# Log-odds that a Newton step still adds after the fit: about 1 without a maximum, nearly 0 at one.
STILL_MOVING = 0.01
GLM_MEAN = "_glm_mean"


def logistic_stages(features: list[str], label: str, reg: float = 0.0) -> list:
    numeric, categorical = split_features(features)
    if not categorical:  # exact Newton steps; one-hot designs are collinear and take L-BFGS
        glm = GeneralizedLinearRegression(
            featuresCol="features", labelCol=label, predictionCol=GLM_MEAN, family="binomial",
            link="logit", regParam=reg, maxIter=50, tol=1e-12,
        )
        return encoder_stages(numeric, categorical) + [glm]
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction",
        probabilityCol="probability", family="binomial", regParam=reg,
        maxIter=100, standardization=True,
    )
    return encoder_stages(numeric, categorical) + [lr]


def fit_neural(rows: DataFrame, features: list[str], label: str, hidden: list[int],
               seed: int = 42) -> PipelineModel:
    """Feed-forward network on standardised, one-hot encoded features."""
    numeric, categorical = split_features(features)
    encoder = feature_encoder(numeric, categorical, scale=True).fit(rows)
    scaler = encoder.stages[-1]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    scale = np.divide(1.0, std, out=np.zeros(len(std)), where=std > 0)
    mlp = fit_network(encoder.transform(rows), [len(mean), *hidden, 2], label, raw=scaler.getInputCol(),
                      mean=mean, scale=scale, seed=seed)
    return PipelineModel(stages=[*encoder.stages, mlp])


def create_model(rows: DataFrame, model_type: str, features: list[str], label: str = LABEL,
                 options: dict | None = None, seed: int = 42, counted: bool = False):
    """Fit a model of `model_type` (any case) on `rows` and return it.

    Options: l2_reg, num_parallel_tree, max_tree_depth, learn_rate, rounds,
    hidden_units; NULL options are unset. `counted` says that the caller has
    made sure of both classes already.
    """
    kind = model_type.strip().lower()
    opts = {k: v for k, v in (options or {}).items() if v is not None}
    if kind not in SUPPORTED_TYPES:
        raise ModelError(f"unsupported model type {model_type!r}")
    if kind == "linear_reg":
        numeric, categorical = split_features(features)
        stages = encoder_stages(numeric, categorical) + [LinearRegression(
            featuresCol="features", labelCol=label, solver="normal",
            regParam=float(opts.pop("l2_reg", 0.0)), elasticNetParam=0.0, standardization=False,
        )]
        _reject_unused(opts, kind)
        return Pipeline(stages=stages).fit(rows)
    if not counted:
        require_two_classes(rows, label)
    if kind == "logistic_reg":
        reg = float(opts.pop("l2_reg", 0.0))
        _reject_unused(opts, kind)
        model = Pipeline(stages=logistic_stages(features, label, reg)).fit(rows)
        if reg == 0 and isinstance(model.stages[-1], GeneralizedLinearRegressionModel):
            require_finite_maximum(model, rows, label)
        return model
    if kind == "dnn_classifier":
        hidden = [int(h) for h in opts.pop("hidden_units", [32, 16])]
        _reject_unused(opts, kind)
        return fit_neural(rows, features, label, hidden, seed)
    if kind == "boosted_tree_classifier":
        numeric, categorical = split_features(features)
        encoder = feature_encoder(numeric, categorical).fit(rows)
        params = {
            "l2_reg": float(opts.pop("l2_reg", 0.0)),
            "num_parallel_tree": int(opts.pop("num_parallel_tree", 1)),
            "max_tree_depth": int(opts.pop("max_tree_depth", 6)),
            "learn_rate": float(opts.pop("learn_rate", 0.3)),
            "rounds": int(opts.pop("rounds", 6)),
        }
        _reject_unused(opts, kind)
        return fit_boosted_trees(rows, encoder, label, seed=seed, **params)
    from visitlens.operators.selection import auto_select

    _reject_unused(opts, kind)
    part = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(5))
    return auto_select(rows.where(part > 0), rows.where(part == 0), features, label, seed=seed, whole=rows).model


def require_finite_maximum(model, rows: DataFrame, label: str) -> None:
    """Fail if the classes are separated, wholly or for a part of the rows: the likelihood then has no maximum.

    At a maximum, one more Newton step moves nothing. Where weights grow without end, every step
    still moves the separated rows' log-odds by about 1, however far it has got.
    """
    fitted = model.stages[-1]
    weights = [*fitted.coefficients.toArray().tolist(), fitted.intercept]
    encoded = model.transform(rows).select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"))
    x = [*[F.col("x")[i] for i in range(len(weights) - 1)], F.lit(1.0)]
    odds = sum((F.lit(w) * v for w, v in zip(weights, x)), F.lit(0.0))
    # Written with the smaller of both chances, which keeps its digits however near to 0 it is.
    small = F.exp(-F.abs(odds)) / (1 + F.exp(-F.abs(odds)))
    residual = F.when(F.col("y") == (odds > 0).cast("double"), small).otherwise(1 - small) * (2 * F.col("y") - 1)
    places = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = encoded.agg(*[F.sum(residual * v) for v in x], *[F.sum(small * (1 - small) * x[i] * x[j]) for i, j in places],
                       *[F.max(F.abs(v)) for v in x]).first()
    curvature = np.zeros((len(x), len(x)))
    for (i, j), value in zip(places, sums[len(x):]):
        curvature[i, j] = curvature[j, i] = value
    size = np.maximum(np.array(sums[-len(x):], dtype=float), 1e-300)
    # Scaled to features of size 1, so that no unit makes the matrix look singular.
    step = np.linalg.pinv(curvature / np.outer(size, size), rcond=0, hermitian=True) @ (np.array(sums[:len(x)]) / size)
    if not np.isfinite(step).all() or np.abs(step).max() > STILL_MOVING:
        raise ModelError("the classes are separable; the likelihood has no finite maximum")


def _reject_unused(opts: dict, kind: str) -> None:
    if opts:
        raise ModelError(f"options {sorted(opts)} do not apply to {kind}")


def class1_probability(model, rows: DataFrame, prob_col: str = PROB) -> DataFrame:
    """Add the model's probability of label 1 to every row, keeping the input columns."""
    if isinstance(model, BoostedTreesModel):
        return model.transform(rows, prob_col)
    scored = model.transform(rows)
    if isinstance(model.stages[-1], GeneralizedLinearRegressionModel):
        scored = scored.withColumn(prob_col, F.col(GLM_MEAN))
    else:
        scored = scored.withColumn(prob_col, vector_to_array("probability")[1])
    helper = [c for c in scored.columns if c not in rows.columns and c != prob_col]
    return scored.drop(*helper)


def predict(model, rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Input columns, `predicted_<label>` (1 when p > 0.5) and `predicted_<label>_probs`.

    The probabilities array holds label 1 first, then label 0; rows are ordered
by the predicted class, then by probability, descending.
    """
    scored = class1_probability(model, rows, "_p1")
    probs = F.array(
        F.struct(F.lit(1).cast("long").alias("label"), F.col("_p1").alias("prob")),
        F.struct(F.lit(0).cast("long").alias("label"), (F.lit(1.0) - F.col("_p1")).alias("prob")),
    )
    out = scored.select(
        *rows.columns,
        F.when(F.col("_p1") > 0.5, 1).otherwise(0).cast("long").alias(f"predicted_{label}"),
        probs.alias(f"predicted_{label}_probs"),
    )
    # Probability and id after the class let the sort spread one class over many tasks.
    ids = [c for c in ("unique_session_id",) if c in rows.columns]
    return out.orderBy(F.desc(f"predicted_{label}"), F.desc(F.col(f"predicted_{label}_probs")[0]["prob"]), *ids)


def decision_tree_stages(features: list[str], label: str, depth: int = 6, seed: int = 42) -> list:
    numeric, categorical = split_features(features)
    return encoder_stages(numeric, categorical) + [DecisionTreeClassifier(
        featuresCol="features", labelCol=label, maxDepth=depth, seed=seed,
    )]

