"""Bulk scoring with a classifier trained elsewhere and handed over as weights.

The weights describe a small dense network over named numeric inputs: a list
of layers, each with a weight matrix (inputs x outputs), a bias and an
activation (`relu`, `sigmoid` or `linear`); the last layer has one sigmoid
output, the probability of label 1. A logistic model is the one-layer case.

Scoring runs as `predict_batch_udf`: each task builds the network once and
applies it to Arrow batches with NumPy matrix products, so the weights travel
with the task and rows never leave the executors.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens import EVAL_WINDOW
from visitlens.operators import features as feats
from visitlens.sources.tables import read_sessions

ACTIVATIONS = {
    "relu": lambda x: np.maximum(x, 0.0),
    "sigmoid": lambda x: 0.5 * (1.0 + np.tanh(0.5 * x)),
    "linear": lambda x: x,
}


def parse_weights(text: str) -> dict:
    """Validate a weights document: input names and layer shapes must chain."""
    spec = json.loads(text)
    width = len(spec["inputs"])
    for layer in spec["layers"]:
        matrix = np.asarray(layer["weights"], dtype=float)
        if matrix.ndim != 2 or matrix.shape[0] != width or len(layer["bias"]) != matrix.shape[1]:
            raise ValueError("layer shapes do not chain")
        if layer.get("activation", "linear") not in ACTIVATIONS:
            raise ValueError(f"unknown activation {layer.get('activation')!r}")
        width = matrix.shape[1]
    if width != 1 or spec["layers"][-1].get("activation") != "sigmoid":
        raise ValueError("the last layer must have one sigmoid output")
    return spec


def score_with_weights(rows: DataFrame, spec: dict, prob_col: str = "prob",
                       batch_size: int = 4096) -> DataFrame:
    """Add the network's probability of label 1; NULL inputs are read as 0."""
    layers = [(np.asarray(layer["weights"], dtype=np.float64), np.asarray(layer["bias"], dtype=np.float64),
               layer.get("activation", "linear")) for layer in spec["layers"]]

    def make_predict():
        def predict(inputs: np.ndarray) -> np.ndarray:
            out = inputs.astype(np.float64)
            for matrix, bias, activation in layers:
                out = ACTIVATIONS[activation](out @ matrix + bias)
            return out[:, 0]

        return predict

    network = predict_batch_udf(make_predict, return_type=T.DoubleType(), batch_size=batch_size,
                                input_tensor_shapes=[[len(spec["inputs"])]])
    inputs = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in spec["inputs"]])
    return rows.withColumn(prob_col, network(inputs))


def score_first_visits(spark: SparkSession, table_dir: str, weights_path: str,
                       window: tuple[str, str] = EVAL_WINDOW) -> DataFrame:
    """Score the window's first visits with the weights document at `weights_path` (a one-line text file).

    The document's inputs are names of numeric feature columns.
    """
    spec = parse_weights(spark.read.text(weights_path).first()[0])
    scored = score_with_weights(feats.features_extended(read_sessions(spark, table_dir), window), spec, "prob")
    return scored.select(
        *feats.EXTENDED_COLUMNS, "prob",
        F.when(F.col("prob") > 0.5, 1).otherwise(0).cast("long").alias("predicted"),
    )
