"""Weights of a feed-forward classifier, fitted by L-BFGS on all rows at once.

Spark's `MultilayerPerceptronClassifier` gives the starting weights and holds the fitted ones,
so models are stored and applied as any other. The fit itself packs the encoded rows once into
cached blocks that hold only their nonzero values. Each step is one pass over these blocks: a task
sums loss and gradient of its rows with matrix products and returns one gradient, whatever
number of rows it has. The driver holds a few gradients of the size of the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
# Steps that the next direction is made from, and steps over which the loss must still fall.
MEMORY = 10


def pack_rows(encoded: DataFrame, features: str, label: str) -> DataFrame:
    """Blocks of rows: places and values of their nonzero features, and their labels."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at:at + BLOCK_ROWS]
                x = np.stack(part["x"].to_numpy()).astype(np.float32).ravel()
                places = np.flatnonzero(x)
                yield pd.DataFrame({"places": [places.astype(np.uint32).tobytes()], "values": [x[places].tobytes()],
                                    "labels": [part["y"].to_numpy(dtype=np.uint8).tobytes()]})

    rows = encoded.select(vector_to_array(features, "float32").alias("x"), F.col(label).cast("int").alias("y"))
    # One task for each core: a pass then returns as many gradients as there are cores.
    return (rows.mapInPandas(pack, "places binary, values binary, labels binary")
            .coalesce(encoded.sparkSession.sparkContext.defaultParallelism))


def split_weights(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Matrix and offsets of each layer, as views of the flat weights."""
    parts, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        end = at + n_in * n_out
        parts.append((weights[at:end].reshape(n_in, n_out), weights[end:end + n_out]))
        at = end + n_out
    return parts


def loss_and_gradient(x: np.ndarray, y: np.ndarray, weights: np.ndarray, layers: list[int]) -> tuple[float, np.ndarray]:
    """Summed cross-entropy of the rows `x` with classes `y`, and its gradient: sigmoid layers, softmax at the end."""
    parts = split_weights(weights.astype(x.dtype), layers)
    outputs = [x]
    with np.errstate(over="ignore"):  # an infinite exponential gives the right 0
        for matrix, offset in parts[:-1]:
            out = outputs[-1] @ -matrix
            out -= offset
            np.exp(out, out=out)
            out += 1
            outputs.append(np.reciprocal(out, out=out))
    # A row for each class: sums over few classes then run along the rows of `x`.
    odds = parts[-1][0].T @ outputs[-1].T + parts[-1][1][:, None]
    odds -= odds.max(axis=0)
    chance = np.exp(odds)
    total = chance.sum(axis=0)
    each = np.arange(len(y))
    loss = float((np.log(total) - odds[y, each]).sum(dtype=np.float64))
    chance /= total
    chance[y, each] -= 1
    delta = chance.T
    gradient = np.zeros(len(weights))
    for (matrix, _), (to_matrix, to_offset), output in zip(parts[::-1], split_weights(gradient, layers)[::-1], outputs[::-1]):
        to_matrix[:], to_offset[:] = output.T @ delta, delta.sum(axis=0)
        if output is not x:
            delta = delta @ matrix.T
            delta *= output
            delta *= 1 - output
    return loss, gradient


def minimise(value: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int,
             tolerance: float = 1e-6) -> np.ndarray:
    """L-BFGS; each step length is found by bisection until the loss falls and its slope flattens."""
    at, (loss, slope) = start, value(start)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    losses = [loss]
    for _ in range(steps):
        direction, shares = -slope, []
        for move, turn in reversed(moves):
            shares.append(move @ direction / (move @ turn))
            direction = direction - shares[-1] * turn
        if moves:
            direction = direction * (moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1]))
        for (move, turn), share in zip(moves, reversed(shares)):
            direction = direction + (share - turn @ direction / (move @ turn)) * move
        fall = slope @ direction
        length, low, high = 1.0 if moves else 1 / max(np.linalg.norm(slope), 1e-12), 0.0, np.inf
        for _ in range(20):
            new = at + length * direction
            new_loss, new_slope = value(new)
            if not new_loss <= loss + 1e-4 * length * fall:
                high = length
            elif new_slope @ direction < 0.9 * fall:
                low = length
            else:
                break
            length = (low + high) / 2 if np.isfinite(high) else 2 * length
        if not new_loss < loss:
            break
        if (new - at) @ (new_slope - slope) > 0:
            moves = [*moves, (new - at, new_slope - slope)][-MEMORY:]
        at, loss, slope = new, new_loss, new_slope
        losses.append(loss)
        if len(losses) > MEMORY and losses[-1 - MEMORY] - loss <= tolerance * abs(loss):
            break
        if np.linalg.norm(slope) <= tolerance * max(abs(loss), 1e-8):
            break
    return at


def as_model(spark: SparkSession, layers: list[int], features: str, label: str, seed: int,
             weights: np.ndarray | None = None) -> MultilayerPerceptronClassificationModel:
    """A network with these weights, or with random ones to start from."""
    given = {} if weights is None else {"initialWeights": Vectors.dense(weights)}
    row = spark.createDataFrame([(Vectors.dense(np.zeros(layers[0])), 0.0)], [features, label])
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=layers, maxIter=0, seed=seed,
                                          **given).fit(row)


def fit_network(encoded: DataFrame, layers: list[int], label: str, features: str = "features", raw: str | None = None,
                mean: np.ndarray | None = None, scale: np.ndarray | None = None, steps: int = 200,
                seed: int = 42) -> MultilayerPerceptronClassificationModel:
    """Fit a network for the column `features`.

    If `features` is (`raw` - `mean`) * `scale`, name these: `raw` has few nonzero values to keep and move.
    """
    spark, width = encoded.sparkSession, layers[0]
    mean = np.zeros(width) if mean is None else mean
    scale = np.ones(width) if scale is None else scale
    blocks = pack_rows(encoded, raw or features, label).rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def value(weights: np.ndarray) -> tuple[float, np.ndarray]:
        # The same network for the raw values: the first layer scales and shifts them.
        weights = weights.copy()
        matrix, offset = split_weights(weights, layers)[0]
        matrix *= scale[:, None]
        offset -= mean @ matrix

        def add_up(part: Iterator[Row]) -> Iterator[tuple[int, float, np.ndarray]]:
            rows, loss, gradient = 0, 0.0, np.zeros(len(weights))
            for places, values, labels in part:
                y = np.frombuffer(labels, dtype=np.uint8)
                x = np.zeros(len(y) * width, dtype=np.float32)
                x[np.frombuffer(places, dtype=np.uint32)] = np.frombuffer(values, dtype=np.float32)
                more, slope = loss_and_gradient(x.reshape(-1, width), y, weights, layers)
                rows, loss, gradient = rows + len(y), loss + more, gradient + slope
            yield rows, loss, gradient

        counts, losses, gradients = zip(*blocks.mapPartitions(add_up).collect())
        gradient = sum(gradients) / sum(counts)
        matrix, offset = split_weights(gradient, layers)[0]
        matrix -= np.outer(mean, offset)
        matrix *= scale[:, None]
        return sum(losses) / sum(counts), gradient

    try:
        start = as_model(spark, layers, features, label, seed).weights.toArray()
        return as_model(spark, layers, features, label, seed, minimise(value, start, steps))
    finally:
        blocks.unpersist()
