"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over a fixed-length window of UTF-8 bytes, each keeps
its strongest answer, and a softmax over those answers names the language. A text is
cut into such windows, all of them are scored, and their probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
DIMENSIONS = 8
BATCH = 64
UNDETERMINED = "und"


def windows(text: str) -> np.ndarray:
    """All bytes of the lower-cased text as rows of WINDOW, the last one filled up with spaces."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    rows = np.full((max(1, -(-len(raw) // WINDOW)), WINDOW), 0x20, dtype=np.uint8)
    rows.reshape(-1)[:len(raw)] = raw
    return rows


class ByteNetwork:
    """Embedding, one convolution for each width, max pooling and softmax; trained with Adam."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.weights = {"bytes": start(256, DIMENSIONS) * 4, "out": start(FILTERS * len(WIDTHS), len(languages)),
                        "bias": np.zeros(len(languages), dtype=np.float32)}
        for width in WIDTHS:
            self.weights[f"w{width}"] = start(width * DIMENSIONS, FILTERS)
            self.weights[f"b{width}"] = np.zeros(FILTERS, dtype=np.float32)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest answer in each row, and where it was."""
        embedded = self.weights["bytes"][rows]
        answers, places = [], []
        for width in WIDTHS:
            last = WINDOW - width + 1
            spans = np.concatenate([embedded[:, i:i + last] for i in range(width)], axis=2)
            response = spans.reshape(-1, width * DIMENSIONS) @ self.weights[f"w{width}"]
            response = response.reshape(len(rows), last, FILTERS)
            place = response.argmax(axis=1)
            places.append(place)
            answers.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0] + self.weights[f"b{width}"])
        return np.concatenate(answers, axis=1), places

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        found = []
        for at in range(0, len(rows), BATCH):
            answers, _ = self.pooled(rows[at:at + BATCH])
            found.append(softmax(np.maximum(answers, 0) @ self.weights["out"] + self.weights["bias"]))
        return np.concatenate(found)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        answers, places = self.pooled(rows)
        active = np.maximum(answers, 0)
        error = softmax(active @ self.weights["out"] + self.weights["bias"])
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        made = {"out": active.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (answers > 0)
        for i, (width, place) in enumerate(zip(WIDTHS, places)):
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            seen = rows[np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(width)]
            spans = self.weights["bytes"][seen].reshape(len(rows), FILTERS, -1)
            made[f"w{width}"] = np.einsum("nf,nfk->kf", own, spans)
            made[f"b{width}"] = own.sum(axis=0)
            to_bytes = own[:, :, None] * self.weights[f"w{width}"].T[None]
            np.add.at(made["bytes"], seen.reshape(-1), to_bytes.reshape(-1, DIMENSIONS))
        return made

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int, seed: int = 11) -> None:
        rng, adam = np.random.default_rng(seed), Adam(self.weights, rate=0.01)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), BATCH):
                chosen = order[at:at + BATCH]
                adam.step(self.gradients(rows[chosen], labels[chosen]))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


class Adam:
    """Gradient steps scaled by running moments; changes the given weights in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            mean = self.first[k] / (1 - 0.9**self.steps)
            spread = self.second[k] / (1 - 0.999**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(spread) + 1e-8)


def fit_languages(docs: DataFrame, may_learn: Column, per_language: int = 1500, epochs: int = 6) -> ByteNetwork:
    """Train on about `per_language` documents of each language, one window of each.

    The documents are chosen by a hash of their ids, the window by the same hash, so a
    rerun learns the same. Only rows with text, a language and `may_learn` are used.
    """
    labelled = docs.where(may_learn & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return ByteNetwork([UNDETERMINED])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    start = F.floor(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW, F.lit(1)))) + 1
    sample = (labelled.where(chance < share[F.col("lang")])
              .select("lang", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
              .orderBy("lang", "text").toPandas())
    if sample.empty:
        return ByteNetwork(languages)
    network = ByteNetwork(languages)
    rows = np.concatenate([windows(t)[:1] for t in sample["text"]])
    network.train(rows, sample["lang"].map(languages.index).to_numpy(), epochs)
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, `lang_pred` and its `score` for each row, from all windows of the whole text.

    NULL texts and texts without a letter are `und` with score 0.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            named, scores = [], []
            for text in batch["text"]:
                if not text or not any(map(str.isalpha, text)):
                    named.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                mean = network.probabilities(windows(text)).mean(axis=0)
                named.append(network.languages[int(mean.argmax())])
                scores.append(min(1.0, float(mean.max())))
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "lang_pred": named, "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")
