"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, but what spoils one may sit in a few passages. A
document is a bag of passages. Every passage is encoded, a gated attention network
weighs the passages, and the weighted mean is scored. The weights are learned from
the document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.byte_language import Adam
from visitlens.llm.near_duplicates import BASE, SPACE, mix, word_hashes

PASSAGE_WORDS = 64
HIDDEN = 24
# Signs that get a share of their own; letters, digits and all else are groups.
SIGNS = b"\n!\"#$%&'()*+,-./:;<=>?@[]_{|}~"
GROUPS = 6 + len(SIGNS)
FEATURES = GROUPS + 6


def _byte_groups() -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[ord("a"):ord("z") + 1], table[ord("A"):ord("Z") + 1], table[ord("0"):ord("9") + 1] = 1, 2, 3
    table[0x80:] = 4
    table[0x20] = 5
    for i, sign in enumerate(SIGNS):
        table[sign] = 6 + i
    return table


GROUP = _byte_groups()


def passages(text: str | None) -> np.ndarray:
    """One row of features for each run of PASSAGE_WORDS words of the whole text.

    Shares of the byte groups, then word length, and the shares of words that repeat
    the word before, that repeat any word of the passage, and that lie in a
    three-word phrase found elsewhere in the document; then the passage's fill. A text
    without words is one passage that only the last feature marks.
    """
    text = text or ""
    words = word_hashes(text)
    if not len(words):
        return np.eye(1, FEATURES, FEATURES - 1, dtype=np.float32)
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    visible = ~SPACE[raw]
    starts = visible & ~np.concatenate([[False], visible[:-1]])
    own = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE_WORDS
    n = int(own[-1]) + 1
    shares = np.bincount(own * GROUPS + GROUP[raw], minlength=n * GROUPS).reshape(n, GROUPS).astype(np.float32)
    size = shares.sum(axis=1, keepdims=True)
    at = np.arange(len(words)) // PASSAGE_WORDS
    count = np.bincount(at, minlength=n)
    doubled = np.bincount(at[1:][words[1:] == words[:-1]], minlength=n)
    distinct = np.bincount(np.unique(mix(words + at.astype(np.uint64) * BASE), return_index=True)[1] // PASSAGE_WORDS,
                           minlength=n)
    repeated = np.zeros(n)
    if len(words) > 2:
        phrases = mix(mix(words[:-2] * BASE + words[1:-1]) * BASE + words[2:])
        _, which, times = np.unique(phrases, return_inverse=True, return_counts=True)
        repeated = np.bincount(at[:-2][times[which] > 1], minlength=n)
    more = np.stack([size[:, 0] / count / 10, doubled / count, 1 - distinct / count, repeated / count,
                     count / PASSAGE_WORDS, np.zeros(n)], axis=1)
    return np.concatenate([np.sqrt(shares / size), more], axis=1).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionPooling:
    """Encoder, gated attention and a logistic score for bags of passages."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.weights = {"encode": start(FEATURES, HIDDEN), "shift": np.zeros(HIDDEN, dtype=np.float32),
                        "value": start(HIDDEN, HIDDEN), "gate": start(HIDDEN, HIDDEN), "attend": start(HIDDEN),
                        "score": start(HIDDEN), "bias": np.zeros(1, dtype=np.float32)}

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """`first` has the row at which each bag begins."""
        w, bags = self.weights, np.diff(np.append(first, len(rows)))
        h = np.tanh(rows @ w["encode"] + w["shift"])
        value, gate = np.tanh(h @ w["value"]), sigmoid(h @ w["gate"])
        raw = np.exp((value * gate) @ w["attend"])
        share = raw / np.repeat(np.add.reduceat(raw, first), bags)
        pooled = np.add.reduceat(h * share[:, None], first, axis=0)
        return {"h": h, "value": value, "gate": gate, "share": share, "pooled": pooled, "bags": bags,
                "p": sigmoid(pooled @ w["score"] + w["bias"])}

    def gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(rows, first)
        error = ((f["p"] - labels) / len(labels)).astype(np.float32)
        each = np.repeat(error, f["bags"])
        logit = f["h"] @ w["score"]
        mean = np.repeat(f["pooled"] @ w["score"], f["bags"])
        attention = each * f["share"] * (logit - mean)
        gated = attention[:, None] * w["attend"]
        value = gated * f["gate"] * (1 - f["value"] ** 2)
        gate = gated * f["value"] * f["gate"] * (1 - f["gate"])
        h = (each * f["share"])[:, None] * w["score"] + value @ w["value"].T + gate @ w["gate"].T
        h = h * (1 - f["h"] ** 2)
        return {"encode": rows.T @ h, "shift": h.sum(axis=0), "value": f["h"].T @ value, "gate": f["h"].T @ gate,
                "attend": (f["value"] * f["gate"]).T @ attention, "score": f["pooled"].T @ error,
                "bias": error.sum(keepdims=True)}

    def train(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int, batch: int = 32, seed: int = 3) -> None:
        rng, adam = np.random.default_rng(seed), Adam(self.weights, rate=0.005)
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                sizes = [len(bags[i]) for i in chosen]
                adam.step(self.gradients(np.concatenate([bags[i] for i in chosen]),
                                         np.cumsum([0, *sizes[:-1]]), labels[chosen]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000, epochs: int = 12) -> AttentionPooling:
    """Train on about `sample` labelled documents, chosen by a hash of their ids.

    `labels` has doc_id and quality (0 or 1); rows with a NULL are not used. Passages of
    the whole texts are encoded on the executors, only their features come to the driver.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = sample / max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "quality": batch["quality"].to_numpy(),
                                "features": [passages(t).astype("<f2").tobytes() for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(encode, f"doc_id {kind}, quality int, features binary").toPandas())
    rows = rows.sort_values(["doc_id", "features"])
    model = AttentionPooling()
    if len(rows):
        bags = [np.frombuffer(f, dtype="<f2").reshape(-1, FEATURES).astype(np.float32) for f in rows["features"]]
        model.train(bags, rows["quality"].to_numpy(dtype=np.float32), epochs)
    return model


def score_texts(texts: list[str | None], model: AttentionPooling) -> np.ndarray:
    """Score of each text; those without words all have the same, learned like any other."""
    if not texts:
        return np.zeros(0)
    bags = [passages(t) for t in texts]
    return model.forward(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["p"].astype(np.float64)


def score_quality(docs: DataFrame, model: AttentionPooling) -> DataFrame:
    """doc_id and `score` (0 to 1, higher is better) of each whole text, NULL and empty ones included."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "score": score_texts(list(batch["text"]), model)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: AttentionPooling, least: float) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text scores at least `least`."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column("text").to_pylist(), model)
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(keep, docs.schema)
