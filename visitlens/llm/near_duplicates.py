"""Near-duplicate documents by b-bit MinHash, with every link confirmed on full shingle sets.

1. Each document becomes a set of word shingles. Documents with equal sets are one
   class from here on, so thousands of exact copies count once.
2. Bands of minima put similar classes into common buckets. Of each minimum only the
   low bits are kept; packed, they estimate a pair's similarity by bit counts.
3. In each bucket, classes are paired with one leader, and each class checks its most
   similar leaders on full sets. That joins nearly every group.
4. Whatever is still apart but shares a bucket is then checked pair by pair, so no
   link is lost, while pairs inside a group that is already joined are never made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from visitlens.llm.common import in_slices
from visitlens.session import checkpoint

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
BITS = 4
# A pair is looked at if its estimate is within five standard errors of the threshold.
ERRORS = 5
LEADERS = 2
# Buckets of at most so many members are checked pair by pair, larger ones in blocks.
PAIRED_MEMBERS = 32
BLOCK_MEMBERS = 512
# Types of set_id, n_shingles, bands and signature.
SIGNED = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())


@dataclass(frozen=True)
class Plan:
    """Shingle length in words, similarity in per cent, and the shape of the signature."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 30
    rows: int = 5

    @property
    def least_estimate(self) -> float:
        share = self.percent / 100
        return share - ERRORS * (share * (1 - share) / (self.bands * self.rows)) ** 0.5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, BASE, dtype=np.uint64))


SHORT = powers(256)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash for each word, with A-Z in lower case."""
    raw = np.frombuffer(text.encode("utf-8", "replace").lower(), dtype=np.uint8)
    visible = ~SPACE[raw]
    turns = np.flatnonzero(np.diff(visible, prepend=False, append=False))
    starts, lengths = turns[::2], turns[1::2] - turns[::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    longest = int(lengths.max())
    scale = SHORT if longest <= len(SHORT) else powers(longest)
    return mix(np.add.reduceat((raw[visible].astype(np.uint64) + np.uint64(1)) * scale[place], first))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `words` words; a shorter text is one run."""
    own = word_hashes(text or "")
    n = min(words, len(own))
    if not n:
        return own
    total = np.full(len(own) - n + 1, np.uint64(n), dtype=np.uint64)
    for i in range(n):
        total = mix(total * BASE + own[i:len(own) - n + 1 + i])
    return np.unique(total)


def minima(hashes: np.ndarray, count: int) -> np.ndarray:
    """The least value of `hashes` under `count` fixed random orders."""
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64))
    scale, shift = (seeds[:count] | np.uint64(1))[:, None], seeds[count:][:, None]
    least = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[None, at:at + 2048] * scale + shift).min(axis=1), out=least)
    return mix(least)


def pack_low_bits(values: np.ndarray) -> bytes:
    low = (values & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (low[::2] << BITS | np.resize(low[1::2], len(low[::2]))).tobytes()


def signatures(docs: DataFrame, plan: Plan) -> DataFrame:
    """doc_id, set_id (NULL without words), n_shingles, bands and the packed signature of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(plan.bands, dtype=np.uint64))
        for batch in in_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                own = shingles(text, plan.shingle_words)
                if not len(own):
                    rows.append((None, 0, None, None))
                    continue
                least = minima(own, plan.bands * plan.rows)
                keys = salts
                for row in least.reshape(plan.bands, plan.rows).T:
                    keys = mix(keys * BASE + row)
                rows.append((set_id(own), len(own), keys.view(np.int64), pack_low_bits(least)))
            made = [pa.array(column, kind) for column, kind in zip(zip(*rows), SIGNED)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made],
                                             ["doc_id", "set_id", "n_shingles", "bands", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, set_id long, n_shingles long, bands array<long>, signature binary")


def set_id(hashes: np.ndarray) -> int:
    total = mix(np.uint64(len(hashes)) + np.add.reduce(mix(hashes ^ BASE), keepdims=True))
    return int(total.view(np.int64)[0])


def full_sets(docs: DataFrame, plan: Plan) -> DataFrame:
    """set_id and its shingle hashes, computed again for the few documents that need a check."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            own = [shingles(t, plan.shingle_words) for t in batch.column("text").to_pylist()]
            own = [s for s in own if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in own], pa.int64()),
                 pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64()))], ["set_id", "shingles"])

    return docs.select("text").mapInArrow(read, "set_id long, shingles array<long>")


@F.pandas_udf(DoubleType())
def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity of packed signatures by counting equal low-bit groups, less those equal by chance."""
    if not len(a):
        return pd.Series([], dtype="float64")
    x = np.frombuffer(b"".join(a), dtype=np.uint8) ^ np.frombuffer(b"".join(b), dtype=np.uint8)
    x = x.reshape(len(a), -1)
    equal = ((x >> BITS == 0).sum(axis=1) + (x & (2**BITS - 1) == 0).sum(axis=1)) / (2 * x.shape[1])
    return pd.Series((equal - 2.0**-BITS) / (1 - 2.0**-BITS))


def components(edges: DataFrame) -> DataFrame:
    """node and component (the least node that it is linked with) for every node of edges (a, b)."""
    both = checkpoint(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("component"))
    labels = checkpoint(labels)
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        root = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        moved = checkpoint(step.join(root, "component").select(
            "node", F.least("component", "root").alias("component"),
            (F.least("component", "root") != F.col("old")).alias("moved")))
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b")


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def link_classes(docs: DataFrame, signed: DataFrame, plan: Plan) -> DataFrame:
    """set_id and component for every class that is linked with another."""
    classes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    members = classes.select("set_id", F.explode("bands").alias("bucket"))
    order = F.xxhash64("set_id", "bucket")
    leaders = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.min_by("set_id", order).alias("leader")).where("n > 1").drop("n"))
    shared = checkpoint(members.join(leaders, "bucket"))
    marks = checkpoint(classes.select("set_id", "doc_id", "signature")
                       .join(shared.select("set_id").distinct(), "set_id", "left_semi"))

    def likely(pairs: DataFrame) -> DataFrame:
        a = marks.select(F.col("set_id").alias("a"), F.col("signature").alias("ma"))
        b = marks.select(F.col("set_id").alias("b"), F.col("signature").alias("mb"))
        return (pairs.join(a, "a").join(b, "b").select("a", "b", estimate("ma", "mb").alias("estimate"))
                .where(F.col("estimate") >= plan.least_estimate))

    best = Window.partitionBy("a").orderBy(F.desc("estimate"), "b")
    starred = likely(shared.where("set_id != leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
                     .distinct()).withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= LEADERS)
    chosen = marks.select(F.col("doc_id").alias("chosen")).distinct()
    sources = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen"]), "left_semi")
    sets = checkpoint(full_sets(sources, plan).join(marks.select("set_id"), "set_id", "left_semi")
                      .dropDuplicates(["set_id"]))
    joined = components(confirmed(starred.select(*_ordered(F.col("a"), F.col("b"))).distinct(), sets, plan.percent))

    # Classes of one bucket that are still apart. All but the largest part of a bucket meet all of its members.
    placed = checkpoint(shared.select("bucket", "set_id").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
                        .withColumn("component", F.coalesce("component", "set_id")))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = (parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.sum("n").alias("members"),
                                         F.max_by("component", "n").alias("largest")).where("parts > 1").drop("parts"))
    open_members = checkpoint(placed.join(split, "bucket"))
    small = open_members.where(F.col("members") <= PAIRED_MEMBERS)
    few = small.where("component != largest").select(
        "bucket", F.col("set_id").alias("x"), F.col("component").alias("cx"))
    apart = (few.join(small.select("bucket", F.col("set_id").alias("y"), F.col("component").alias("cy")), "bucket")
             .where("cx != cy").select(*_ordered(F.col("x"), F.col("y"))).distinct())
    late = confirmed(likely(apart).select("a", "b"), sets, plan.percent)
    dense = links_in_blocks(open_members.where(F.col("members") > PAIRED_MEMBERS), sets, plan.percent)
    own = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return components(own.union(late).union(dense)).withColumnRenamed("node", "set_id")


def links_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between parts of crowded buckets, found without making a row for each pair.

    Members of a bucket are dealt to blocks. Each block of those outside the largest part meets
    each block of members in one task, which compares their full sets and returns the links.
    """
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    others = F.sequence(F.lit(0), blocks - 1)
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    asking = members.where("component != largest").select(
        "bucket", "set_id", "component", F.lit(True).alias("asks"), own.alias("i"), F.explode(others).alias("j"))
    answering = members.select(
        "bucket", "set_id", "component", F.lit(False).alias("asks"), F.explode(others).alias("i"), own.alias("j"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        there = block[~block["asks"]]
        if len(there) and len(there) < len(block):
            size = there["shingles"].map(len).to_numpy()
            pool, first = np.concatenate(there["shingles"].to_list()), np.cumsum(size) - size
            ids, parts = there["set_id"].to_numpy(), there["component"].to_numpy()
            for x, part, own_set in block[block["asks"]][["set_id", "component", "shingles"]].itertuples(index=False):
                own_set = np.asarray(own_set)
                at = np.minimum(np.searchsorted(own_set, pool), len(own_set) - 1)
                common = np.add.reduceat((own_set[at] == pool).astype(np.int64), first)
                linked = (100 * common >= percent * (size + len(own_set) - common)) & (parts != part)
                found += [(x, y) for y in ids[linked]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    ordered = sets.select("set_id", F.array_sort("shingles").alias("shingles"))
    return (asking.union(answering).join(ordered, "set_id").groupBy("bucket", "i", "j")
            .applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """Add to each document's id `n_shingles`, `component_id` and `kept`.

    component_id is the least doc_id among the documents that a chain of links reaches,
    the document itself included; `kept` marks that one. Documents without words have
    no shingles, are linked with nothing and are kept. Repeated rows are equal documents.
    Rows without a doc_id take part like all others; of a group in which no row has one, all are kept.
    """
    signed = checkpoint(signatures(docs, plan))
    linked = link_classes(docs, signed, plan)
    placed = checkpoint(signed.select("doc_id", "set_id", "n_shingles").join(linked, "set_id", "left")
                        .withColumn("component", F.coalesce("component", "set_id")))
    least = (placed.where("component is not null").groupBy("component")
             .agg(F.min("doc_id").alias("component_id")))
    found = placed.join(least, "component", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component_id).alias("kept"))
