"""Second-order gradient boosting with parallel trees per round.

MLlib's `GBTClassifier` has no L2 penalty on leaf values and grows one tree per
round, so it cannot honour `l2_reg` or `num_parallel_tree`. This estimator
follows the Newton-boosting scheme of Chen and Guestrin (XGBoost, KDD 2016)
on Spark. Every feature becomes a small code once: a number its place among at
most 31 cuts, a category its index. The coded rows are kept in blocks. Each round:

1. per row, gradient g = p - y and hessian h = p(1 - p) of the log loss at the
   current margin;
2. `num_parallel_tree` trees grow by one level at a time, down to
   `max_tree_depth`. A task sums g and h of its rows by node, feature and code,
   Spark adds these sums up by tree, and each node takes the split that lowers
   the second-order loss most: a number against a cut, or one category against
   the rest. Only the chosen splits come to the driver. Like XGBoost's default
   `min_child_weight` of 1, a split may not leave a child with hessian sum below 1;
3. every leaf gets the value -G / (H + l2_reg), summed over all training rows;
4. the margin moves by learn_rate times the mean of the trees' leaf values
   (the forest is one boosting step).

Differences from the paper: the penalty enters leaf values but not split
gains, and the parallel trees differ by bootstrap samples. Trees and leaf tables
are bounded by rounds x trees x 2^depth entries, independent of the data, so
they are shipped to scoring tasks.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.encoding import unjoined_columns
from visitlens.session import checkpoint

HESSIAN_FLOOR = 1e-6
MAX_CODES = 32  # of a number
BLOCK_ROWS = 65_536
# Sums that a task holds at once, by node, feature and code; a level with more takes several passes.
MAX_SUMS = 4_000_000
LEAST_GAIN = 1e-6
ANY_CODE = np.iinfo(np.int32).max


@dataclass
class Tree:
    """Nodes as parallel lists, the root first. Rows whose code of `column` is in `low`..`high` go to the node `child`,
    others to the one after it. A leaf leads to itself."""

    column: list[int] = field(default_factory=lambda: [0])
    low: list[int] = field(default_factory=lambda: [0])
    high: list[int] = field(default_factory=lambda: [ANY_CODE])
    child: list[int] = field(default_factory=lambda: [0])
    depth: int = 0

    def split(self, node: int, column: int, low: int, high: int) -> list[int]:
        """Split a leaf; its new children."""
        first = len(self.child)
        self.column[node], self.low[node], self.high[node], self.child[node] = column, low, high, first
        for new in (first, first + 1):
            self.column.append(0)
            self.low.append(0)
            self.high.append(ANY_CODE)
            self.child.append(new)
        return [first, first + 1]

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """The leaf of each row; `codes` has a line for each feature."""
        column, low, high, child = (np.array(part, dtype=np.int32) for part in (self.column, self.low, self.high, self.child))
        width = codes.shape[1]
        flat, start, row = codes.ravel(), column.astype(np.int64) * width, np.arange(width)
        node = np.zeros(width, dtype=np.int32)
        for _ in range(self.depth):
            code = flat[start[node] + row]
            node = child[node] + ((code < low[node]) | (code > high[node]))
        return node


@dataclass
class Forest:
    """The trees of one round, with the names that Spark ML's forests have."""

    trees: list[Tree]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)


@dataclass
class Block:
    """Coded training rows, and how often each tree of the round draws each row."""

    codes: np.ndarray
    y: np.ndarray
    margin: np.ndarray
    draws: np.ndarray

    def slopes(self) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and hessian of each row's loss."""
        p = 1 / (1 + np.exp(-self.margin))
        return p - self.y, np.maximum(p * (1 - p), HESSIAN_FLOOR)

    def drawn(self, trees: int, seed: int) -> Block:
        """The same rows with the draws of a round; they depend on the rows, so a repeated task repeats them."""
        random = np.random.default_rng([seed, zlib.crc32(self.codes.tobytes())])
        draws = random.poisson(1.0, (trees, len(self.y))) if trees > 1 else np.ones((1, len(self.y)))
        return Block(self.codes, self.y, self.margin, draws.astype(np.uint8))


class LeafTable:
    """Leaf values of the forests, as dense lookups per (round, tree)."""

    def __init__(self, entries: list[tuple[int, int, int, float]], rounds: int, trees: int):
        self.entries = entries
        self.rounds = rounds
        self.trees = trees

    def dense(self) -> list[np.ndarray]:
        size = 1 + max((leaf for _, _, leaf, _ in self.entries), default=0)
        tables = [np.zeros(size) for _ in range(self.rounds * self.trees)]
        for r, t, leaf, value in self.entries:
            tables[r * self.trees + t][leaf] = value
        return tables


def _margin_step(forest: Forest, tables: list[np.ndarray], codes: np.ndarray, learn_rate: float) -> np.ndarray:
    """What a forest adds to the margin of each row."""
    return sum(table[tree.leaves(codes)] for tree, table in zip(forest.trees, tables)) * (learn_rate / len(forest.trees))


def _coded(columns: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
    """A line of codes for each feature: numbers, which have cuts, come first."""
    numbers = [np.searchsorted(cut, column) for cut, column in zip(cuts, columns)]
    return np.array([*numbers, *columns[len(cuts):]], dtype=np.int32)


class BoostedTreesModel:
    """A fitted encoder, the cuts of its numbers, one forest per round, the leaf table and the base margin."""

    def __init__(self, encoder: PipelineModel, cuts: list[np.ndarray], forests: list[Forest],
                 leaves: LeafTable, base_margin: float, options: dict):
        self.encoder = encoder
        self.cuts = cuts
        self.forests = forests
        self.leaves = leaves
        self.base_margin = base_margin
        self.options = options

    def transform(self, df: DataFrame, prob_col: str = "prob") -> DataFrame:
        """Add `prob_col`, the probability of class 1, to every row of `df`."""
        cuts, forests, base, learn_rate = self.cuts, self.forests, self.base_margin, self.options["learn_rate"]
        tables, trees = self.leaves.dense(), self.leaves.trees

        def probability(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for part in parts:
                codes = _coded([column.to_numpy() for column in part], cuts)
                margin = np.full(codes.shape[1], base)
                for r, forest in enumerate(forests):
                    margin += _margin_step(forest, tables[r * trees:(r + 1) * trees], codes, learn_rate)
                yield pd.Series(1 / (1 + np.exp(-margin)))

        numbers, categories = unjoined_columns(self.encoder)
        scored = self.encoder.transform(df).withColumn(
            prob_col, F.pandas_udf(probability, "double")(*numbers, *categories))
        return scored.select(*[c for c in df.columns if c != prob_col], prob_col)

    def save(self, path: str) -> None:
        """Write into a new folder `path` (it must not exist yet)."""
        self.encoder.write().save(os.path.join(path, "encoder"))
        session = _active_session()
        nodes = [(r, t, node, *map(int, parts)) for r, forest in enumerate(self.forests)
                 for t, tree in enumerate(forest.trees)
                 for node, parts in enumerate(zip(tree.column, tree.low, tree.high, tree.child))]
        session.createDataFrame(nodes, "round int, tree int, node int, column int, low int, high int, child int") \
            .coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "nodes"))
        session.createDataFrame(self.leaves.entries, "round int, tree int, leaf int, value double") \
            .coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "leaves"))
        meta = {"base_margin": self.base_margin, "options": self.options, "cuts": [cut.tolist() for cut in self.cuts],
                "depths": [[tree.depth for tree in forest.trees] for forest in self.forests]}
        session.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("errorifexists").text(os.path.join(path, "meta"))

    @classmethod
    def load(cls, path: str) -> BoostedTreesModel:
        session = _active_session()
        meta = json.loads(session.read.text(os.path.join(path, "meta")).first()[0])
        encoder = PipelineModel.load(os.path.join(path, "encoder"))
        forests = [Forest([Tree([], [], [], [], depth) for depth in depths]) for depths in meta["depths"]]
        for n in sorted(session.read.parquet(os.path.join(path, "nodes")).collect()):
            tree = forests[n["round"]].trees[n["tree"]]
            for part in ("column", "low", "high", "child"):
                getattr(tree, part).append(n[part])
        rows = session.read.parquet(os.path.join(path, "leaves")).collect()
        leaves = LeafTable([(r["round"], r["tree"], r["leaf"], r["value"]) for r in rows],
                           len(forests), len(forests[0].trees) if forests else 1)
        return cls(encoder, [np.array(cut) for cut in meta["cuts"]], forests, leaves, meta["base_margin"], meta["options"])


def _active_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()  # a new thread has no active one


def number_cuts(rows: DataFrame, columns: list[str]) -> list[np.ndarray]:
    """Cuts of each number: between all its values if they are few, else at even shares of the rows."""
    if not columns:
        return []
    shares = [i / MAX_CODES for i in range(1, MAX_CODES)]
    cuts = []
    for column, even in zip(columns, rows.approxQuantile(columns, shares, 0.001)):
        values = np.sort([r[0] for r in rows.select(column).distinct().limit(MAX_CODES + 1).collect()])
        cuts.append((values[1:] + values[:-1]) / 2 if len(values) <= MAX_CODES else np.unique(even))
    return cuts


def pack_rows(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Blocks of coded rows; the last column of `rows` is the label."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def block() -> pd.DataFrame:
            part = pd.concat(held, ignore_index=True)
            codes = _coded([part[c].to_numpy() for c in part.columns[:-1]], cuts)
            return pd.DataFrame({"codes": [codes.tobytes()], "labels": [part.iloc[:, -1].to_numpy(dtype=np.uint8).tobytes()]})

        for batch in batches:
            held, size = [*held, batch], size + len(batch)
            if size >= BLOCK_ROWS:
                yield block()
                held, size = [], 0
        if size:
            yield block()

    # One task for each core: blocks are full, and a pass returns as many sums as there are cores.
    return (rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
            .mapInPandas(pack, "codes binary, labels binary"))


def best_splits(sums: np.ndarray, sizes: list[int], numbers: int, least: float) -> np.ndarray:
    """Gain, column, low and high of each node's best split.

    `sums` holds gradients and hessians: for each feature, all nodes and codes. Both children keep
    a hessian of `least`.
    """
    nodes = sums.shape[1] // sum(sizes)
    best = np.zeros((nodes, 4))
    at = 0
    for column, size in enumerate(sizes):
        g, h = sums[:, at:at + nodes * size].reshape(2, nodes, size)
        at += nodes * size
        all_g, all_h = g.sum(axis=1, keepdims=True), h.sum(axis=1, keepdims=True)
        if column < numbers:
            g, h = g.cumsum(axis=1), h.cumsum(axis=1)
        other_g, other_h = all_g - g, all_h - h
        allowed = (h >= least) & (other_h >= least) & (h > 0) & (other_h > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(allowed, g * g / h + other_g * other_g / other_h - all_g * all_g / all_h, 0)
        code = gain.argmax(axis=1)
        gain = gain[np.arange(nodes), code]
        found = np.column_stack([gain, np.full(nodes, column), np.zeros(nodes) if column < numbers else code, code])
        best = np.where((gain > best[:, 0])[:, None], found, best)
    return best


def grow_forest(blocks: RDD, trees: int, depth: int, sizes: list[int], numbers: int, least: float) -> Forest:
    """Trees for the gradients of the rows as they stand, one level at a time."""
    forest = Forest([Tree() for _ in range(trees)])
    growing = [(t, 0) for t in range(trees)]
    starts = np.cumsum([0, *sizes])
    step = max(1, MAX_SUMS // int(starts[-1]))

    def add_up(nodes: dict[int, list[int]], part: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
        sums = {t: np.zeros((2, len(chosen) * starts[-1])) for t, chosen in nodes.items()}
        places = {t: np.full(len(forest.trees[t].child), -1) for t in nodes}
        for t, chosen in nodes.items():
            places[t][chosen] = np.arange(len(chosen))
        for block in part:
            slopes = block.slopes()
            for t, chosen in nodes.items():
                place = places[t][forest.trees[t].leaves(block.codes)]
                rows = np.flatnonzero((place >= 0) & (block.draws[t] > 0))
                place, weighted = place[rows], [slope[rows] * block.draws[t][rows] for slope in slopes]
                for column, size in enumerate(sizes):
                    cell = place * size + block.codes[column][rows]
                    first, last = len(chosen) * starts[column], len(chosen) * starts[column + 1]
                    for total, values in zip(sums[t], weighted):
                        total[first:last] += np.bincount(cell, values, minlength=last - first)
        yield from sums.items()

    for level in range(depth):
        grown = []
        for at in range(0, len(growing), step):
            nodes: dict[int, list[int]] = {}
            for t, node in growing[at:at + step]:
                nodes.setdefault(t, []).append(node)
            found = (blocks.mapPartitions(lambda part, nodes=nodes: add_up(nodes, part))
                     .reduceByKey(np.add, min(len(nodes), blocks.getNumPartitions()))
                     .mapValues(lambda sums: best_splits(sums, sizes, numbers, least)).collect())
            grown += [(t, node, *split[1:].astype(int).tolist()) for t, splits in sorted(found, key=lambda f: f[0])
                      for node, split in zip(nodes[t], splits) if split[0] > LEAST_GAIN]
        # All nodes of the level are judged before any tree changes.
        growing = [(t, child) for t, node, *split in grown for child in forest.trees[t].split(node, *split)]
        for t in {t for t, _ in growing}:
            forest.trees[t].depth = level + 1
        if not growing:
            break
    return forest


def leaf_sums(blocks: RDD, forest: Forest) -> list[np.ndarray]:
    """Gradients and hessians of all rows by leaf, for each tree."""

    def add_up(part: Iterator[Block]) -> Iterator[list[np.ndarray]]:
        sums = [np.zeros((2, len(tree.child))) for tree in forest.trees]
        for block in part:
            slopes = block.slopes()
            for total, tree in zip(sums, forest.trees):
                leaf = tree.leaves(block.codes)
                total += [np.bincount(leaf, slope, minlength=len(tree.child)) for slope in slopes]
        yield sums

    return [sum(parts) for parts in zip(*blocks.mapPartitions(add_up).collect())]


def fit_boosted_trees(
    train: DataFrame,
    encoder: PipelineModel,
    label_col: str,
    l2_reg: float = 0.0,
    num_parallel_tree: int = 1,
    max_tree_depth: int = 6,
    learn_rate: float = 0.3,
    rounds: int = 6,
    seed: int = 42,
    min_child_weight: float = 1.0,
) -> BoostedTreesModel:
    """Fit the boosted classifier on `train` (raw features plus `label_col`)."""
    if l2_reg < 0 or num_parallel_tree < 1 or max_tree_depth < 1:
        raise ValueError("l2_reg must be >= 0, num_parallel_tree and max_tree_depth >= 1")
    numbers, categories = unjoined_columns(encoder)
    rows = encoder.transform(train).select(*numbers, *categories, F.col(label_col).cast("int").alias("y"))
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"), *[F.max(c) for c in categories]).first()
    n, pos = stats["n"], stats["pos"] or 0.0
    if n == 0 or pos == 0 or pos == n:
        raise ValueError("boosted trees need both classes in the training rows")
    base = math.log(pos / (n - pos))
    cuts = number_cuts(rows, numbers)
    sizes = [*[len(cut) + 1 for cut in cuts], *[int(most) + 1 for most in stats[2:]]]

    def start(row) -> Block:
        y = np.frombuffer(row["labels"], dtype=np.uint8)
        codes = np.frombuffer(row["codes"], dtype=np.int32).reshape(-1, len(y))
        return Block(codes, y, np.full(len(y), base), np.zeros((0, len(y)))).drawn(num_parallel_tree, seed)

    blocks = checkpoint(pack_rows(rows, cuts)).rdd.map(start).persist(StorageLevel.MEMORY_AND_DISK)
    forests: list[Forest] = []
    entries: list[tuple[int, int, int, float]] = []
    try:
        for r in range(rounds):
            hessian_total = blocks.map(lambda block: float(block.slopes()[1].sum())).sum()
            forest = grow_forest(blocks, num_parallel_tree, max_tree_depth, sizes, len(numbers),
                                 min(min_child_weight, 0.49 * hessian_total))
            tables = [-g / np.maximum(h + l2_reg, HESSIAN_FLOOR) for g, h in leaf_sums(blocks, forest)]
            entries += [(r, t, leaf, float(tables[t][leaf])) for t, tree in enumerate(forest.trees)
                        for leaf, child in enumerate(tree.child) if leaf == child]
            forests.append(forest)

            def moved(block: Block, forest=forest, tables=tables, r=r) -> Block:
                margin = block.margin + _margin_step(forest, tables, block.codes, learn_rate)
                return Block(block.codes, block.y, margin, block.draws).drawn(num_parallel_tree, seed + r + 1)

            if r + 1 < rounds:
                before, blocks = blocks, blocks.map(moved).persist(StorageLevel.MEMORY_AND_DISK)
                blocks.count()
                before.unpersist()
    finally:
        blocks.unpersist()
    options = {"l2_reg": l2_reg, "num_parallel_tree": num_parallel_tree,
               "max_tree_depth": max_tree_depth, "learn_rate": learn_rate, "rounds": rounds,
               "min_child_weight": min_child_weight}
    return BoostedTreesModel(encoder, cuts, forests, LeafTable(entries, rounds, num_parallel_tree), base, options)
