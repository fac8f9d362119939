"""Mix sources to target weights by entropy balancing.

Each source has a target number of words. Documents get rates that stay as
close as possible (in relative entropy) to taking everything once while the
words taken meet the targets. The solution has the form

    rate = min(max_repeats, exp(multiplier * length))

with one multiplier for each token constraint. There is one constraint for each
source and length class (powers of two), and the classes share a source's
target as they share its words, so a source keeps its length profile. The
multipliers solve a convex dual problem. Newton steps run on Spark over a
histogram of document lengths, which holds all that the dual needs.

Rates are then rounded to whole copies. The rounding carries its error from long
to short documents, so that a source's words end near their target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.common import source_key
from visitlens.session import checkpoint

# Documents of one source and length are spread over this many groups.
SALTS = 32
NEWTON_STEPS = 40
TOLERANCE = 1e-7


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, in code-point order with NULL last, the weights in turn.

    `sources` has one row for each source, so the single-task order is over
    names and not over documents.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, turn))


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add `target`: all words shared by weight, at most `max_repeats` times a source's size.

    What a full source cannot take is shared again by weight among the others.
    With sources in order of (limit / weight), that ends at one common level:
    target = min(limit, level * weight).
    """
    limit = F.col("source_size") * float(max_repeats)
    fill = Window.orderBy(limit / F.col("weight"), "source_key")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = (sources.withColumn("_level", level)
              .withColumn("_holds", limit >= F.col("_level") * F.col("weight"))
              .withColumn("_at", F.row_number().over(fill)))
    common = F.min_by("_level", F.when(F.col("_holds"), F.col("_at"))).over(everything)
    return (ranked.withColumn("target", F.least(limit, F.coalesce(common * F.col("weight"), limit)))
            .drop("_level", "_holds", "_at"))


def _newton(lengths: DataFrame, max_repeats: int) -> DataFrame:
    """Solve the dual: one multiplier for each (source_key, band) of `lengths`.

    `lengths`: source_key, band, size, documents, ratio (target over size of the
    source). The answer lies between log(ratio) and half of it, since lengths in
    a band differ by less than a factor of two; a step that leaves the bracket is
    replaced by its middle.
    """
    log_ratio = F.log("ratio")
    state = checkpoint(
        lengths.groupBy("source_key", "band").agg(
            F.first("ratio").alias("ratio"),
            (F.first("ratio") * F.sum(F.col("size") * F.col("documents"))).alias("wanted"))
        .select("source_key", "band", "wanted", F.least(log_ratio, log_ratio / 2).alias("low"),
                F.greatest(log_ratio, log_ratio / 2).alias("high"), (log_ratio / 1.5).alias("multiplier")))
    x = F.col("size") / F.pow(F.lit(2.0), F.col("band"))
    words = F.col("size") * F.col("documents")
    rate = F.exp(F.col("multiplier") * x)
    free = rate < max_repeats
    for _ in range(NEWTON_STEPS):
        sums = (lengths.select("source_key", "band", "size", "documents")
                .join(state, ["source_key", "band"])
                .groupBy("source_key", "band")
                .agg(F.first("wanted").alias("wanted"), F.first("low").alias("low"),
                     F.first("high").alias("high"), F.first("multiplier").alias("multiplier"),
                     F.sum(words * F.least(rate, F.lit(float(max_repeats)))).alias("taken"),
                     F.sum(F.when(free, words * rate * x).otherwise(0.0)).alias("slope")))
        error = F.col("taken") - F.col("wanted")
        low = F.when(error <= 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(error >= 0, F.col("multiplier")).otherwise(F.col("high"))
        step = F.col("multiplier") - F.try_divide(error, F.col("slope"))
        inside = (step >= low) & (step <= high)
        state = checkpoint(sums.select(
            "source_key", "band", "wanted", low.alias("low"), high.alias("high"),
            F.when(F.abs(error) <= TOLERANCE * F.col("wanted"), F.col("multiplier"))
            .when(inside, step).otherwise((low + high) / 2).alias("multiplier"),
            (F.abs(error) / F.col("wanted")).alias("miss")))
        worst = state.agg(F.max("miss")).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    return state.select("source_key", "band", "multiplier")


def round_copies(size: np.ndarray, documents: np.ndarray, rate: np.ndarray, max_repeats: int) -> np.ndarray:
    """Whole copies for each cell of equal documents, given in falling order of size.

    A cell gets its expected copies rounded up or down, whichever keeps the words
    taken so far nearer to the words wanted. What is left after the shortest
    documents is settled by whole extra or missing copies where they fit.
    """
    expected = documents * rate
    copies = np.zeros(len(size), dtype=np.int64)
    owed = 0.0
    for i in range(len(size)):
        n = size[i]
        if n == 0:
            copies[i] = round(expected[i])
            continue
        low, high = np.floor(expected[i] + 1e-9), np.ceil(expected[i] - 1e-9)
        copies[i] = min(max(round(expected[i] + owed / n), low), high)
        owed += (expected[i] - copies[i]) * n
    for i in range(len(size)):
        n = size[i]
        if n and abs(owed) >= n / 2:
            change = min(max(round(owed / n), -copies[i]), max_repeats * documents[i] - copies[i])
            copies[i] += change
            owed -= change * n
    return copies


def mix_sources(docs: DataFrame, size: Column, weights, max_repeats: int = 3,
                source: str = "source", order_by: str = "doc_id") -> DataFrame:
    """Add to each document its `copies` in the mix, with `size`, `source_size` and `target`.

    `weights` takes a table with one row for each source (`source`,
    `source_key`, `source_size`) and returns it with a positive `weight`. The
    same input always gives the same copies: which of several equally long
    documents of a source are taken depends on a hash of `order_by`.

    NULL sources are one source of their own. Documents without words count no
    words and are kept at about their source's rate. Repeated rows are separate
    documents. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        source_key(F.col(source)).alias("source_key"), size.cast("long").alias("size"),
        F.pmod(F.xxhash64(F.col(order_by)), F.lit(SALTS)).cast("int").alias("salt"))
    cells = checkpoint(rows.groupBy("source_key", "size", "salt").agg(F.count("*").alias("documents")))
    sizes = cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    named = sizes.withColumn("source", F.when(F.col("source_key") != "~", F.expr("substring(source_key, 2)")))
    targets = checkpoint(source_targets(weights(named), max_repeats)
                         .select("source_key", "source_size", "target"))
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(1.0))
    cells = (cells.join(targets, "source_key").withColumn("ratio", ratio)
             .withColumn("band", F.when(F.col("size") > 0, F.floor(F.log2(F.col("size") + 0.5))).otherwise(-1)))
    lengths = checkpoint(cells.where("size > 0").groupBy("source_key", "band", "size")
                         .agg(F.sum("documents").alias("documents"), F.first("ratio").alias("ratio")))
    multipliers = _newton(lengths, max_repeats)
    tilted = F.exp(F.col("multiplier") * F.col("size") / F.pow(F.lit(2.0), F.col("band")))
    rated = (cells.join(multipliers, ["source_key", "band"], "left")
             .withColumn("rate", F.least(F.coalesce(tilted, F.col("ratio")), F.lit(float(max_repeats)))))

    def allot(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["size", "salt"], ascending=[False, True])
        cell["cell_copies"] = round_copies(cell["size"].to_numpy(), cell["documents"].to_numpy(),
                                           cell["rate"].to_numpy(), max_repeats)
        return cell

    # One row for each distinct length and salt of a source: bounded by the
    # longest document, not by the number of documents.
    kinds = "source_key string, size long, salt int, documents long, rate double, source_size long, target double"
    allotted = (rated.select(*[part.split()[0] for part in kinds.split(", ")])
                .groupBy("source_key").applyInPandas(allot, kinds + ", cell_copies long"))
    turn = F.row_number().over(Window.partitionBy("source_key", "size", "salt")
                               .orderBy(F.xxhash64(F.col(f"row.{order_by}"), F.lit(1)), f"row.{order_by}"))
    copies = (F.floor(F.col("cell_copies") / F.col("documents"))
              + (F.col("turn") <= F.col("cell_copies") % F.col("documents")).cast("long"))
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
             "copies": copies.cast("long")}
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added]
    return (rows.join(checkpoint(allotted), ["source_key", "size", "salt"]).withColumn("turn", turn)
            .select(*kept, *[value.alias(name) for name, value in added.items()]))


def repeat_rows(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as often as it was allotted."""
    times = F.expr("explode(array_repeat(0, cast(copies as int)))")
    return mixed.where("copies > 0").select(*columns, times.alias("_copy")).select(*columns)
