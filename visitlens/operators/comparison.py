"""Is one model's AUC really better than another's, or only by chance?

The test compares both models on the same rows. A row's place under a model is the share of the other class
that the model puts on the right side of it; how much the places of all rows differ between two models
tells how far their AUCs would move on other rows of the same kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.columns import safe_ratio
from visitlens.operators.ranking import running_totals
from visitlens.session import checkpoint

PAIR = ["model_a", "model_b"]
SURE = 1.96


def auc_gains(scored: DataFrame, keys: list[str]) -> DataFrame:
    """One row per two models that scored common rows: both AUCs, the gain, its standard error and `significant`.

    `scored` has model_name, `keys`, score and label, each model scoring a row once. Rows with the same two
    scores are counted together, so ties cost nothing.
    """
    one, other = (scored.select(*keys, F.col("model_name").alias(f"model_{m}"), F.col("score").alias(f"score_{m}"), "label") for m in "ab")
    cells = checkpoint(one.join(other, [*keys, "label"]).where("model_a < model_b").groupBy(*PAIR, "score_a", "score_b").agg(
        F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")))
    sizes = cells.groupBy(*PAIR).agg(F.sum("pos").alias("buyers"), F.sum("neg").alias("others"))
    sides = cells.select(*PAIR, F.explode(F.array(*[F.struct(F.lit(m).alias("side"), F.col(f"score_{m}").alias("score")) for m in "ab"])).alias("s"), "pos", "neg")
    counts = sides.groupBy(*PAIR, "s.side", "s.score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    places = checkpoint(running_totals(counts, [*PAIR, "side"], "score", ["pos", "neg"], descending=False).join(sizes, PAIR).select(
        *PAIR, "side", "score", safe_ratio(F.col("before_neg") + F.col("neg") / 2, F.col("others")).alias("buyer"),
        (1 - safe_ratio(F.col("before_pos") + F.col("pos") / 2, F.col("buyers"))).alias("other")))
    for m in "ab":
        own = places.where(F.col("side") == m).select(*PAIR, F.col("score").alias(f"score_{m}"), F.col("buyer").alias(f"buyer_{m}"), F.col("other").alias(f"other_{m}"))
        cells = cells.join(own, [*PAIR, f"score_{m}"])
    cells = checkpoint(cells.withColumns({"buyer_gain": F.col("buyer_b") - F.col("buyer_a"), "other_gain": F.col("other_b") - F.col("other_a")}))
    mean = lambda value, weight: safe_ratio(F.sum(F.col(value) * F.col(weight)), F.sum(weight))
    means = cells.groupBy(*PAIR).agg(
        F.sum("pos").alias("buyers"), F.sum("neg").alias("others"), mean("buyer_a", "pos").alias("auc_a"), mean("buyer_b", "pos").alias("auc_b"),
        mean("buyer_gain", "pos").alias("gain"), mean("other_gain", "neg").alias("_other_gain"))

    def spread(value: str, middle: str, weight: str, size: str):
        off = F.col(value) - F.col(middle)
        return F.when(F.first(size) > 1, F.sum(off * off * F.col(weight)) / (F.first(size) - 1) / F.first(size))

    errors = cells.join(means, PAIR).groupBy(*PAIR).agg(
        F.sqrt(spread("buyer_gain", "gain", "pos", "buyers") + spread("other_gain", "_other_gain", "neg", "others")).alias("standard_error"))
    return means.join(errors, PAIR).select(
        *PAIR, "buyers", "others", "auc_a", "auc_b", (F.col("auc_b") - F.col("auc_a")).alias("gain"), "standard_error",
        (F.abs(F.col("auc_b") - F.col("auc_a")) > SURE * F.col("standard_error")).alias("significant"))
