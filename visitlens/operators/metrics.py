"""Model-evaluation metrics over any scored table `(group..., score, label)`.

The metrics are exact and never sort all rows in one task:

* AUC and ROC collapse rows to one per distinct score with positive and
  negative counts (partial aggregation), then take running totals over the
  distinct scores with `running_totals`.
* Ranked lists number rows with `row_numbers`, which splits even a heavily
  tied score over several tasks.

AUC is the Mann-Whitney statistic: the share of (positive, negative) pairs in
which the positive scores higher, ties counting half. It is NULL when a class
is missing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.columns import quality_band, safe_ratio
from visitlens.operators.ranking import row_numbers, running_totals
from visitlens.session import checkpoint


def score_counts(scored: DataFrame, group_cols: list[str], score_col: str = "score",
                 label_col: str = "label") -> DataFrame:
    """One row per group and distinct score with its positive and negative row counts."""
    return scored.groupBy(*group_cols, score_col).agg(
        F.sum(F.col(label_col)).cast("long").alias("pos"),
        F.sum(1 - F.col(label_col)).cast("long").alias("neg"),
    )


def roc_points(scored: DataFrame, group_cols: list[str], score_col: str = "score",
               label_col: str = "label") -> DataFrame:
    """One ROC point per distinct score: rows with score >= threshold are predicted positive."""
    # written once: both the running sums and the group totals read it
    counts = checkpoint(score_counts(scored, group_cols, score_col, label_col))
    before = running_totals(counts, group_cols, score_col, ["pos", "neg"], descending=True,
                            checkpointed=True)
    totals = counts.groupBy(*group_cols).agg(
        F.sum("pos").cast("long").alias("P"), F.sum("neg").cast("long").alias("N")
    )
    tp = F.col("before_pos") + F.col("pos")
    fp = F.col("before_neg") + F.col("neg")
    return before.join(totals, group_cols).select(
        *group_cols,
        F.col(score_col).alias("threshold"),
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        (F.col("N") - fp).cast("long").alias("tn"),
        (F.col("P") - tp).cast("long").alias("fn"),
        safe_ratio(tp, F.col("P")).alias("tpr"),
        safe_ratio(fp, F.col("N")).alias("fpr"),
    )


def auc_table(scored: DataFrame, group_cols: list[str], score_col: str = "score",
              label_col: str = "label") -> DataFrame:
    """Per group: roc_auc (NULL if a class is missing), rows and positives."""
    counts = score_counts(scored, group_cols, score_col, label_col)
    before = running_totals(counts, group_cols, score_col, ["pos"], descending=True)
    # Each negative wins against the positives scored above it and ties with the
    # positives at its own score; doubling keeps the sum in whole numbers.
    pair_credit = F.col("neg") * (2 * F.col("before_pos") + F.col("pos"))
    per_group = before.groupBy(*group_cols).agg(
        F.sum(pair_credit).cast("long").alias("_credit"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("_neg"),
    )
    pairs = F.col("positives").cast("double") * F.col("_neg").cast("double") * 2.0
    auc = F.when(pairs > 0, F.col("_credit").cast("double") / pairs)
    return per_group.select(
        *group_cols,
        auc.alias("roc_auc"),
        (F.col("positives") + F.col("_neg")).cast("long").alias("rows"),
        "positives",
    )


def evaluate_auc(scored: DataFrame, group_cols: list[str], score_col: str = "score",
                 label_col: str = "label") -> DataFrame:
    """`auc_table` plus the quality band of each AUC."""
    return auc_table(scored, group_cols, score_col, label_col).withColumn(
        "model_quality", quality_band(F.col("roc_auc"))
    )


def confusion_metrics(scored: DataFrame, group_cols: list[str], threshold: float = 0.5,
                      score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Counts and rates with a row predicted positive when score > threshold."""
    pred = F.col(score_col) > F.lit(threshold)
    pos = F.col(label_col) == 1

    def count(cond):
        return F.count_if(cond).cast("long")

    agg = scored.groupBy(*group_cols).agg(
        count(pred & pos).alias("tp"),
        count(pred & ~pos).alias("fp"),
        count(~pred & ~pos).alias("tn"),
        count(~pred & pos).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return agg.select(
        *group_cols, "tp", "fp", "tn", "fn",
        safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
    )


def ranked(scored: DataFrame, group_cols: list[str], tie_cols: list[str],
           score_col: str = "score", checkpointed: bool = False) -> DataFrame:
    """Add `rank` (1-based) by score descending, then `tie_cols` ascending, and `n` per group."""
    order = [F.col(score_col).desc()] + [F.col(c).asc() for c in tie_cols]
    # written once: the numbering and the group sizes both read it
    if not checkpointed:
        scored = checkpoint(scored)
    numbered = row_numbers(scored, group_cols, order, "rank", checkpointed=True)
    # One row per group; adaptive execution broadcasts it once its measured size
    # is small (a few models), and keeps a sort-merge join when there are many groups.
    sizes = scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    return numbered.join(sizes, group_cols)


def ceil_share(fraction: float | str, n: F.Column) -> F.Column:
    """ceil(fraction x n) in exact decimal arithmetic (0.07 x 100 is 7, not 8)."""
    frac = F.lit(Decimal(str(fraction)))
    return F.ceil(frac * n.cast("decimal(20,0)")).cast("long")


def top_fraction(scored: DataFrame, group_cols: list[str], tie_cols: list[str], fraction: float,
                 score_col: str = "score") -> DataFrame:
    """The first ceil(fraction x n) rows of each group by score, with their rank."""
    numbered = ranked(scored, group_cols, tie_cols, score_col)
    return numbered.where(F.col("rank") <= ceil_share(fraction, F.col("n"))).drop("n")


def lift_table(scored: DataFrame, group_cols: list[str], tie_cols: list[str],
               fractions: tuple[float, ...], score_col: str = "score",
               label_col: str = "label") -> DataFrame:
    """Buyer rate, capture and lift of the top slices of each group's ranking."""
    scored = checkpoint(scored)
    numbered = ranked(scored, group_cols, tie_cols, score_col, checkpointed=True)
    sizes = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label_col).cast("long").alias("all_buyers")
    )
    slices = F.array(*[F.lit(str(f)).cast("decimal(10,4)") for f in fractions])
    cuts = sizes.withColumn("_f", F.explode(slices)).withColumn(
        "targeted", F.ceil(F.col("_f") * F.col("n").cast("decimal(20,0)")).cast("long")
    )
    hits = (
        numbered.where(F.col(label_col) == 1)
        .join(cuts.select(*group_cols, "_f", "targeted"), group_cols)
        .where(F.col("rank") <= F.col("targeted"))
        .groupBy(*group_cols, "_f")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    out = cuts.join(hits, [*group_cols, "_f"], "left").withColumn(
        "buyers", F.coalesce(F.col("buyers"), F.lit(0)).cast("long")
    )
    buyer_rate = safe_ratio(F.col("buyers"), F.col("targeted"))
    base_rate = safe_ratio(F.col("all_buyers"), F.col("n"))
    return out.select(
        *group_cols,
        F.col("_f").cast("double").alias("fraction"),
        "targeted",
        "buyers",
        buyer_rate.alias("buyer_rate"),
        safe_ratio(F.col("buyers"), F.col("all_buyers")).alias("capture_rate"),
        base_rate.alias("base_rate"),
        F.try_divide(buyer_rate, base_rate).alias("lift"),
    )


def calibration_bands(scored: DataFrame, group_cols: list[str], tie_cols: list[str], bands: int = 10,
                      score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Equal-count score bands (band 1 = highest scores): rows, mean score, buyers, buyer rate."""
    numbered = ranked(scored, group_cols, tie_cols, score_col)
    band = F.expr(f"(`rank` * {int(bands)} + n - 1) div n")
    return (
        numbered.withColumn("band", band.cast("long"))
        .groupBy(*group_cols, "band")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(score_col).alias("mean_score"),
            F.sum(label_col).cast("long").alias("buyers"),
        )
        .withColumn("buyer_rate", safe_ratio(F.col("buyers"), F.col("rows")))
    )


def approx_auc_table(scored: DataFrame, group_cols: list[str], buckets: int = 1024,
                     score_col: str = "score", label_col: str = "label") -> DataFrame:
    """AUC over scores bucketed at each group's quantiles; per-group work is bounded by the bucket count.

    Only pairs that fall in one bucket are miscounted (as ties). Buckets hold about equally
    many rows however closely the scores are packed, so the error is about 1/buckets at most.
    """
    scored = checkpoint(scored.select(*group_cols, score_col, label_col))
    shares = [i / buckets for i in range(1, buckets)]
    edges = scored.groupBy(*group_cols).agg(F.percentile_approx(score_col, shares, 10 * buckets).alias("_edges"))
    # Binary search for the number of edges that are not above the score.
    steps = F.array(*[F.lit(2**bit) for bit in reversed(range(buckets.bit_length()))])
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("_edges", at + step - 1) <= F.col(score_col), at + step).otherwise(at))
    bucketed = scored.join(edges, group_cols).select(*group_cols, bucket.cast("double").alias("_b"), label_col)
    return auc_table(bucketed, group_cols, "_b", label_col).select(
        *group_cols, F.col("roc_auc").alias("approx_auc"), "rows"
    )
