"""Studies of the nine features: how they drift between windows and what each is worth."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens import EVAL_WINDOW, LABEL, SCORE_WINDOW, TRAIN_WINDOW
from visitlens.functions.columns import has_hits, is_first_visit, is_return_purchase, safe_ratio, session_id, session_progress
from visitlens.operators import features as feats
from visitlens.operators import models
from visitlens.operators.metrics import auc_table
from visitlens.operators.ranking import running_totals
from visitlens.plans.feature_tables import FEATURES_EXTENDED_SQL, FEATURES_SCORING_SQL
from visitlens.session import checkpoint
from visitlens.sources.tables import read_sessions

CONCURRENT_FITS = 4


def _drift_sql(feature: str) -> str:
    distance = "max(abs(upto))" if feature in feats.NUMERIC_FEATURES else "sum(abs(gap)) / 2"
    return f"""
SELECT '{feature}' AS feature, (SELECT count(*) FROM a) AS train_rows, (SELECT count(*) FROM b) AS score_rows,
       (SELECT 1 - CAST(count({feature}) AS DOUBLE) / count(*) FROM a) AS train_null_share,
       (SELECT 1 - CAST(count({feature}) AS DOUBLE) / count(*) FROM b) AS score_null_share,
       (SELECT {distance} FROM (
            SELECT gap, sum(gap) OVER (ORDER BY v) AS upto FROM (
                SELECT v, sum(w) AS gap FROM (
                    SELECT {feature} AS v, 1.0::DOUBLE / (SELECT count({feature}) FROM a) AS w FROM a
                    UNION ALL SELECT {feature}, -1.0::DOUBLE / (SELECT count({feature}) FROM b) FROM b)
                WHERE v IS NOT NULL GROUP BY v))) AS drift"""


FEATURE_DRIFT_SQL = (f"WITH a AS ({FEATURES_EXTENDED_SQL}), b AS ({FEATURES_SCORING_SQL})"
                     + " UNION ALL ".join(map(_drift_sql, feats.EXTENDED_FEATURES)))


def feature_drift(spark: SparkSession, table_dir: str, before: tuple[str, str] = TRAIN_WINDOW,
                  after: tuple[str, str] = SCORE_WINDOW) -> DataFrame:
    """Per feature, how far its distribution in the later window is from that in the earlier one.

    Numbers: the largest gap between the two cumulative distributions. Text: half the summed
    differences of the values' shares. Both lie between 0 (equal) and 1.
    """
    sessions = read_sessions(spark, table_dir)
    rows = (feats.features_extended(sessions, before).select(F.lit(1).alias("_early"), *feats.EXTENDED_FEATURES)
            .unionByName(feats.features_scoring(sessions, after)
                         .select(F.lit(0).alias("_early"), *feats.EXTENDED_FEATURES)))
    cells = F.array(*[
        F.struct(F.lit(name).alias("feature"),
                 (F.col(name) if name in feats.NUMERIC_FEATURES else F.lit(None)).cast("double").alias("number"),
                 (F.lit(None) if name in feats.NUMERIC_FEATURES else F.col(name)).cast("string").alias("text"))
        for name in feats.EXTENDED_FEATURES])
    counts = checkpoint(rows.select("_early", F.inline(cells)).groupBy("feature", "number", "text").agg(
        F.sum("_early").alias("a"), F.sum(1 - F.col("_early")).alias("b")))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum("a").alias("train_rows"), F.sum("b").alias("score_rows"),
        F.sum(F.when(known, F.col("a"))).alias("known_a"), F.sum(F.when(known, F.col("b"))).alias("known_b"))

    def gap(a, b):
        return F.abs(safe_ratio(a, F.col("known_a")) - safe_ratio(b, F.col("known_b")))

    numbers = running_totals(counts.where("number is not null"), ["feature"], "number", ["a", "b"], descending=False)
    drift = (
        numbers.join(totals, "feature").groupBy("feature")
        .agg(F.max(gap(F.col("before_a") + F.col("a"), F.col("before_b") + F.col("b"))).alias("drift"))
        .union(counts.where("text is not null").join(totals, "feature").groupBy("feature")
               .agg((F.sum(gap(F.col("a"), F.col("b"))) / 2).alias("drift"))))
    names = spark.createDataFrame([(name,) for name in feats.EXTENDED_FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(drift, "feature", "left").fillna(
        0, ["train_rows", "score_rows", "known_a", "known_b"]).select(
        "feature", "train_rows", "score_rows",
        safe_ratio(F.col("train_rows") - F.col("known_a"), F.col("train_rows")).alias("train_null_share"),
        safe_ratio(F.col("score_rows") - F.col("known_b"), F.col("score_rows")).alias("score_null_share"), "drift")


def feature_ablation(spark: SparkSession, table_dir: str) -> DataFrame:
    """AUC of the nine-feature logistic model, and of the same model without each feature in turn."""
    sessions = read_sessions(spark, table_dir)
    train = checkpoint(feats.features_extended(sessions, TRAIN_WINDOW))
    held = checkpoint(feats.features_extended(sessions, EVAL_WINDOW))
    scored = None
    for left_out in ["none", *feats.EXTENDED_FEATURES]:
        used = [f for f in feats.EXTENDED_FEATURES if f != left_out]
        model = models.create_model(train, "logistic_reg", used)
        rows = models.class1_probability(model, held, "score").select(
            F.lit(left_out).alias("left_out"), "score", F.col(LABEL).alias("label"))
        scored = rows if scored is None else scored.union(rows)
    auc = checkpoint(auc_table(scored, ["left_out"]))
    full = auc.where("left_out = 'none'").select(F.col("roc_auc").alias("_full"))
    return auc.crossJoin(full).select(
        "left_out", F.lit(train.count()).cast("long").alias("training_rows"), F.col("rows").alias("evaluated_rows"),
        "positives", "roc_auc", (F.col("_full") - F.col("roc_auc")).alias("auc_loss"))


def known_features(sessions: DataFrame) -> DataFrame:
    """First visits with hits, with their month and the month in which their visitor first bought on a return visit (`bought`).

    From these rows the training table of any moment follows without reading hits again.
    """
    month = F.substring("date", 1, 6)
    rows = sessions.where(is_first_visit() & has_hits()).select(
        "fullVisitorId", month.alias("month"), session_id("").alias("unique_session_id"),
        session_progress().alias("_progress"), *feats.extended_columns())
    buyers = sessions.where(is_return_purchase()).groupBy("fullVisitorId").agg(F.min(month).alias("bought"))
    return (rows.join(buyers, "fullVisitorId", "left").groupBy("month", "bought", "unique_session_id", *feats.EXTENDED_FEATURES[1:])
            .agg(F.max("_progress").alias("latest_ecommerce_progress")))


def _labelled(rows: DataFrame, label: Column) -> DataFrame:
    """Nine-feature rows under a label: one for each distinct session, label and features, as in the training table."""
    return (rows.withColumn(LABEL, F.coalesce(label, F.lit(False)).cast("long"))
            .groupBy("unique_session_id", LABEL, *feats.EXTENDED_FEATURES[1:])
            .agg(F.max("latest_ecommerce_progress").alias("latest_ecommerce_progress")).select(*feats.EXTENDED_COLUMNS))


def model_backtest_of(sessions: DataFrame) -> DataFrame:
    spark = sessions.sparkSession
    known = checkpoint(known_features(sessions))
    months = [r["month"] for r in known.select("month").distinct().orderBy("month").collect()][1:]

    def replay(month: str) -> tuple[tuple, DataFrame]:
        """(month, rows, positives) of the training table and the scored test rows."""
        train = _labelled(known.where(F.col("month") < month), F.col("bought") < month).persist()
        test = _labelled(known.where(F.col("month") == month), F.col("bought").isNotNull())
        n, positives = models.class_counts(train)
        if 0 < positives < n:
            model = models.create_model(train, "logistic_reg", feats.EXTENDED_FEATURES, counted=True)
            test = models.class1_probability(model, test, "score")
        else:
            test = test.withColumn("score", F.lit(None).cast("double"))
        scored = checkpoint(test.select(F.lit(month).alias("month"), "score", F.col(LABEL).alias("label")))
        train.unpersist()
        return (month, n, positives), scored

    # Fits are many short jobs that wait for each other; months do not.
    with ThreadPool(CONCURRENT_FITS) as pool:
        counts, scored = zip(*pool.map(inheritable_thread_target(spark)(replay), months)) if months else ((), ())
    shape = "month string, training_rows long, training_positives long"
    if not months:
        return spark.createDataFrame([], f"{shape}, test_rows long, test_positives long, roc_auc double")
    tests = auc_table(reduce(DataFrame.union, scored), ["month"])
    fitted = F.col("training_positives").between(1, F.col("training_rows") - 1)
    return spark.createDataFrame(counts, shape).join(tests, "month").select(
        "month", "training_rows", "training_positives", F.col("rows").alias("test_rows"), F.col("positives").alias("test_positives"),
        F.when(fitted, F.col("roc_auc")).alias("roc_auc"))


def model_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the nine-feature model would have done each month, had it been fitted on what was known before.

    Training labels look only at earlier months, so a purchase that came later never helps the fit.
    The months in the table set the number of fits. Stored models stay as they are.
    """
    return model_backtest_of(read_sessions(spark, table_dir))
