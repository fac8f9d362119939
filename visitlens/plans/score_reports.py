"""Reports on stored visitor scores: current scores, AUC, ROC, confusion, ranking, lift.

Scores come from earlier scoring runs; a session scored again keeps its latest
run. Outcomes come from the session table: a scored row's label is its
visitor's return-buyer label over all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens import EVAL_WINDOW, SCORE_WINDOW
from visitlens.functions.columns import quality_band
from visitlens.operators import metrics
from visitlens.operators.calibration import apply_curves, fit_curves
from visitlens.operators.comparison import auc_gains
from visitlens.operators.labels import attach_label
from visitlens.plans.sql_parts import SCORED_CTE_SQL
from visitlens.session import checkpoint
from visitlens.sources.tables import read_scores, read_sessions

COMPARED_MODELS = ("visitor_logit_basic", "visitor_logit_ext", "visitor_gbt")
LIFT_FRACTIONS = (0.01, 0.06, 0.10, 1.00)
TIES = ["fullVisitorId", "visitId"]
KEY = ["model_name", "fullVisitorId", "visitId"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (model, visitor, visit): the latest run, the larger score_id on a tie.

    A struct maximum in one aggregation (no window), so each key costs one
    partial-aggregate row per map task.
    """
    latest = F.max(F.struct("scored_at", "score_id", "session_date", "score"))
    return scores.groupBy(*KEY).agg(latest.alias("_l")).select(
        *KEY,
        F.col("_l.score_id").alias("score_id"),
        F.col("_l.session_date").alias("session_date"),
        F.col("_l.score").alias("score"),
        F.col("_l.scored_at").alias("scored_at"),
    )


def scored_rows(scores: DataFrame, sessions: DataFrame | None,
                window: tuple[str, str] | None) -> DataFrame:
    """Latest non-NULL scores in a session-date window, labelled when sessions are given."""
    rows = latest_scores(scores).where(F.col("score").isNotNull())
    if window is not None:
        lo, hi = window
        rows = rows.where(F.col("session_date").between(F.lit(lo), F.lit(hi)))
    rows = rows.select("model_name", "fullVisitorId", "visitId", "score")
    if sessions is None:
        return rows
    return attach_label(rows, sessions).withColumnRenamed("will_buy_on_return_visit", "label")


def _scored(spark: SparkSession, table_dir: str, window, labelled: bool = True) -> DataFrame:
    sessions = read_sessions(spark, table_dir) if labelled else None
    return scored_rows(read_scores(spark, table_dir), sessions, window)


# --- latest_visitor_scores ------------------------------------------------------------

LATEST_VISITOR_SCORES_SQL = """
SELECT model_name, fullVisitorId, visitId, score_id, session_date, score, scored_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, fullVisitorId, visitId
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM visitor_scores)
WHERE rn = 1
"""


def latest_visitor_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_scores(read_scores(spark, table_dir))


# --- AUC, comparison, ROC, confusion ----------------------------------------------------

def _auc_sql(window: tuple[str, str]) -> str:
    lo, hi = window
    return f"""
WITH {SCORED_CTE_SQL.strip()},
w AS (SELECT * FROM scored WHERE session_date BETWEEN '{lo}' AND '{hi}'),
pairs AS (
    SELECT model_name, score, sum(label) AS pos, sum(1 - label) AS neg FROM w GROUP BY 1, 2
),
cum AS (
    SELECT *, coalesce(sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
    FROM pairs
),
auc AS (
    SELECT model_name,
           CASE WHEN sum(pos) * sum(neg) > 0
                THEN CAST(sum(neg * (2 * above + pos)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS roc_auc,
           CAST(sum(pos) + sum(neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives
    FROM cum GROUP BY 1
)"""


_BAND_SQL = """CASE WHEN roc_auc > 0.9 THEN 'good' WHEN roc_auc > 0.8 THEN 'fair'
                    WHEN roc_auc > 0.7 THEN 'not great' ELSE 'poor' END"""

SCORE_AUC_SQL = _auc_sql(EVAL_WINDOW) + f"""
SELECT model_name, roc_auc, {_BAND_SQL} AS model_quality, rows, positives FROM auc
"""


def score_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC AUC and quality band of each model's stored scores on the evaluation window."""
    scored = _scored(spark, table_dir, EVAL_WINDOW)
    return metrics.evaluate_auc(scored, ["model_name"]).select(
        "model_name", "roc_auc", "model_quality", "rows", "positives"
    )


COMPARE_MODELS_SQL = _auc_sql(EVAL_WINDOW) + f""",
m AS (SELECT * FROM (VALUES (1, 'visitor_logit_basic'), (2, 'visitor_logit_ext'), (3, 'visitor_gbt'))
      AS t(position, model_name)),
j AS (SELECT m.position, m.model_name, auc.roc_auc FROM m LEFT JOIN auc USING (model_name))
SELECT CAST(position AS BIGINT) AS position, model_name, roc_auc, {_BAND_SQL} AS model_quality,
       roc_auc - lag(roc_auc) OVER (ORDER BY position) AS auc_gain
FROM j ORDER BY position
"""


def compare_models(spark: SparkSession, table_dir: str,
                   models: tuple[str, ...] = COMPARED_MODELS) -> DataFrame:
    """The models' evaluation AUC in the given order, with each one's gain over the one before."""
    auc = score_auc(spark, table_dir).select("model_name", "roc_auc")
    order = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(models)], "position long, model_name string"
    )
    rows = order.join(auc, "model_name", "left")
    before = rows.select(
        (F.col("position") + 1).alias("position"), F.col("roc_auc").alias("_previous")
    )
    return (
        rows.join(before, "position", "left")
        .select(
            "position",
            "model_name",
            "roc_auc",
            quality_band(F.col("roc_auc")).alias("model_quality"),
            (F.col("roc_auc") - F.col("_previous")).alias("auc_gain"),
        )
        .orderBy("position")
    )


ROC_CURVE_SQL = f"""
WITH {SCORED_CTE_SQL.strip()},
w AS (SELECT * FROM scored WHERE session_date BETWEEN '{EVAL_WINDOW[0]}' AND '{EVAL_WINDOW[1]}'),
pairs AS (SELECT model_name, score, sum(label) AS pos, sum(1 - label) AS neg FROM w GROUP BY 1, 2),
cum AS (
    SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
              sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
              sum(pos) OVER (PARTITION BY model_name) AS p,
              sum(neg) OVER (PARTITION BY model_name) AS n
    FROM pairs
)
SELECT model_name, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(n - fp AS BIGINT) AS tn, CAST(p - tp AS BIGINT) AS fn,
       CAST(tp AS DOUBLE) / NULLIF(p, 0) AS tpr, CAST(fp AS DOUBLE) / NULLIF(n, 0) AS fpr
FROM cum
"""


def roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC points per model, one per distinct stored score, on the evaluation window."""
    return metrics.roc_points(_scored(spark, table_dir, EVAL_WINDOW), ["model_name"])


CLASSIFICATION_METRICS_SQL = f"""
WITH {SCORED_CTE_SQL.strip()},
w AS (SELECT * FROM scored WHERE session_date BETWEEN '{EVAL_WINDOW[0]}' AND '{EVAL_WINDOW[1]}'),
c AS (
    SELECT model_name,
           count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
           count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp,
           count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn,
           count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn
    FROM w GROUP BY 1
)
SELECT model_name, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn,
       CAST(fn AS BIGINT) AS fn,
       CAST(tp + tn AS DOUBLE) / NULLIF(tp + fp + tn + fn, 0) AS accuracy,
       CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision,
       CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall
FROM c
"""


def classification_metrics(spark: SparkSession, table_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision and recall per model at a score threshold."""
    return metrics.confusion_metrics(_scored(spark, table_dir, EVAL_WINDOW), ["model_name"], threshold)


# --- ranking, lift, calibration ------------------------------------------------------------

RANK_BY_PROBABILITY_SQL = f"""
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name, fullVisitorId, visitId
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM visitor_scores)
    WHERE rn = 1 AND score IS NOT NULL AND session_date BETWEEN '{SCORE_WINDOW[0]}' AND '{SCORE_WINDOW[1]}'
),
r AS (
    SELECT model_name, fullVisitorId, visitId, score,
           row_number() OVER (PARTITION BY model_name ORDER BY score DESC, fullVisitorId, visitId) AS rank,
           count(*) OVER (PARTITION BY model_name) AS n
    FROM latest
)
SELECT model_name, CAST(rank AS BIGINT) AS rank, fullVisitorId, visitId, score
FROM r WHERE rank <= ceil(CAST(0.06 AS DECIMAL(10, 4)) * n)
"""


def rank_by_probability(spark: SparkSession, table_dir: str, fraction: float = 0.06) -> DataFrame:
    """Per model, the top fraction of scoring-window sessions by stored score."""
    scored = _scored(spark, table_dir, SCORE_WINDOW, labelled=False)
    return metrics.top_fraction(scored, ["model_name"], TIES, fraction).select(
        "model_name", "rank", "fullVisitorId", "visitId", "score"
    )


TARGETING_LIFT_SQL = f"""
WITH {SCORED_CTE_SQL.strip()},
w AS (SELECT * FROM scored WHERE session_date BETWEEN '{SCORE_WINDOW[0]}' AND '{SCORE_WINDOW[1]}'),
r AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, fullVisitorId, visitId) AS rank,
           count(*) OVER (PARTITION BY model_name) AS n,
           sum(label) OVER (PARTITION BY model_name) AS all_buyers
    FROM w
),
f AS (SELECT CAST(f AS DECIMAL(10, 4)) AS f FROM (VALUES ('0.01'), ('0.06'), ('0.10'), ('1.00')) AS t(f)),
cut AS (
    SELECT DISTINCT model_name, n, all_buyers, f.f, CAST(ceil(f.f * n) AS BIGINT) AS targeted
    FROM r, f
),
b AS (
    SELECT cut.model_name, cut.f, cut.n, cut.all_buyers, cut.targeted,
           (SELECT count(*) FROM r WHERE r.model_name = cut.model_name AND r.rank <= cut.targeted
                                      AND r.label = 1) AS buyers
    FROM cut
)
SELECT model_name, CAST(f AS DOUBLE) AS fraction, targeted, CAST(buyers AS BIGINT) AS buyers,
       CAST(buyers AS DOUBLE) / NULLIF(targeted, 0) AS buyer_rate,
       CAST(buyers AS DOUBLE) / NULLIF(all_buyers, 0) AS capture_rate,
       CAST(all_buyers AS DOUBLE) / NULLIF(n, 0) AS base_rate,
       (CAST(buyers AS DOUBLE) / NULLIF(targeted, 0)) / NULLIF(CAST(all_buyers AS DOUBLE) / NULLIF(n, 0), 0)
           AS lift
FROM b
"""


def targeting_lift(spark: SparkSession, table_dir: str,
                   fractions: tuple[float, ...] = LIFT_FRACTIONS) -> DataFrame:
    """Buyer rate, capture and lift of the top slices of each model's scoring-window ranking."""
    return metrics.lift_table(_scored(spark, table_dir, SCORE_WINDOW), ["model_name"], TIES, fractions)


SCORE_CALIBRATION_SQL = f"""
WITH {SCORED_CTE_SQL.strip()},
w AS (SELECT * FROM scored WHERE session_date BETWEEN '{EVAL_WINDOW[0]}' AND '{EVAL_WINDOW[1]}'),
r AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, fullVisitorId, visitId) AS i,
           count(*) OVER (PARTITION BY model_name) AS n
    FROM w
)
SELECT model_name, CAST((10 * i + n - 1) // n AS BIGINT) AS band, CAST(count(*) AS BIGINT) AS rows,
       avg(score) AS mean_score, CAST(sum(label) AS BIGINT) AS buyers,
       CAST(sum(label) AS DOUBLE) / count(*) AS buyer_rate
FROM r GROUP BY 1, 2
"""


def score_calibration(spark: SparkSession, table_dir: str, bands: int = 10) -> DataFrame:
    """Mean stored score against the observed buyer rate in equal-count score bands."""
    return metrics.calibration_bands(
        _scored(spark, table_dir, EVAL_WINDOW), ["model_name"], TIES, bands
    )


def approx_score_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """AUC per model from scores bucketed to 1/20000: bounded work per model, error below 0.005."""
    return metrics.approx_auc_table(_scored(spark, table_dir, EVAL_WINDOW), ["model_name"])


# --- reruns ---------------------------------------------------------------------------------

SCORE_RERUN_DRIFT_SQL = """
WITH o AS (
    SELECT model_name, fullVisitorId, visitId, count(*) AS c,
           arg_min_null(score, (scored_at, score_id)) AS first_score,
           arg_max_null(score, (scored_at, score_id)) AS last_score
    FROM visitor_scores GROUP BY 1, 2, 3
)
SELECT model_name, CAST(count(*) AS BIGINT) AS rescored,
       avg(abs(last_score - first_score)) AS mean_abs_change,
       max(abs(last_score - first_score)) AS max_abs_change
FROM o WHERE c >= 2 AND first_score IS NOT NULL AND last_score IS NOT NULL
GROUP BY 1
"""


def score_rerun_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per model, how far scores moved between the first and latest run of rescored sessions."""
    scores = read_scores(spark, table_dir)
    per_key = scores.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min(F.struct("scored_at", "score_id", "score")).alias("_first"),
        F.max(F.struct("scored_at", "score_id", "score")).alias("_last"),
    )
    change = F.abs(F.col("_last.score") - F.col("_first.score"))
    return (
        per_key.where(
            (F.col("runs") >= 2) & F.col("_first.score").isNotNull() & F.col("_last.score").isNotNull()
        )
        .groupBy("model_name")
        .agg(
            F.count(F.lit(1)).alias("rescored"),
            F.avg(change).alias("mean_abs_change"),
            F.max(change).alias("max_abs_change"),
        )
    )


# --- probabilities ----------------------------------------------------------------------

def calibrated_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores of the scoring window as probabilities that match how often visitors of the evaluation window bought later."""
    curves = fit_curves(_scored(spark, table_dir, EVAL_WINDOW))
    return apply_curves(_scored(spark, table_dir, SCORE_WINDOW, labelled=False), curves)


# --- is a model really better? ------------------------------------------------------------

MODEL_GAIN_SIGNIFICANCE_SQL = f"""
WITH {SCORED_CTE_SQL.strip()},
w AS (SELECT * FROM scored WHERE session_date BETWEEN '{EVAL_WINDOW[0]}' AND '{EVAL_WINDOW[1]}'),
common AS (SELECT a.model_name AS model_a, b.model_name AS model_b, (a.fullVisitorId, a.visitId) AS visit, a.label, a.score AS a, b.score AS b
           FROM w a JOIN w b USING (fullVisitorId, visitId) WHERE a.model_name < b.model_name),
duels AS (SELECT x.model_a, x.model_b, x.visit AS buyer, y.visit AS other, (1 + sign(x.a - y.a)) / 2 AS a, (1 + sign(x.b - y.b)) / 2 AS b
          FROM common x JOIN common y USING (model_a, model_b) WHERE x.label = 1 AND y.label = 0),
buyer AS (SELECT model_a, model_b, avg(a) AS a, avg(b) AS b FROM duels GROUP BY model_a, model_b, buyer),
other AS (SELECT model_a, model_b, avg(b) - avg(a) AS gain FROM duels GROUP BY model_a, model_b, other),
sizes AS (SELECT model_a, model_b, sum(label)::BIGINT AS buyers, sum(1 - label)::BIGINT AS others FROM common GROUP BY 1, 2),
aucs AS (SELECT model_a, model_b, avg(a) AS auc_a, avg(b) AS auc_b, var_samp(b - a) AS spread FROM buyer GROUP BY 1, 2),
rest AS (SELECT model_a, model_b, var_samp(gain) AS spread FROM other GROUP BY 1, 2),
errors AS (SELECT s.*, auc_a, auc_b, auc_b - auc_a AS gain, sqrt(aucs.spread / buyers + rest.spread / others) AS standard_error
           FROM sizes s LEFT JOIN aucs USING (model_a, model_b) LEFT JOIN rest USING (model_a, model_b))
SELECT *, abs(gain) > 1.96 * standard_error AS significant FROM errors
"""


def model_gain_significance(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every two models, whether their AUCs on common sessions of the evaluation window differ by more than chance."""
    return auc_gains(checkpoint(_scored(spark, table_dir, EVAL_WINDOW)), TIES)
