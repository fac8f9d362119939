"""Model search: option grids for one family, and a search across families.

Every trial is a Spark fit on the same training rows and an exact AUC on the
same validation rows; the leaderboard is one small row per trial. Validation
rows come from the end of the training window rather than random folds, so
the search respects time order like the final evaluation does.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens import LABEL
from visitlens.operators.metrics import auc_table
from visitlens.session import side_by_side


@dataclass
class SearchResult:
    leaderboard: DataFrame
    model: object
    best: str


def validation_auc(model, rows: DataFrame, label: str = LABEL) -> float | None:
    """Exact AUC of a model's class-1 probability on `rows`."""
    from visitlens.operators.models import class1_probability

    scored = class1_probability(model, rows, "_p").select(
        F.lit(1).alias("_g"), F.col("_p").alias("score"), F.col(label).cast("long").alias("label")
    )
    return auc_table(scored, ["_g"]).first()["roc_auc"]


def grid_search(train: DataFrame, valid: DataFrame, model_type: str, features: list[str],
                grid: dict[str, list], label: str = LABEL, seed: int = 42) -> SearchResult:
    """Fit one model per combination of `grid` options; rank by validation AUC."""
    from visitlens.operators.models import create_model

    spark = train.sparkSession
    names = sorted(grid)
    rows = []
    best = (None, -1.0, None)
    trials = [dict(zip(names, values)) for values in itertools.product(*(grid[n] for n in names))]

    def judged(options: dict) -> tuple:
        model = create_model(train, model_type, features, label, options, seed=seed)
        return model, validation_auc(model, valid, label)

    results = side_by_side([partial(judged, options) for options in trials])
    for trial, (options, (model, auc)) in enumerate(zip(trials, results), start=1):
        rows.append((trial, model_type, str(sorted(options.items())), auc))
        if auc is not None and auc > best[1]:
            best = (trial, auc, model)
    board = _board(spark, rows)
    return SearchResult(board, best[2], str(best[0]))


def auto_select(train: DataFrame, valid: DataFrame, features: list[str], label: str = LABEL,
                seed: int = 42, whole: DataFrame | None = None) -> SearchResult:
    """Fit logistic, decision-tree, boosted-tree and neural models; keep the best by AUC.

    With `whole`, all rows that may be learned from, the best family is fitted again on those.
    """
    from visitlens.operators.models import create_model, decision_tree_stages

    spark = train.sparkSession
    candidates = {
        "logistic_reg": lambda data: create_model(data, "logistic_reg", features, label, seed=seed),
        "decision_tree": lambda data: Pipeline(stages=decision_tree_stages(features, label, 6, seed)).fit(data),
        "boosted_tree_classifier": lambda data: create_model(
            data, "boosted_tree_classifier", features, label,
            {"num_parallel_tree": 4, "max_tree_depth": 6, "l2_reg": 1.0, "rounds": 4}, seed=seed),
        "dnn_classifier": lambda data: create_model(
            data, "dnn_classifier", features, label, {"hidden_units": [16]}, seed=seed),
    }
    rows = []
    best = (None, -1.0, None)

    def judged(fit) -> tuple:
        model = fit(train)
        return model, validation_auc(model, valid, label)

    results = side_by_side([partial(judged, fit) for fit in candidates.values()])
    for trial, (family, (model, auc)) in enumerate(zip(candidates, results), start=1):
        rows.append((trial, family, "defaults", auc))
        if auc is not None and auc > best[1]:
            best = (family, auc, model)
    model = best[2] if whole is None or best[0] is None else candidates[best[0]](whole)
    return SearchResult(_board(spark, rows), model, best[0])


def _board(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    board = spark.createDataFrame(rows, "trial long, family string, options string, roc_auc double")
    best_auc = max((r[3] for r in rows if r[3] is not None), default=None)
    return board.withColumn(
        "is_best", F.coalesce(F.col("roc_auc") == F.lit(best_auc), F.lit(False))
    )
