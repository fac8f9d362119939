"""Turn scores into probabilities by isotonic regression: the never decreasing curve closest to the outcomes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import checkpoint


def fit_curves(known: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each `model_name`, the scores at which its curve bends and the curve's values there.

    Equal scores are one weighted point, so a heavily tied score is no burden. Each fit pools neighbours inside
    range partitions, then across them. A curve through n outcomes of 0 or 1 has in the order of n^(2/3) levels,
    which is what reaches the driver.
    """
    points = checkpoint(known.groupBy("model_name", "score").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")))
    regression = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight")
    curves = {}
    for name, in points.select("model_name").distinct().collect():
        fitted = regression.fit(points.where(F.col("model_name") == name))
        curves[name] = fitted.boundaries.toArray(), fitted.predictions.toArray()
    return curves


def apply_curves(scored: DataFrame, curves: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Add `probability`: straight between the bends, level beyond the ends, NULL for a model without a curve."""

    @F.pandas_udf("double")
    def probability(names: pd.Series, scores: pd.Series) -> pd.Series:
        found = pd.Series(np.nan, index=scores.index, dtype="float64")
        for name, rows in scores.groupby(names):
            if name in curves:
                found[rows.index] = np.interp(rows, *curves[name])
        return found.astype("Float64").where(found.notna(), None)

    return scored.withColumn("probability", probability("model_name", "score"))
