"""Group rows that behave alike, and give later rows the group with the nearest centre.

Rows are compared by ln(1 + x) of their measures, each scaled to mean 0 and standard deviation 1. A measure
that never varies is left out. Equal rows are one weighted point of the fit, so a crowd of them costs one row.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from visitlens.session import checkpoint

GROUP_SCHEMA = "segment long, members long, centre array<double>, shift array<double>, spread array<double>"
STARTS = 6
TRIAL_ITERATIONS, MAX_ITERATIONS = 10, 300


def _scaled(measures: list[str], shift: list[float], spread: list[float]) -> list[Column]:
    return [(F.log1p(m) - a) / b if b else F.lit(0.0) for m, a, b in zip(measures, shift, spread)]


def nearest_group(groups: list[Row], measures: list[str]) -> Column:
    """The number of the group whose centre is nearest to a row; the larger group on a tie."""
    place = _scaled(measures, groups[0]["shift"], groups[0]["spread"])
    far = [sum(((x - c) * (x - c) for x, c in zip(place, g["centre"])), F.lit(0.0)) for g in groups]
    return F.array_min(F.array(*[F.struct(d, F.lit(g["segment"]).cast("long").alias("segment")) for d, g in zip(far, groups)]))["segment"]


def fit_groups(rows: DataFrame, measures: list[str], k: int, starts: int = STARTS) -> list[Row]:
    """At most `k` groups, largest first, as rows of GROUP_SCHEMA; fewer when fewer rows differ.

    The best of several short k-means fits is run again until its centres stand still. Half of them start from far-apart points, half from random
    ones: the first find small distant groups, the second always have k different centres.
    """
    points = checkpoint(rows.groupBy(*measures).agg(F.count("*").alias("members")))
    weighted = lambda value: F.sum(value * F.col("members")) / F.sum("members")
    shift = points.agg(*[weighted(F.log1p(m)).alias(m) for m in measures]).first()
    if shift[0] is None:
        return []
    spreads = [F.when(F.min(m) < F.max(m), F.sqrt(weighted((F.log1p(m) - a) * (F.log1p(m) - a)))).otherwise(0.0).alias(m)
               for m, a in zip(measures, shift)]
    spread = points.agg(*spreads).first()
    place = F.array(*_scaled(measures, list(shift), list(spread)))
    points = checkpoint(points.select(place.alias("place"), "members").withColumn("features", array_to_vector("place")))
    few = points.select("place").take(k + 1)
    if len(few) <= k or k < 2:
        centres = [r["place"] for r in few] if len(few) <= k else [[0.0] * len(measures)]
    else:
        kmeans = [KMeans(k=k, seed=seed, weightCol="members", initMode="random" if seed % 2 else "k-means||") for seed in range(starts)]
        fits = [m.setMaxIter(TRIAL_ITERATIONS).fit(points) for m in kmeans]
        full = [i for i, f in enumerate(fits) if len(f.clusterCenters()) == k and min(f.summary.clusterSizes) > 0]
        best = min(full or range(starts), key=lambda i: fits[i].summary.trainingCost)
        centres = [c.tolist() for c in kmeans[best].setMaxIter(MAX_ITERATIONS).fit(points).clusterCenters()]
    unnamed = [Row(segment=i, members=0, centre=c, shift=list(shift), spread=list(spread)) for i, c in enumerate(centres)]
    sizes = {r["segment"]: r["members"] for r in rows.groupBy(nearest_group(unnamed, measures).alias("segment")).agg(F.count("*").alias("members")).collect()}
    order = sorted((g for g in unnamed if g["segment"] in sizes), key=lambda g: (-sizes[g["segment"]], g["centre"]))
    return [Row(segment=i + 1, members=sizes[g["segment"]], centre=g["centre"], shift=g["shift"], spread=g["spread"]) for i, g in enumerate(order)]
