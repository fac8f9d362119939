"""Subsequences that many lists share, grown one element at a time.

Every list that shows a path is kept only as what follows the path's first match in it. The elements that
often occur there are the ways to lengthen the path. Lists with the same remainder are one row with a weight,
and elements that are too rare behind a path are left out behind all longer ones, so the rows get fewer and
shorter. Any path of a frequent path is frequent too, hence nothing is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import checkpoint


def frequent_subsequences(lists: DataFrame, items: str, weights: list[str], least: int) -> DataFrame:
    """Subsequences of two or more elements of the array column `items`, with their summed `weights`.

    Those whose first weight is at least `least` are returned; gaps between their elements are allowed, and
    each list counts once however often it shows one. NULL and empty lists show none.
    """
    totals = [F.sum(w).alias(w) for w in weights]
    kind = lists.schema[items].dataType
    following = F.explode(F.array_distinct("rest")).alias("next")
    longer_path = F.concat("path", F.array("next"))
    left = checkpoint(lists.where(F.size(items) > 0).groupBy(F.col(items).alias("rest")).agg(*totals)
                      .withColumn("path", F.array().cast(kind)))
    levels = []
    while True:
        steps = checkpoint(left.select("path", following, *weights).groupBy("path", "next").agg(*totals).where(F.col(weights[0]) >= least))
        if steps.isEmpty():
            break
        levels.append(steps.select(longer_path.alias(items), *weights))
        # At most (mean length of the lists) * (all lists / least) elements follow one path often.
        frequent = steps.groupBy("path").agg(F.collect_list("next").alias("nexts"))
        # A share of all lists bounds how many paths are frequent, while all rows begin with the same path: ship the paths.
        kept = left.join(F.broadcast(frequent), "path").select("path", F.array_intersect("rest", "nexts").alias("ways"),
                                                  F.filter("rest", lambda x: F.array_contains("nexts", x)).alias("rest"), *weights)
        ahead = kept.select("path", "rest", F.explode("ways").alias("next"), *weights)
        after = F.slice("rest", F.array_position("rest", F.col("next")).cast("int") + 1, F.size("rest"))
        left = checkpoint(ahead.select(longer_path.alias("path"), after.alias("rest"), *weights)
                          .where(F.size("rest") > 0).groupBy("path", "rest").agg(*totals))
    nothing = lists.select(items, *weights).limit(0)
    return reduce(DataFrame.union, levels[1:]) if len(levels) > 1 else nothing
