"""The return-buyer label: 1 when a visitor buys on a return visit, on any date.

Two plans, one meaning:

* `return_buyer_labels` gives every visitor a label with one aggregation keyed
  by visitor. Partial aggregation collapses each visitor inside a map task
  first, so a visitor holding a large share of the rows (a monitoring agent)
  sends one row per task to the shuffle, not its rows.
* `attach_label` labels a subset of rows (first visits of a window) by joining
  it to the set of return buyers, which is a small fraction of visitors and is
  read from a filtered scan. The label always looks at the whole table; only
  the labelled rows are limited by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens import LABEL
from visitlens.functions.columns import is_return_purchase


def return_buyer_labels(sessions: DataFrame) -> DataFrame:
    """One row per distinct visitor: (fullVisitorId, will_buy_on_return_visit)."""
    return sessions.groupBy("fullVisitorId").agg(
        F.max(F.when(is_return_purchase(), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(LABEL)
    )


def return_buyers(sessions: DataFrame) -> DataFrame:
    """Distinct visitors who bought on a return visit (label 1), with the first such date."""
    return (
        sessions.where(is_return_purchase())
        .groupBy("fullVisitorId")
        .agg(F.min("date").alias("labelled_on"))
    )


def attach_label(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the visitor's label to `rows`, which keep their count and order of columns."""
    buyers = return_buyers(sessions).select("fullVisitorId", F.lit(1).cast("long").alias("_buyer"))
    return rows.join(buyers, "fullVisitorId", "left").withColumn(
        LABEL, F.coalesce(F.col("_buyer"), F.lit(0).cast("long"))
    ).drop("_buyer")


def return_buyer_counts(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per label value."""
    return (
        return_buyer_labels(sessions)
        .groupBy(LABEL)
        .agg(F.count("*").alias("total_visitors"))
        .select("total_visitors", LABEL)
    )
