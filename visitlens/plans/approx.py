"""Cheap reports for frequent refreshes: sketches instead of exact distinct counts and sorts.

* Distinct visitors per date use HyperLogLog++ (`approx_count_distinct`, 1%
  relative standard deviation): state per date is a fixed-size sketch, so no
  visitor list is shuffled.
* Time-on-site quantiles use Greenwald-Khanna summaries (`percentile_approx`
  with accuracy 10000, rank error at most 1/10000 of a group's rows).
* Purchased units per product are summed exactly: partial aggregation already
  makes this one narrow pass, and an exact sum meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import PURCHASE_ACTION
from visitlens.operators.unnest import hit_products
from visitlens.sources.tables import read_sessions

QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_visitors(spark: SparkSession, table_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per date."""
    return read_sessions(spark, table_dir).groupBy("date").agg(
        F.approx_count_distinct("fullVisitorId", rsd).cast("long").alias("approx_visitors")
    )


def approx_time_on_site_quantiles(spark: SparkSession, table_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time on site per device category."""
    rows = read_sessions(spark, table_dir).where(F.col("totals.timeOnSite").isNotNull())
    q = F.percentile_approx("totals.timeOnSite", list(QUANTILES), accuracy)
    return rows.groupBy(F.col("device.deviceCategory").alias("deviceCategory")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    ).select(
        "deviceCategory", "sessions",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_products_by_units(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The k products with the most purchased units (purchase hits only), with their units."""
    products = hit_products(read_sessions(spark, table_dir)).where(
        F.col("action_type") == PURCHASE_ACTION
    )
    return (
        products.groupBy(F.col("p.v2ProductName").alias("v2ProductName"))
        .agg(F.coalesce(F.sum("p.productQuantity"), F.lit(0)).cast("long").alias("approx_units"))
        .orderBy(F.desc("approx_units"), F.asc_nulls_first("v2ProductName"))
        .limit(k)
    )


# Exact answers the estimates are checked against.
EXACT_DAILY_VISITORS_SQL = """
SELECT date, CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS visitors FROM web_sessions GROUP BY date
"""

EXACT_PRODUCT_UNITS_SQL = """
SELECT p.v2ProductName AS v2ProductName, CAST(coalesce(sum(p.productQuantity), 0) AS BIGINT) AS units
FROM web_sessions w, unnest(w.hits) AS t(h), unnest(h.product) AS u(p)
WHERE h.eCommerceAction.action_type = '6'
GROUP BY 1
"""
