"""Visitor segments for marketing: what each visitor did, and the stored grouping that later visitors are given."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import session_progress
from visitlens.operators.segments import GROUP_SCHEMA, fit_groups, nearest_group
from visitlens.session import checkpoint, store_dir
from visitlens.sources.model_store import namespace
from visitlens.sources.tables import read_sessions
from visitlens.sources.versions import commit_version, latest_version, new_version, version_path

MEASURES = ["visits", "purchases", "pageviews", "time_on_site", "progress"]
GROUPING = "visitor_segments"

VISITOR_BEHAVIOUR_SQL = """
WITH visits AS (
    SELECT fullVisitorId, visitId, coalesce(bool_or(totals.transactions > 0), false) AS bought,
           coalesce(max(totals.pageviews), 0) AS pageviews, coalesce(max(totals.timeOnSite), 0) AS time_on_site,
           coalesce(max(list_max(list_transform(hits, lambda h: TRY_CAST(h.eCommerceAction.action_type AS BIGINT)))), 0) AS progress
    FROM web_sessions GROUP BY ALL)
SELECT fullVisitorId, count(*) AS visits, count(*) FILTER (WHERE bought) AS purchases, CAST(sum(pageviews) AS BIGINT) AS pageviews,
       CAST(sum(time_on_site) AS BIGINT) AS time_on_site, max(progress) AS progress
FROM visits GROUP BY fullVisitorId
"""


def visitor_behaviour(sessions: DataFrame) -> DataFrame:
    """One row per visitor with the five MEASURES; a visit exported in several rows counts once."""
    zero = F.lit(0).cast("long")
    visits = sessions.groupBy("fullVisitorId", "visitId").agg(
        F.max(F.coalesce(F.col("totals.transactions") > 0, F.lit(False))).alias("bought"),
        F.coalesce(F.max("totals.pageviews"), zero).alias("pageviews"),
        F.coalesce(F.max("totals.timeOnSite"), zero).alias("time_on_site"),
        F.coalesce(F.max(session_progress()), zero).alias("progress"))
    return visits.groupBy("fullVisitorId").agg(
        F.count("*").alias("visits"), F.count_if("bought").alias("purchases"), F.sum("pageviews").alias("pageviews"),
        F.sum("time_on_site").alias("time_on_site"), F.max("progress").alias("progress"))


def _home(spark: SparkSession, table_dir: str) -> str:
    return os.path.join(store_dir(spark), "groupings", namespace(table_dir))


def assign_segments(sessions: DataFrame, table_dir: str) -> DataFrame:
    """Visitors of `sessions` with the segments stored for `table_dir`, without a new fit."""
    spark = sessions.sparkSession
    version = latest_version(spark, _home(spark, table_dir), GROUPING)
    if version is None:
        raise FileNotFoundError(f"no visitor segments are stored for {table_dir}")
    groups = spark.read.schema(GROUP_SCHEMA).parquet(version_path(os.path.join(_home(spark, table_dir), GROUPING), version))
    return _with_segment(visitor_behaviour(sessions), groups.orderBy("segment").collect())


def _with_segment(visitors: DataFrame, groups: list) -> DataFrame:
    return visitors.withColumn("segment", nearest_group(groups, MEASURES) if groups else F.lit(None).cast("long"))


def visitor_segments(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """Every visitor's behaviour and segment, 1 for the largest; the grouping is stored for `assign_segments`."""
    visitors = checkpoint(visitor_behaviour(read_sessions(spark, table_dir)))
    groups = fit_groups(visitors, MEASURES, k)
    version = new_version()
    spark.createDataFrame(groups, GROUP_SCHEMA).coalesce(1).write.parquet(version_path(os.path.join(_home(spark, table_dir), GROUPING), version))
    commit_version(spark, _home(spark, table_dir), GROUPING, version)
    return _with_segment(visitors, groups)
