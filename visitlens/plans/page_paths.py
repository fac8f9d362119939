"""The page sequences that many visits share, and how many of those visits buy."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.sequences import frequent_subsequences
from visitlens.session import checkpoint
from visitlens.sources.tables import read_sessions

LEAST_SHARE = "0.01"


def _page_views() -> Column:
    """A row's page views as (hitNumber, pagePath), read through three leaves of the hits."""
    views = F.arrays_zip(F.col("hits.type"), F.col("hits.hitNumber"), F.col("hits.page.pagePath")).cast(
        "array<struct<type: string, hitNumber: bigint, pagePath: string>>")
    pages = F.filter(views, lambda v: (v["type"] == "PAGE") & v["pagePath"].isNotNull())
    return F.transform(pages, lambda v: F.struct(v["hitNumber"].alias("hitNumber"), v["pagePath"].alias("pagePath")))


def page_lists(sessions: DataFrame) -> DataFrame:
    """One row per visit: the `pages` it saw in order, a reload counted once, and whether it bought."""
    visits = sessions.groupBy("fullVisitorId", "visitId").agg(
        F.flatten(F.collect_set(_page_views())).alias("views"),
        F.max(F.coalesce(F.col("totals.transactions") > 0, F.lit(False))).alias("bought"))
    pages = F.sort_array(F.array_distinct("views"))["pagePath"]
    moved = visits.select("fullVisitorId", "visitId", pages.alias("pages"), "bought")
    return moved.withColumn("pages", F.filter("pages", lambda page, i: (i == 0) | (page != F.get("pages", i - 1))))


def frequent_page_paths_of(sessions: DataFrame, least_share: str = LEAST_SHARE) -> DataFrame:
    lists = checkpoint(page_lists(sessions).where(F.size("pages") > 0).groupBy("pages").agg(
        F.count("*").alias("visits"), F.count_if("bought").alias("buying_visits")))
    visits = lists.agg(F.sum("visits")).first()[0] or 0
    return frequent_subsequences(lists, "pages", ["visits", "buying_visits"], max(1, math.ceil(Decimal(least_share) * visits)))


def frequent_page_paths(spark: SparkSession, table_dir: str) -> DataFrame:
    """Paths of two or more pages, other pages in between or not, that at least 1% of the visits with a page show.

    `buying_visits` are those of them that bought. Comparing a path with a longer one shows where buyers get lost.
    """
    return frequent_page_paths_of(read_sessions(spark, table_dir))
