"""Lateral unnesting of hits and of the products inside hits.

`explode` (not `explode_outer`) drops rows whose list is NULL or empty, which is
the lateral-join meaning. Each explode is a `Generate` node inside the scan's
stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_KEYS = ["fullVisitorId", "visitId", "date"]


def unnest_hits(sessions: DataFrame) -> DataFrame:
    """One row per hit, with the session keys and the hit's action and page."""
    return sessions.select(*SESSION_KEYS, F.explode("hits").alias("h")).select(
        *SESSION_KEYS,
        F.col("h.hitNumber").alias("hitNumber"),
        F.col("h.time").alias("time"),
        F.col("h.type").alias("type"),
        F.col("h.page.hostname").alias("hostname"),
        F.col("h.page.pagePath").alias("pagePath"),
        F.col("h.eCommerceAction.action_type").alias("action_type"),
        F.coalesce(F.array_size("h.product"), F.lit(0)).cast("long").alias("product_count"),
    )


def hit_products(sessions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per product of each hit: keys, `hitNumber`, `action_type` and product struct `p`."""
    # Zipping the three leaves keeps the other hit fields, long page paths among them, out of the scan.
    leaves = F.arrays_zip("hits.hitNumber", "hits.eCommerceAction.action_type", "hits.product")
    hits = sessions.select(*(keys or []), F.inline(leaves).alias("hitNumber", "action_type", "product"))
    return hits.select(*(keys or []), "hitNumber", "action_type", F.explode("product").alias("p"))


def all_products(sessions: DataFrame) -> DataFrame:
    """Every product element of every hit, read through the `hits.product` path only."""
    lists = sessions.select(F.explode("hits.product").alias("plist"))
    return lists.select(F.explode("plist").alias("p"))


def unnest_products(sessions: DataFrame) -> DataFrame:
    """One row per product of each hit, with the session keys and all product fields."""
    return hit_products(sessions, SESSION_KEYS).select(
        *SESSION_KEYS,
        "hitNumber",
        "action_type",
        *[F.col(f"p.{name}").alias(name) for name in (
            "productSKU", "v2ProductName", "v2ProductCategory", "productQuantity",
            "productPrice", "localProductRevenue", "isImpression",
        )],
    )
