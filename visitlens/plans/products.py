"""Product reports: revenue leaders, categories, view-to-purchase and checkout funnel.

Products are reached with two `explode`s in the scan stage; grouping uses
partial aggregation, so a best-selling product costs one row per map task in
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import (
    CART_ACTIONS,
    DETAIL_VIEW_ACTION,
    PURCHASE_ACTION,
    has_hits,
    micros_to_cents_rounded,
    safe_ratio,
)
from visitlens.functions.text import fold_text
from visitlens.operators.features import checkout_progress
from visitlens.operators.unnest import all_products, hit_products, unnest_hits, unnest_products
from visitlens.plans.sql_parts import PROGRESS_SQL, cents_sql
from visitlens.session import checkpoint
from visitlens.sources.tables import read_sessions

# --- top_products ---------------------------------------------------------------

TOP_PRODUCTS_SQL = f"""
WITH g AS (
    SELECT p.v2ProductName AS v2ProductName, p.v2ProductCategory AS v2ProductCategory,
           CAST(sum(p.productQuantity) AS BIGINT) AS units_sold,
           CAST(sum(p.localProductRevenue) AS BIGINT) AS micros
    FROM web_sessions w, unnest(w.hits) AS t(h), unnest(h.product) AS u(p)
    GROUP BY 1, 2
)
SELECT v2ProductName, v2ProductCategory, units_sold, {cents_sql('micros')} AS revenue
FROM g
ORDER BY revenue DESC NULLS LAST, v2ProductName ASC NULLS FIRST, v2ProductCategory ASC NULLS FIRST
LIMIT 5
"""


def top_products_of(sessions: DataFrame, k: int = 5) -> DataFrame:
    """The k (name, category) groups with the highest revenue over every product of every hit."""
    products = all_products(sessions)
    return (
        products.groupBy(
            F.col("p.v2ProductName").alias("v2ProductName"),
            F.col("p.v2ProductCategory").alias("v2ProductCategory"),
        )
        .agg(
            F.sum("p.productQuantity").alias("units_sold"),
            micros_to_cents_rounded(F.sum("p.localProductRevenue")).alias("revenue"),
        )
        .orderBy(
            F.desc_nulls_last("revenue"),
            F.asc_nulls_first("v2ProductName"),
            F.asc_nulls_first("v2ProductCategory"),
        )
        .limit(k)
    )


def top_products(spark: SparkSession, table_dir: str) -> DataFrame:
    return top_products_of(read_sessions(spark, table_dir))


# --- unnesting ---------------------------------------------------------------------

UNNEST_HITS_SQL = """
SELECT w.fullVisitorId, w.visitId, w.date, h.hitNumber, h.time, h.type,
       h.page.hostname AS hostname, h.page.pagePath AS pagePath,
       h.eCommerceAction.action_type AS action_type,
       CAST(coalesce(len(h.product), 0) AS BIGINT) AS product_count
FROM web_sessions w, unnest(w.hits) AS t(h)
"""

UNNEST_PRODUCTS_SQL = """
SELECT w.fullVisitorId, w.visitId, w.date, h.hitNumber, h.eCommerceAction.action_type AS action_type,
       p.productSKU, p.v2ProductName, p.v2ProductCategory, p.productQuantity, p.productPrice,
       p.localProductRevenue, p.isImpression
FROM web_sessions w, unnest(w.hits) AS t(h), unnest(h.product) AS u(p)
"""


def unnest_hits_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return unnest_hits(read_sessions(spark, table_dir))


def unnest_products_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return unnest_products(read_sessions(spark, table_dir))


# --- purchases by category and SKU ---------------------------------------------------

PRODUCT_CATEGORY_REVENUE_SQL = f"""
WITH p AS (
    SELECT p.* FROM web_sessions w, unnest(w.hits) AS t(h), unnest(h.product) AS u(p)
    WHERE h.eCommerceAction.action_type = '6'
)
SELECT v2ProductCategory, CAST(coalesce(sum(productQuantity), 0) AS BIGINT) AS units,
       {cents_sql('CAST(coalesce(sum(localProductRevenue), 0) AS BIGINT)')} AS revenue,
       CAST(count(DISTINCT v2ProductName) AS BIGINT) AS products
FROM p GROUP BY 1
"""


def product_category_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Units, revenue and distinct product names of completed purchases per category."""
    products = hit_products(read_sessions(spark, table_dir)).where(
        F.col("action_type") == PURCHASE_ACTION
    )
    return products.groupBy(F.col("p.v2ProductCategory").alias("v2ProductCategory")).agg(
        F.coalesce(F.sum("p.productQuantity"), F.lit(0)).cast("long").alias("units"),
        micros_to_cents_rounded(F.coalesce(F.sum("p.localProductRevenue"), F.lit(0))).alias("revenue"),
        F.count_distinct("p.v2ProductName").alias("products"),
    )


PRODUCT_VIEW_TO_PURCHASE_SQL = """
WITH p AS (
    SELECT h.eCommerceAction.action_type AS action_type, p.*
    FROM web_sessions w, unnest(w.hits) AS t(h), unnest(h.product) AS u(p)
),
g AS (
    SELECT productSKU,
           CAST(count(*) FILTER (WHERE action_type = '2') AS BIGINT) AS detail_views,
           CAST(coalesce(sum(productQuantity) FILTER (WHERE action_type = '6'), 0) AS BIGINT)
               AS purchased_units,
           CAST(count(DISTINCT v2ProductName) AS BIGINT) AS names
    FROM p GROUP BY 1
)
SELECT productSKU, detail_views, purchased_units,
       CAST(purchased_units AS DOUBLE) / NULLIF(detail_views, 0) AS buy_to_view, names
FROM g
"""


def product_view_to_purchase(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per SKU: detail views, purchased units, their ratio and the names it carries."""
    products = hit_products(read_sessions(spark, table_dir))
    action = F.col("action_type")
    return products.groupBy(F.col("p.productSKU").alias("productSKU")).agg(
        F.count_if(F.coalesce(action == DETAIL_VIEW_ACTION, F.lit(False))).cast("long").alias("detail_views"),
        F.coalesce(
            F.sum(F.when(action == PURCHASE_ACTION, F.col("p.productQuantity"))), F.lit(0)
        ).cast("long").alias("purchased_units"),
        F.count_distinct("p.v2ProductName").alias("names"),
    ).select(
        "productSKU", "detail_views", "purchased_units",
        safe_ratio(F.col("purchased_units"), F.col("detail_views")).alias("buy_to_view"),
        "names",
    )


PRODUCT_NAME_VARIANTS_SQL = """
WITH p AS (
    SELECT DISTINCT p.v2ProductName AS name, p.productSKU AS sku
    FROM web_sessions w, unnest(w.hits) AS t(h), unnest(h.product) AS u(p)
    WHERE p.v2ProductName IS NOT NULL
),
f AS (
    SELECT name, sku, trim(regexp_replace(lower(nfc_normalize(name)), '\\s+', ' ', 'g')) AS normalized_name
    FROM p
)
SELECT normalized_name, CAST(count(DISTINCT name) AS BIGINT) AS variants,
       CAST(count(DISTINCT sku) AS BIGINT) AS skus
FROM f GROUP BY 1 HAVING count(DISTINCT name) >= 2
"""


def product_name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Product names that differ only by case, spacing or Unicode form.

    The folding UDF runs once per distinct (name, SKU) pair, not per product row.
    """
    products = all_products(read_sessions(spark, table_dir))
    pairs = (
        products.where(F.col("p.v2ProductName").isNotNull())
        .select(F.col("p.v2ProductName").alias("name"), F.col("p.productSKU").alias("sku"))
        .distinct()
    )
    folded = pairs.withColumn("normalized_name", fold_text("name"))
    return (
        folded.groupBy("normalized_name")
        .agg(F.count_distinct("name").alias("variants"), F.count_distinct("sku").alias("skus"))
        .where(F.col("variants") >= 2)
    )


# --- checkout funnel and cart abandonment ---------------------------------------------

CHECKOUT_PROGRESS_SQL = f"""
SELECT fullVisitorId, visitId, fullVisitorId || CAST(visitId AS VARCHAR) AS unique_session_id,
       max({PROGRESS_SQL}) AS latest_ecommerce_progress
FROM web_sessions WHERE len(hits) > 0
GROUP BY 1, 2
"""

CHECKOUT_FUNNEL_SQL = f"""
WITH s AS (
    SELECT fullVisitorId, visitId, max({PROGRESS_SQL}) AS progress
    FROM web_sessions WHERE len(hits) > 0 GROUP BY 1, 2
),
steps AS (SELECT CAST(range AS BIGINT) AS step FROM range(1, 7))
SELECT step, CAST(count(s.progress) FILTER (WHERE s.progress >= step) AS BIGINT) AS sessions_reached,
       CAST(count(s.progress) FILTER (WHERE s.progress >= step) AS DOUBLE)
           / NULLIF((SELECT count(*) FROM s), 0) AS share_of_sessions
FROM steps LEFT JOIN s ON TRUE
GROUP BY step
"""


def checkout_progress_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return checkout_progress(read_sessions(spark, table_dir))


def checkout_funnel(spark: SparkSession, table_dir: str, last_step: int = 6) -> DataFrame:
    """Sessions reaching each checkout step 1..6, and their share of sessions with hits."""
    progress = checkout_progress(read_sessions(spark, table_dir))
    counts = progress.agg(
        F.count(F.lit(1)).alias("_all"),
        *[
            F.count_if(F.coalesce(F.col("latest_ecommerce_progress") >= step, F.lit(False)))
            .cast("long").alias(f"s{step}")
            for step in range(1, last_step + 1)
        ],
    )
    stacked = ", ".join(f"{step}L, s{step}" for step in range(1, last_step + 1))
    return counts.select(
        "_all", F.expr(f"stack({last_step}, {stacked}) AS (step, sessions_reached)")
    ).select(
        F.col("step").cast("long"),
        F.col("sessions_reached").cast("long"),
        safe_ratio(F.col("sessions_reached"), F.col("_all")).alias("share_of_sessions"),
    )


CART_ABANDONMENT_SQL = """
WITH d AS (
    SELECT DISTINCT * FROM web_sessions WHERE len(hits) > 0
),
f AS (
    SELECT device.deviceCategory AS deviceCategory,
           list_bool_or(list_transform(hits, lambda h: h.eCommerceAction.action_type IN ('3', '5'))) AS carted,
           list_bool_or(list_transform(hits, lambda h: h.eCommerceAction.action_type = '6')) AS bought
    FROM d
)
SELECT deviceCategory,
       CAST(count(*) FILTER (WHERE carted) AS BIGINT) AS carted_sessions,
       CAST(count(*) FILTER (WHERE carted AND NOT coalesce(bought, false)) AS BIGINT) AS abandoned_sessions,
       CAST(count(*) FILTER (WHERE carted AND NOT coalesce(bought, false)) AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE carted), 0) AS abandonment_rate
FROM f GROUP BY 1
"""


def cart_abandonment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per device: distinct sessions that carted or reached checkout, and those that never bought.

    Only carted rows are de-duplicated (a whole-row shuffle); other rows
    contribute just their device value.
    """
    sessions = read_sessions(spark, table_dir).where(has_hits())
    actions = F.col("hits.eCommerceAction.action_type")
    carted = F.exists(actions, lambda a: a.isin(*CART_ACTIONS))
    bought = F.exists(actions, lambda a: a == PURCHASE_ACTION)
    devices = sessions.select(F.col("device.deviceCategory").alias("deviceCategory")).distinct()
    carted_rows = (
        sessions.where(F.coalesce(carted, F.lit(False)))
        .dropDuplicates()
        .select(
            F.col("device.deviceCategory").alias("deviceCategory"),
            F.coalesce(bought, F.lit(False)).alias("bought"),
        )
        .groupBy("deviceCategory")
        .agg(
            F.count(F.lit(1)).alias("carted_sessions"),
            F.count_if(~F.col("bought")).cast("long").alias("abandoned_sessions"),
        )
    )
    return devices.join(carted_rows, devices["deviceCategory"].eqNullSafe(carted_rows["deviceCategory"]), "left").select(
        devices["deviceCategory"],
        F.coalesce(carted_rows["carted_sessions"], F.lit(0)).cast("long").alias("carted_sessions"),
        F.coalesce(carted_rows["abandoned_sessions"], F.lit(0)).cast("long").alias("abandoned_sessions"),
        safe_ratio(carted_rows["abandoned_sessions"], carted_rows["carted_sessions"]).alias("abandonment_rate"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
    SELECT DISTINCT fullVisitorId, visitId, p.productSKU AS sku
    FROM (SELECT fullVisitorId, visitId, unnest(h.product) AS p
          FROM (SELECT fullVisitorId, visitId, unnest(hits) AS h FROM web_sessions)
          WHERE h.eCommerceAction.action_type = '6')
    WHERE p.productSKU IS NOT NULL
),
n AS (SELECT sku, count(*) AS c FROM b GROUP BY 1),
pairs AS (
    SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS c
    FROM b x JOIN b y ON x.fullVisitorId = y.fullVisitorId AND x.visitId = y.visitId AND x.sku < y.sku
    GROUP BY 1, 2
)
SELECT sku_a, sku_b, na.c AS baskets_a, nb.c AS baskets_b, pairs.c AS baskets_both,
       CAST(pairs.c AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT fullVisitorId, visitId FROM b))
           / (CAST(na.c AS DOUBLE) * nb.c) AS lift
FROM pairs JOIN n na ON na.sku = sku_a JOIN n nb ON nb.sku = sku_b
"""


def products_bought_together(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of products bought in one visit, with how much more often than chance (lift).

    A visit's products are gathered once, so pairs are made inside its basket and not by a join.
    """
    bought = hit_products(read_sessions(spark, table_dir), ["fullVisitorId", "visitId"]).where(
        (F.col("action_type") == PURCHASE_ACTION) & F.col("p.productSKU").isNotNull())
    baskets = checkpoint(bought.groupBy("fullVisitorId", "visitId").agg(
        F.sort_array(F.collect_set("p.productSKU")).alias("skus")).select("skus"))
    held = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.select("skus", F.posexplode("skus").alias("at", "sku_a"))
        .select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    )
    return (
        pairs.join(held.select(F.col("sku").alias("sku_a"), F.col("n").alias("baskets_a")), "sku_a")
        .join(held.select(F.col("sku").alias("sku_b"), F.col("n").alias("baskets_b")), "sku_b")
        .crossJoin(baskets.agg(F.count(F.lit(1)).alias("_all")))
        .select("sku_a", "sku_b", "baskets_a", "baskets_b", "baskets_both",
                (F.col("baskets_both").cast("double") * F.col("_all")
                 / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))
    )
