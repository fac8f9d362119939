"""Data-quality checks on the session table.

These decide whether downstream jobs can trust a load: exact repeats,
sessions continued past midnight, NULL or empty hits, odd totals, revenue that
disagrees with purchase hits, and session ids that collide without a separator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.columns import PURCHASE_ACTION, row_fingerprint, session_id
from visitlens.sources.tables import read_sessions

SESSION_QUALITY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS n FROM web_sessions),
dup AS (SELECT coalesce(sum(c - 1), 0) AS v FROM (SELECT count(*) AS c FROM web_sessions GROUP BY ALL_COLUMNS)),
cont AS (
    SELECT coalesce(sum(c), 0) AS v FROM (
        SELECT count(*) AS c, count(DISTINCT date) AS d FROM web_sessions GROUP BY fullVisitorId, visitId)
    WHERE d > 1
),
simple AS (
    SELECT count(*) FILTER (WHERE hits IS NULL) AS null_hits,
           count(*) FILTER (WHERE len(hits) = 0) AS empty_hits,
           count(*) FILTER (WHERE totals.pageviews IS NULL) AS null_pageviews,
           count(*) FILTER (WHERE totals.transactions = 0) AS zero_transactions,
           count(*) FILTER (WHERE totals.newVisits IS NOT NULL AND totals.newVisits <> 1) AS odd_new_visits,
           count(*) FILTER (WHERE hits IS NOT NULL AND totals.hits IS DISTINCT FROM len(hits))
               AS hits_count_mismatch,
           count(*) FILTER (WHERE geoNetwork.country IS NULL) AS null_country
    FROM web_sessions
)
SELECT c AS "check", CAST(v AS BIGINT) AS rows_affected, CAST((SELECT n FROM t) AS BIGINT) AS total_rows
FROM (
    SELECT 'repeated_row' AS c, (SELECT v FROM dup) AS v
    UNION ALL SELECT 'continued_session', (SELECT v FROM cont)
    UNION ALL SELECT 'null_hits', null_hits FROM simple
    UNION ALL SELECT 'empty_hits', empty_hits FROM simple
    UNION ALL SELECT 'null_pageviews', null_pageviews FROM simple
    UNION ALL SELECT 'zero_transactions', zero_transactions FROM simple
    UNION ALL SELECT 'odd_new_visits', odd_new_visits FROM simple
    UNION ALL SELECT 'hits_count_mismatch', hits_count_mismatch FROM simple
    UNION ALL SELECT 'null_country', null_country FROM simple
)
""".replace(
    "GROUP BY ALL_COLUMNS",
    "GROUP BY fullVisitorId, visitId, visitNumber, visitStartTime, date, channelGrouping, totals, "
    "trafficSource, device, geoNetwork, hits",
)


def _simple_checks() -> dict:
    return {
        "null_hits": F.col("hits").isNull(),
        "empty_hits": F.size("hits") == 0,
        "null_pageviews": F.col("totals.pageviews").isNull(),
        "zero_transactions": F.col("totals.transactions") == 0,
        "odd_new_visits": F.col("totals.newVisits").isNotNull() & (F.col("totals.newVisits") != 1),
        "hits_count_mismatch": F.col("hits").isNotNull()
        & ~F.col("totals.hits").eqNullSafe(F.size("hits").cast("long")),
        "null_country": F.col("geoNetwork.country").isNull(),
    }


def session_quality_report_of(sessions: DataFrame) -> DataFrame:
    """One row per check with the rows it affects and the table's row count.

    One scan: each row shrinks to its keys, a fingerprint and its failed checks before any shuffle.
    """
    checks = _simple_checks()
    flags = [F.coalesce(cond, F.lit(False)).cast("int").alias(name) for name, cond in checks.items()]
    distinct = sessions.select(
        "fullVisitorId", "visitId", "date", row_fingerprint(sessions.columns).alias("_row"), *flags
    ).groupBy("fullVisitorId", "visitId", "date", "_row", *checks).agg(F.count(F.lit(1)).alias("c"))
    visits = distinct.groupBy("fullVisitorId", "visitId").agg(
        F.sum("c").alias("total_rows"),
        F.sum(F.col("c") - 1).alias("repeated_row"),
        F.when(F.min("date") < F.max("date"), F.sum("c")).alias("continued_session"),
        *[F.sum(F.col("c") * F.col(name)).alias(name) for name in checks],
    )
    wide = visits.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
                        for name in ("total_rows", "repeated_row", "continued_session", *checks)])
    names = ["repeated_row", "continued_session", *checks]
    stacked = ", ".join(f"'{name}', {name}" for name in names)
    return wide.select(
        F.expr(f"stack({len(names)}, {stacked}) AS (check, rows_affected)"), "total_rows"
    ).select("check", F.col("rows_affected").cast("long"), F.col("total_rows").cast("long"))


def session_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return session_quality_report_of(read_sessions(spark, table_dir))


REVENUE_CONSISTENCY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_sessions),
r AS (
    SELECT fullVisitorId, visitId, date, totals.transactionRevenue AS transaction_revenue,
           CAST(list_sum(list_filter(flatten(list_transform(
               list_filter(coalesce(hits, []), lambda h: h.eCommerceAction.action_type = '6'),
               lambda h: list_transform(coalesce(h.product, []), lambda p: p.localProductRevenue))),
               lambda x: x IS NOT NULL)) AS BIGINT) AS hit_revenue,
           coalesce(list_bool_or(list_transform(hits, lambda h: h.eCommerceAction.action_type = '6')), false)
               AS has_purchase_hit
    FROM d
)
SELECT * FROM r WHERE transaction_revenue IS DISTINCT FROM hit_revenue
"""


def _purchase_hit_revenue() -> F.Column:
    """Sum of product revenue over a row's purchase hits; NULL when there is none to sum."""
    purchase_hits = F.filter(
        F.coalesce(F.col("hits"), F.array()),
        lambda h: h["eCommerceAction"]["action_type"] == PURCHASE_ACTION,
    )
    revenues = F.flatten(
        F.transform(
            purchase_hits,
            lambda h: F.coalesce(h["product"]["localProductRevenue"], F.array().cast("array<bigint>")),
        )
    )
    present = F.filter(revenues, lambda x: x.isNotNull())
    return F.aggregate(
        present, F.lit(None).cast("long"), lambda acc, x: F.coalesce(acc, F.lit(0).cast("long")) + x
    )


def revenue_consistency_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct rows whose transaction revenue differs from the revenue of their purchase hits.

    The per-row comparison is narrow, so rows are filtered first and only the
    few inconsistent rows are de-duplicated (a whole-row shuffle).
    """
    sessions = read_sessions(spark, table_dir)
    has_purchase = F.coalesce(
        F.exists("hits", lambda h: h["eCommerceAction"]["action_type"] == PURCHASE_ACTION),
        F.lit(False),
    )
    checked = sessions.withColumn("_hit_revenue", _purchase_hit_revenue()).where(
        ~F.col("totals.transactionRevenue").eqNullSafe(F.col("_hit_revenue"))
    )
    return checked.dropDuplicates(sessions.columns).select(
        "fullVisitorId",
        "visitId",
        "date",
        F.col("totals.transactionRevenue").alias("transaction_revenue"),
        F.col("_hit_revenue").alias("hit_revenue"),
        has_purchase.alias("has_purchase_hit"),
    )


SESSION_ID_COLLISIONS_SQL = """
WITH s AS (SELECT DISTINCT fullVisitorId, visitId FROM web_sessions)
SELECT fullVisitorId || CAST(visitId AS VARCHAR) AS compact_id, CAST(count(*) AS BIGINT) AS sessions
FROM s GROUP BY 1 HAVING count(*) >= 2
"""


def session_id_collisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compact (separator-free) session ids shared by two or more distinct sessions."""
    visits = read_sessions(spark, table_dir).select("fullVisitorId", "visitId").distinct()
    return (
        visits.groupBy(session_id("").alias("compact_id"))
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= 2)
    )
