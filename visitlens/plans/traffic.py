"""Traffic, conversion and return-buyer reports over the session table.

Distinct-visitor counts are written as two aggregations (first by group and
visitor, then by group) rather than `count(DISTINCT ...)` next to other
aggregates: the first level collapses a hot visitor inside each map task, and
both levels use partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens import LABEL, SCORE_WINDOW
from visitlens.functions.columns import (
    is_first_visit,
    is_return_purchase,
    micros_to_units,
    safe_ratio,
)
from visitlens.functions.text import fold_text
from visitlens.operators.features import in_window
from visitlens.operators.labels import return_buyer_counts, return_buyer_labels
from visitlens.plans.sql_parts import LABELS_CTE_SQL
from visitlens.sources.tables import read_sessions



def _bought() -> F.Column:
    return F.col("totals.transactions") > 0


def _revenue() -> F.Column:
    return F.coalesce(F.sum("totals.transactionRevenue"), F.lit(0))


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


# --- conversion_rate -------------------------------------------------------

CONVERSION_RATE_SQL = """
SELECT CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS total_visitors,
       CAST(count(DISTINCT fullVisitorId) FILTER (WHERE totals.transactions IS NOT NULL) AS BIGINT)
           AS total_purchasers,
       CAST(count(DISTINCT fullVisitorId) FILTER (WHERE totals.transactions IS NOT NULL) AS DOUBLE)
           / NULLIF(count(DISTINCT fullVisitorId), 0) AS conversion_rate
FROM web_sessions
"""


def conversion_rate_of(sessions: DataFrame) -> DataFrame:
    """Share of distinct visitors with a session whose transactions is not NULL (0 included)."""
    per_visitor = sessions.where(F.col("fullVisitorId").isNotNull()).groupBy("fullVisitorId").agg(
        F.max(F.col("totals.transactions").isNotNull().cast("int")).alias("bought")
    )
    return per_visitor.agg(
        F.count(F.lit(1)).alias("total_visitors"),
        F.coalesce(F.sum("bought"), F.lit(0)).cast("long").alias("total_purchasers"),
    ).withColumn("conversion_rate", safe_ratio(F.col("total_purchasers"), F.col("total_visitors")))


def conversion_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    return conversion_rate_of(read_sessions(spark, table_dir))


# --- return-buyer labels, counts and rate -------------------------------------

RETURN_BUYER_LABELS_SQL = f"WITH {LABELS_CTE_SQL} SELECT * FROM labels"

RETURN_BUYER_COUNTS_SQL = f"""
WITH {LABELS_CTE_SQL}
SELECT CAST(count(*) AS BIGINT) AS total_visitors, will_buy_on_return_visit
FROM labels GROUP BY will_buy_on_return_visit
"""

RETURN_BUYER_RATE_SQL = f"""
WITH {LABELS_CTE_SQL},
scoring AS (
    SELECT DISTINCT fullVisitorId FROM web_sessions
    WHERE totals.newVisits = 1 AND date BETWEEN '20170701' AND '20170801'
)
SELECT 'all_visitors' AS population, CAST(count(*) AS BIGINT) AS total,
       CAST(coalesce(sum(will_buy_on_return_visit), 0) AS BIGINT) AS buyers,
       CAST(sum(will_buy_on_return_visit) AS DOUBLE) / NULLIF(count(*), 0) AS rate
FROM labels
UNION ALL
SELECT 'scoring_first_visits', CAST(count(*) AS BIGINT),
       CAST(coalesce(sum(will_buy_on_return_visit), 0) AS BIGINT),
       CAST(sum(will_buy_on_return_visit) AS DOUBLE) / NULLIF(count(*), 0)
FROM scoring JOIN labels USING (fullVisitorId)
"""


def return_buyer_labels_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return return_buyer_labels(read_sessions(spark, table_dir))


def return_buyer_counts_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return return_buyer_counts(read_sessions(spark, table_dir))


def return_buyer_rate_of(sessions: DataFrame, window: tuple[str, str] = SCORE_WINDOW) -> DataFrame:
    """Share of visitors with label 1, among all visitors and among first visitors of a window.

    One aggregation keyed by visitor gives each visitor's label and whether it
    has a first visit in the window (a NULL id is a visitor of its own but
    never a scoring one); one global aggregation then sums both populations,
    so the table is read once.
    """
    per_visitor = sessions.groupBy("fullVisitorId").agg(
        F.max(F.when(is_return_purchase(), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(LABEL),
        F.max(F.coalesce(is_first_visit() & in_window(window), F.lit(False))).alias("_first"),
    )
    scoring = F.col("_first") & F.col("fullVisitorId").isNotNull()
    sums = per_visitor.agg(
        F.count(F.lit(1)).alias("all_total"),
        F.coalesce(F.sum(LABEL), F.lit(0)).cast("long").alias("all_buyers"),
        F.count_if(scoring).alias("scoring_total"),
        F.coalesce(F.sum(F.when(scoring, F.col(LABEL))), F.lit(0)).cast("long").alias("scoring_buyers"),
    )
    rows = sums.select(F.expr(
        "stack(2, 'all_visitors', all_total, all_buyers, "
        "'scoring_first_visits', scoring_total, scoring_buyers) AS (population, total, buyers)"
    ))
    return rows.select(
        "population",
        F.col("total").cast("long").alias("total"),
        F.col("buyers").cast("long").alias("buyers"),
        safe_ratio(F.col("buyers"), F.col("total")).alias("rate"),
    )


def return_buyer_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    return return_buyer_rate_of(read_sessions(spark, table_dir))


# --- conversion by channel, device and country, traffic source ---------------

CONVERSION_BY_CHANNEL_SQL = """
SELECT channelGrouping,
       CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS visitors,
       CAST(count(DISTINCT fullVisitorId) FILTER (WHERE totals.transactions IS NOT NULL) AS BIGINT)
           AS purchasers,
       CAST(count(DISTINCT fullVisitorId) FILTER (WHERE totals.transactions IS NOT NULL) AS DOUBLE)
           / count(DISTINCT fullVisitorId) AS conversion_rate
FROM web_sessions GROUP BY channelGrouping
"""


def conversion_by_channel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Visitors, purchasers and visitor conversion per acquisition channel."""
    sessions = read_sessions(spark, table_dir)
    per_visitor = sessions.groupBy("channelGrouping", "fullVisitorId").agg(
        F.max(F.col("totals.transactions").isNotNull().cast("int")).alias("bought")
    )
    return per_visitor.groupBy("channelGrouping").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("bought").cast("long").alias("purchasers"),
    ).withColumn("conversion_rate", safe_ratio(F.col("purchasers"), F.col("visitors")))


CONVERSION_BY_DEVICE_COUNTRY_SQL = """
SELECT device.deviceCategory AS deviceCategory, geoNetwork.country AS country,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE totals.transactions > 0) AS BIGINT) AS buying_sessions,
       CAST(coalesce(sum(totals.transactionRevenue), 0) AS DOUBLE) / 1000000 AS revenue,
       CAST(count(*) FILTER (WHERE totals.transactions > 0) AS DOUBLE) / count(*) AS session_conversion
FROM web_sessions GROUP BY 1, 2
"""


def conversion_by_device_country(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions, buying sessions, revenue and session conversion per device and country."""
    sessions = read_sessions(spark, table_dir)
    return sessions.groupBy(
        F.col("device.deviceCategory").alias("deviceCategory"),
        F.col("geoNetwork.country").alias("country"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(_bought()).alias("buying_sessions"),
        micros_to_units(_revenue()).alias("revenue"),
    ).withColumn("session_conversion", safe_ratio(F.col("buying_sessions"), F.col("sessions")))


TRAFFIC_SOURCE_MIX_SQL = """
SELECT trafficSource.source AS source, trafficSource.medium AS medium,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS visitors,
       CAST(count(DISTINCT fullVisitorId) FILTER (WHERE totals.transactions IS NOT NULL) AS BIGINT)
           AS purchasers,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM web_sessions) AS share_of_sessions
FROM web_sessions GROUP BY 1, 2
"""


def traffic_source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions, visitors and purchasers per traffic source and medium, with the share of all rows."""
    sessions = read_sessions(spark, table_dir)
    per_visitor = sessions.groupBy(
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
        "fullVisitorId",
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("totals.transactions").isNotNull().cast("int")).alias("bought"),
    )
    groups = per_visitor.groupBy("source", "medium").agg(
        F.sum("rows").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("visitors"),
        F.sum("bought").cast("long").alias("purchasers"),
    )
    total = sessions.agg(F.count(F.lit(1)).alias("_all"))
    return groups.crossJoin(F.broadcast(total)).select(
        "source", "medium", "sessions", "visitors", "purchasers",
        safe_ratio(F.col("sessions"), F.col("_all")).alias("share_of_sessions"),
    )


CAMPAIGN_PERFORMANCE_SQL = """
SELECT trafficSource.campaign AS campaign, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT fullVisitorId) FILTER (WHERE totals.transactions > 0) AS BIGINT) AS buyers,
       CAST(coalesce(sum(totals.transactionRevenue), 0) AS DOUBLE) / 1000000 AS revenue
FROM web_sessions GROUP BY 1
"""


def campaign_performance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions, buyers and revenue per campaign exactly as recorded."""
    sessions = read_sessions(spark, table_dir)
    per_visitor = sessions.groupBy(F.col("trafficSource.campaign").alias("campaign"), "fullVisitorId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.coalesce(_bought(), F.lit(False)).cast("int")).alias("bought"),
        F.sum("totals.transactionRevenue").alias("rev"),
    )
    return per_visitor.groupBy("campaign").agg(
        F.sum("rows").cast("long").alias("sessions"),
        F.sum("bought").cast("long").alias("buyers"),
        micros_to_units(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"),
    )


COUNTRY_REVENUE_TOP10_SQL = """
SELECT geoNetwork.country AS country,
       CAST(coalesce(sum(totals.transactionRevenue), 0) AS DOUBLE) / 1000000 AS revenue,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT fullVisitorId) FILTER (WHERE totals.transactions > 0) AS BIGINT) AS buyers
FROM web_sessions GROUP BY 1
ORDER BY revenue DESC, sessions DESC, country ASC NULLS FIRST
LIMIT 10
"""


def country_revenue_top10(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The k countries with the most transaction revenue, with sessions and buyers."""
    sessions = read_sessions(spark, table_dir)
    per_visitor = sessions.groupBy(F.col("geoNetwork.country").alias("country"), "fullVisitorId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.coalesce(_bought(), F.lit(False)).cast("int")).alias("bought"),
        F.sum("totals.transactionRevenue").alias("rev"),
    )
    return (
        per_visitor.groupBy("country")
        .agg(
            micros_to_units(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"),
            F.sum("rows").cast("long").alias("sessions"),
            F.sum("bought").cast("long").alias("buyers"),
        )
        .orderBy(F.desc("revenue"), F.desc("sessions"), F.asc_nulls_first("country"))
        .limit(k)
    )


# --- daily views ---------------------------------------------------------------

DAILY_SESSIONS_SUMMARY_SQL = """
SELECT date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT fullVisitorId) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE totals.newVisits = 1) AS BIGINT) AS new_visits,
       CAST(count(*) FILTER (WHERE totals.bounces = 1) AS BIGINT) AS bounces,
       CAST(coalesce(sum(totals.transactions), 0) AS BIGINT) AS transactions,
       CAST(coalesce(sum(totals.transactionRevenue), 0) AS DOUBLE) / 1000000 AS revenue,
       CAST(coalesce(sum(totals.pageviews), 0) AS BIGINT) AS pageviews
FROM web_sessions GROUP BY date
"""


def daily_sessions_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-date sessions, visitors, new visits, bounces, transactions, revenue and pageviews."""
    sessions = read_sessions(spark, table_dir)
    per_visitor = sessions.groupBy("date", "fullVisitorId").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(is_first_visit()).alias("new"),
        _count_if(F.col("totals.bounces") == 1).alias("bounced"),
        F.sum("totals.transactions").alias("tx"),
        F.sum("totals.transactionRevenue").alias("rev"),
        F.sum("totals.pageviews").alias("pv"),
    )
    return per_visitor.groupBy("date").agg(
        F.sum("rows").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("visitors"),
        F.sum("new").cast("long").alias("new_visits"),
        F.sum("bounced").cast("long").alias("bounces"),
        F.coalesce(F.sum("tx"), F.lit(0)).cast("long").alias("transactions"),
        micros_to_units(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"),
        F.coalesce(F.sum("pv"), F.lit(0)).cast("long").alias("pageviews"),
    )


NEW_VS_RETURNING_DAILY_SQL = """
SELECT date,
       CAST(count(*) FILTER (WHERE totals.newVisits = 1) AS BIGINT) AS first_visit_sessions,
       CAST(count(*) FILTER (WHERE totals.newVisits IS NULL) AS BIGINT) AS return_sessions,
       CAST(count(*) FILTER (WHERE totals.newVisits = 1 AND totals.transactions > 0) AS BIGINT)
           AS first_visit_buys,
       CAST(count(*) FILTER (WHERE totals.newVisits IS NULL AND totals.transactions > 0) AS BIGINT)
           AS return_buys
FROM web_sessions GROUP BY date
"""


def new_vs_returning_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per date: sessions and purchases from first visits and from return visits."""
    sessions = read_sessions(spark, table_dir)
    first = is_first_visit()
    ret = F.col("totals.newVisits").isNull()
    return sessions.groupBy("date").agg(
        _count_if(first).alias("first_visit_sessions"),
        _count_if(ret).alias("return_sessions"),
        _count_if(first & _bought()).alias("first_visit_buys"),
        _count_if(ret & _bought()).alias("return_buys"),
    )


UTC_HOUR_TRAFFIC_SQL = """
SELECT CAST(((visitStartTime // 3600) % 24 + 24) % 24 AS BIGINT) AS hour,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE totals.bounces = 1) AS BIGINT) AS bounces,
       CAST(count(*) FILTER (WHERE totals.transactions > 0) AS BIGINT) AS buying_sessions
FROM web_sessions WHERE visitStartTime IS NOT NULL GROUP BY 1
"""


def utc_hour_traffic(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions, bounces and buying sessions by UTC hour of the visit start."""
    sessions = read_sessions(spark, table_dir).where(F.col("visitStartTime").isNotNull())
    hour = F.pmod(F.floor(F.col("visitStartTime") / 3600), F.lit(24)).cast("long")
    return sessions.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        _count_if(F.col("totals.bounces") == 1).alias("bounces"),
        _count_if(_bought()).alias("buying_sessions"),
    )


# --- visitors and cohorts --------------------------------------------------------

SESSIONS_PER_VISITOR_HISTOGRAM_SQL = """
SELECT CAST(sessions AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS visitors
FROM (SELECT fullVisitorId, count(DISTINCT visitId) AS sessions FROM web_sessions GROUP BY 1)
GROUP BY 1
"""


def _visits(sessions: DataFrame) -> DataFrame:
    """Distinct (visitor, visit) pairs with the dates they span."""
    return sessions.groupBy("fullVisitorId", "visitId").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def sessions_per_visitor_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of visitors by their count of distinct sessions."""
    per_visitor = _visits(read_sessions(spark, table_dir)).groupBy("fullVisitorId").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return per_visitor.groupBy("sessions").agg(F.count(F.lit(1)).alias("visitors"))


TOP_VISITORS_BY_SESSIONS_SQL = """
WITH per_visitor AS (
    SELECT fullVisitorId, count(DISTINCT visitId) AS sessions,
           min(date) AS first_date, max(date) AS last_date
    FROM web_sessions GROUP BY 1
),
top AS (
    SELECT * FROM per_visitor ORDER BY sessions DESC, fullVisitorId ASC LIMIT 10
),
distinct_rows AS (SELECT DISTINCT * FROM web_sessions WHERE fullVisitorId IN (SELECT fullVisitorId FROM top))
SELECT t.fullVisitorId, CAST(t.sessions AS BIGINT) AS sessions, t.first_date, t.last_date,
       CAST(coalesce((SELECT sum(d.totals.transactions) FROM distinct_rows d
                      WHERE d.fullVisitorId = t.fullVisitorId), 0) AS BIGINT) AS purchases
FROM top t
ORDER BY sessions DESC, fullVisitorId
"""


def top_visitors_by_sessions(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The k visitors with the most distinct sessions, with their date span and purchases.

    Purchases sum transactions over distinct rows. Only the k chosen visitors'
    rows are de-duplicated; the de-duplication shuffles on the whole row, so
    even a visitor with a large share of the table is spread over all tasks.
    """
    sessions = read_sessions(spark, table_dir)
    top = (
        _visits(sessions)
        .groupBy("fullVisitorId")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .orderBy(F.desc("sessions"), F.asc("fullVisitorId"))
        .limit(k)
    )
    rows = sessions.join(F.broadcast(top.select("fullVisitorId")), "fullVisitorId", "left_semi")
    purchases = rows.dropDuplicates().groupBy("fullVisitorId").agg(
        F.coalesce(F.sum("totals.transactions"), F.lit(0)).cast("long").alias("purchases")
    )
    return top.join(purchases, "fullVisitorId", "left").select(
        "fullVisitorId", "sessions", "first_date", "last_date",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
    ).orderBy(F.desc("sessions"), F.asc("fullVisitorId"))


FIRST_VISIT_PROFILE_BY_LABEL_SQL = f"""
WITH {LABELS_CTE_SQL}
SELECT l.will_buy_on_return_visit, CAST(count(*) AS BIGINT) AS first_visits,
       avg(coalesce(s.totals.timeOnSite, 0)) AS avg_time_on_site,
       avg(s.totals.pageviews) AS avg_pageviews,
       CAST(count(*) FILTER (WHERE s.totals.bounces = 1) AS DOUBLE) / count(*) AS bounce_share
FROM web_sessions s JOIN labels l USING (fullVisitorId)
WHERE s.totals.newVisits = 1
GROUP BY 1
"""


def first_visit_profile_by_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """First visits of later buyers against the rest: count, time on site, pageviews, bounces.

    One aggregation keyed by visitor carries the label and the sums over the
    visitor's first visits, so the table is read once; visitors with a NULL id
    have no label and are left out.
    """
    sessions = read_sessions(spark, table_dir)
    first = F.coalesce(is_first_visit(), F.lit(False))

    def over_first(value: F.Column) -> F.Column:
        return F.when(first, value)

    per_visitor = sessions.where(F.col("fullVisitorId").isNotNull()).groupBy("fullVisitorId").agg(
        F.max(F.when(is_return_purchase(), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(LABEL),
        F.count_if(first).alias("n"),
        F.sum(over_first(F.coalesce(F.col("totals.timeOnSite"), F.lit(0)))).alias("tos"),
        F.sum(over_first(F.col("totals.pageviews"))).alias("pv"),
        F.count(over_first(F.col("totals.pageviews"))).alias("pv_n"),
        F.count_if(first & F.coalesce(F.col("totals.bounces") == 1, F.lit(False))).alias("bounced"),
    )
    return per_visitor.where(F.col("n") > 0).groupBy(LABEL).agg(
        F.sum("n").cast("long").alias("first_visits"),
        (F.sum("tos").cast("double") / F.sum("n")).alias("avg_time_on_site"),
        F.try_divide(F.sum("pv").cast("double"), F.sum("pv_n")).alias("avg_pageviews"),
        (F.sum("bounced").cast("double") / F.sum("n")).alias("bounce_share"),
    )


COHORT_RETURN_RATES_SQL = """
WITH per_visitor AS (
    SELECT fullVisitorId,
           min(date) FILTER (WHERE totals.newVisits = 1) AS first_date,
           max(date) FILTER (WHERE totals.newVisits IS NULL) AS last_return_date,
           bool_or(totals.newVisits IS NULL AND totals.transactions > 0) AS return_buyer
    FROM web_sessions GROUP BY 1
)
SELECT substr(first_date, 1, 6) AS cohort, CAST(count(*) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE last_return_date > first_date) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE return_buyer) AS BIGINT) AS return_buyers,
       CAST(count(*) FILTER (WHERE last_return_date > first_date) AS DOUBLE) / count(*) AS return_rate,
       CAST(count(*) FILTER (WHERE return_buyer) AS DOUBLE) / count(*) AS return_buyer_rate
FROM per_visitor WHERE first_date IS NOT NULL GROUP BY 1
"""


def cohort_return_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per first-visit month: visitors, those who came back later, and those who bought on return."""
    sessions = read_sessions(spark, table_dir)
    ret = F.col("totals.newVisits").isNull()
    per_visitor = sessions.groupBy("fullVisitorId").agg(
        F.min(F.when(is_first_visit(), F.col("date"))).alias("first_date"),
        F.max(F.when(ret, F.col("date"))).alias("last_return_date"),
        F.max(F.coalesce(is_return_purchase(), F.lit(False)).cast("int")).alias("return_buyer"),
    ).where(F.col("first_date").isNotNull())
    came_back = F.coalesce(F.col("last_return_date") > F.col("first_date"), F.lit(False)).cast("int")
    return per_visitor.groupBy(F.substring("first_date", 1, 6).alias("cohort")).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum(came_back).cast("long").alias("returned"),
        F.sum("return_buyer").cast("long").alias("return_buyers"),
    ).select(
        "cohort", "visitors", "returned", "return_buyers",
        safe_ratio(F.col("returned"), F.col("visitors")).alias("return_rate"),
        safe_ratio(F.col("return_buyers"), F.col("visitors")).alias("return_buyer_rate"),
    )


RETURN_PURCHASE_DELAY_SQL = """
WITH per_visitor AS (
    SELECT fullVisitorId,
           min(date) FILTER (WHERE totals.newVisits = 1) AS first_date,
           min(date) FILTER (WHERE totals.newVisits IS NULL AND totals.transactions > 0) AS buy_date
    FROM web_sessions GROUP BY 1
),
delays AS (
    SELECT CAST(date_diff('day', strptime(first_date, '%Y%m%d'), strptime(buy_date, '%Y%m%d')) AS BIGINT)
           AS delay_days
    FROM per_visitor WHERE first_date IS NOT NULL AND buy_date IS NOT NULL
)
SELECT delay_days, CAST(count(*) AS BIGINT) AS visitors FROM delays WHERE delay_days >= 0 GROUP BY 1
"""


def return_purchase_delay(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distribution of days from a visitor's first visit to their first return purchase."""
    sessions = read_sessions(spark, table_dir)
    per_visitor = sessions.groupBy("fullVisitorId").agg(
        F.min(F.when(is_first_visit(), F.col("date"))).alias("first_date"),
        F.min(F.when(is_return_purchase(), F.col("date"))).alias("buy_date"),
    )
    delay = F.datediff(
        F.to_date("buy_date", "yyyyMMdd"), F.to_date("first_date", "yyyyMMdd")
    ).cast("long")
    return (
        per_visitor.where(F.col("first_date").isNotNull() & F.col("buy_date").isNotNull())
        .select(delay.alias("delay_days"))
        .where(F.col("delay_days") >= 0)
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


# --- landing pages and search keywords -------------------------------------------

LANDING_PAGES_TOP_SQL = """
WITH landing AS (
    SELECT list_sort(list_transform(list_zip(hits, range(1, len(hits) + 1)),
                                    lambda z: {'n': z[1].hitNumber, 'i': z[2], 'path': z[1].page.pagePath}))[1].path
               AS pagePath,
           totals.bounces AS bounces, totals.transactions AS transactions
    FROM web_sessions WHERE len(hits) > 0
)
SELECT pagePath, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE bounces = 1) AS DOUBLE) / count(*) AS bounce_rate,
       CAST(count(*) FILTER (WHERE transactions > 0) AS DOUBLE) / count(*) AS purchase_rate
FROM landing GROUP BY 1 ORDER BY sessions DESC, pagePath ASC NULLS FIRST LIMIT 20
"""


def landing_pages_top(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The k landing pages (path of the lowest-numbered hit) that start the most sessions."""
    sessions = read_sessions(spark, table_dir)
    numbers = F.col("hits.hitNumber")
    # Two leaf arrays and the hit position (ties go to the earlier hit), so the
    # scan reads hitNumber and pagePath only, not whole hits.
    position = F.sequence(F.lit(0), F.size(numbers) - 1)
    first_hit = F.array_min(F.arrays_zip(
        numbers.alias("n"), position.alias("i"), F.col("hits.page.pagePath").alias("path")
    ))
    rows = sessions.where(F.coalesce(F.size(numbers) > 0, F.lit(False))).select(
        first_hit["path"].alias("pagePath"),
        F.coalesce(F.col("totals.bounces") == 1, F.lit(False)).cast("int").alias("bounced"),
        F.coalesce(_bought(), F.lit(False)).cast("int").alias("bought"),
    )
    return (
        rows.groupBy("pagePath")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.avg("bounced").alias("bounce_rate"),
            F.avg("bought").alias("purchase_rate"),
        )
        .orderBy(F.desc("sessions"), F.asc_nulls_first("pagePath"))
        .limit(k)
    )


KEYWORD_NORMALIZED_COUNTS_SQL = """
WITH k AS (
    SELECT trafficSource.keyword AS stored,
           trim(regexp_replace(lower(nfc_normalize(trafficSource.keyword)), '\\s+', ' ', 'g')) AS keyword
    FROM web_sessions WHERE trafficSource.keyword IS NOT NULL
)
SELECT keyword, CAST(count(*) AS BIGINT) AS sessions, CAST(count(DISTINCT stored) AS BIGINT) AS variants
FROM k WHERE keyword <> '' GROUP BY 1
"""


def keyword_normalized_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Search keywords folded for case, spacing and Unicode form, with their stored spellings.

    Spellings are counted first, so the folding UDF runs once per distinct
    spelling rather than once per session.
    """
    sessions = read_sessions(spark, table_dir)
    spellings = (
        sessions.where(F.col("trafficSource.keyword").isNotNull())
        .groupBy(F.col("trafficSource.keyword").alias("stored"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    folded = spellings.withColumn("keyword", fold_text("stored")).where(F.col("keyword") != "")
    return folded.groupBy("keyword").agg(
        F.sum("rows").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("variants"),
    )

