"""Jobs that publish the labelled first-visit tables and the date split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens import SCORE_WINDOW, TRAIN_WINDOW
from visitlens.operators import features as feats
from visitlens.plans.sql_parts import LABELS_CTE_SQL, PROGRESS_SQL
from visitlens.sources.tables import read_sessions


def features_basic_sql(lo: str, hi: str) -> str:
    return f"""
WITH {LABELS_CTE_SQL}
SELECT CAST(coalesce(s.totals.bounces, 0) AS BIGINT) AS bounces,
       CAST(coalesce(s.totals.timeOnSite, 0) AS BIGINT) AS time_on_site,
       l.will_buy_on_return_visit
FROM web_sessions s JOIN labels l USING (fullVisitorId)
WHERE s.totals.newVisits = 1 AND s.date BETWEEN '{lo}' AND '{hi}'
"""


def extended_sql(lo: str, hi: str, separator: str, keep_id: bool) -> str:
    sep = f" || '{separator}'" if separator else ""
    id_col = "unique_session_id, " if keep_id else ""
    return f"""
WITH {LABELS_CTE_SQL},
rows AS (
    SELECT s.fullVisitorId{sep} || CAST(s.visitId AS VARCHAR) AS unique_session_id,
           l.will_buy_on_return_visit,
           {PROGRESS_SQL} AS progress,
           CAST(coalesce(s.totals.bounces, 0) AS BIGINT) AS bounces,
           CAST(coalesce(s.totals.timeOnSite, 0) AS BIGINT) AS time_on_site,
           s.totals.pageviews AS pageviews,
           s.trafficSource.source AS source, s.trafficSource.medium AS medium,
           s.channelGrouping, s.device.deviceCategory AS deviceCategory,
           coalesce(s.geoNetwork.country, '') AS country
    FROM web_sessions s JOIN labels l USING (fullVisitorId)
    WHERE s.totals.newVisits = 1 AND s.date BETWEEN '{lo}' AND '{hi}' AND len(s.hits) > 0
)
SELECT {id_col}will_buy_on_return_visit, max(progress) AS latest_ecommerce_progress, bounces, time_on_site,
       pageviews, source, medium, channelGrouping, deviceCategory, country
FROM rows
GROUP BY unique_session_id, will_buy_on_return_visit, bounces, time_on_site, pageviews, source, medium,
         channelGrouping, deviceCategory, country
"""


FEATURES_BASIC_SQL = features_basic_sql(*TRAIN_WINDOW)
FEATURES_EXTENDED_SQL = extended_sql(*TRAIN_WINDOW, "", keep_id=False)
FEATURES_SCORING_SQL = extended_sql(*SCORE_WINDOW, "-", keep_id=True)

LONGEST_FIRST_VISITS_SQL = f"""
WITH {LABELS_CTE_SQL}
SELECT CAST(coalesce(s.totals.bounces, 0) AS BIGINT) AS bounces,
       CAST(coalesce(s.totals.timeOnSite, 0) AS BIGINT) AS time_on_site,
       l.will_buy_on_return_visit
FROM web_sessions s JOIN labels l USING (fullVisitorId)
WHERE s.totals.newVisits = 1
ORDER BY time_on_site DESC, bounces ASC, will_buy_on_return_visit ASC
LIMIT 10
"""

TEMPORAL_SPLIT_SQL = """
SELECT fullVisitorId, visitId, date,
       CASE WHEN date BETWEEN '20160801' AND '20170430' THEN 'train'
            WHEN date BETWEEN '20170501' AND '20170630' THEN 'evaluate'
            ELSE 'score' END AS split
FROM web_sessions
WHERE totals.newVisits = 1 AND (date BETWEEN '20160801' AND '20170430'
    OR date BETWEEN '20170501' AND '20170630' OR date BETWEEN '20170701' AND '20170801')
"""


def features_basic(spark: SparkSession, table_dir: str) -> DataFrame:
    return feats.features_basic(read_sessions(spark, table_dir), TRAIN_WINDOW)


def features_extended(spark: SparkSession, table_dir: str) -> DataFrame:
    return feats.features_extended(read_sessions(spark, table_dir), TRAIN_WINDOW)


def features_scoring(spark: SparkSession, table_dir: str) -> DataFrame:
    return feats.features_scoring(read_sessions(spark, table_dir), SCORE_WINDOW)


def longest_first_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    return feats.longest_first_visits(read_sessions(spark, table_dir))


def temporal_split(spark: SparkSession, table_dir: str) -> DataFrame:
    return feats.temporal_split(read_sessions(spark, table_dir))
