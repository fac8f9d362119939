"""Training, evaluation and scoring tables built from first visits.

Every table is labelled through `attach_label`, so the label covers all dates
while the window limits only the rows. Per-row work (checkout progress, NULL
fills) is done inside the row before any shuffle, so a join moves sessions and
never hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens import EVAL_WINDOW, LABEL, SCORE_WINDOW, TRAIN_WINDOW
from visitlens.functions.columns import has_hits, is_first_visit, session_id, session_progress
from visitlens.operators.labels import attach_label

BASIC_FEATURES = ["bounces", "time_on_site"]
NUMERIC_FEATURES = ["latest_ecommerce_progress", "bounces", "time_on_site", "pageviews"]
CATEGORICAL_FEATURES = ["source", "medium", "channelGrouping", "deviceCategory", "country"]
EXTENDED_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
EXTENDED_COLUMNS = [LABEL] + EXTENDED_FEATURES

SPLITS = (("train", TRAIN_WINDOW), ("evaluate", EVAL_WINDOW), ("score", SCORE_WINDOW))


def in_window(window: tuple[str, str] | None) -> Column:
    """Date window, both ends included, compared as text so the filter reaches the scan."""
    if window is None:
        return F.lit(True)
    lo, hi = window
    return F.col("date").between(F.lit(lo), F.lit(hi))


def basic_columns() -> list[Column]:
    return [
        F.coalesce(F.col("totals.bounces"), F.lit(0)).cast("long").alias("bounces"),
        F.coalesce(F.col("totals.timeOnSite"), F.lit(0)).cast("long").alias("time_on_site"),
    ]


def extended_columns() -> list[Column]:
    """The eight row-level features besides checkout progress."""
    return basic_columns() + [
        F.col("totals.pageviews").alias("pageviews"),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
        F.col("channelGrouping"),
        F.col("device.deviceCategory").alias("deviceCategory"),
        F.coalesce(F.col("geoNetwork.country"), F.lit("")).alias("country"),
    ]


def features_basic(sessions: DataFrame, window: tuple[str, str] | None = TRAIN_WINDOW) -> DataFrame:
    """One labelled row per first-visit row in the window: (bounces, time_on_site, label)."""
    rows = sessions.where(is_first_visit() & in_window(window)).select(
        "fullVisitorId", *basic_columns()
    )
    return attach_label(rows, sessions).select(*BASIC_FEATURES, LABEL)


def longest_first_visits(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The k first visits of any date with the longest time on site."""
    return features_basic(sessions, None).orderBy(
        F.desc("time_on_site"), F.asc("bounces"), F.asc(LABEL)
    ).limit(k)


def extended_rows(sessions: DataFrame, window: tuple[str, str] | None, separator: str) -> DataFrame:
    """Labelled first visits with hits, one row per distinct session and feature values."""
    rows = sessions.where(is_first_visit() & in_window(window) & has_hits()).select(
        "fullVisitorId",
        session_id(separator).alias("unique_session_id"),
        session_progress().alias("_progress"),
        *extended_columns(),
    )
    labelled = attach_label(rows, sessions)
    keys = ["unique_session_id", LABEL] + EXTENDED_FEATURES[1:]
    return labelled.groupBy(*keys).agg(F.max("_progress").alias("latest_ecommerce_progress"))


def features_extended(sessions: DataFrame, window: tuple[str, str] | None = TRAIN_WINDOW) -> DataFrame:
    """Nine-feature training rows; the separator-free session id is grouped on, then dropped."""
    return extended_rows(sessions, window, "").select(*EXTENDED_COLUMNS)


def features_scoring(sessions: DataFrame, window: tuple[str, str] | None = SCORE_WINDOW) -> DataFrame:
    """Scoring rows keyed by a readable 'visitor-visit' id, label kept for later checks."""
    return extended_rows(sessions, window, "-").select("unique_session_id", *EXTENDED_COLUMNS)


def checkout_progress(sessions: DataFrame) -> DataFrame:
    """Highest checkout step of each distinct session that has hits."""
    return (
        sessions.where(has_hits())
        .select("fullVisitorId", "visitId", session_progress().alias("_progress"))
        .groupBy("fullVisitorId", "visitId")
        .agg(F.max("_progress").alias("latest_ecommerce_progress"))
        .select(
            "fullVisitorId",
            "visitId",
            session_id("").alias("unique_session_id"),
            "latest_ecommerce_progress",
        )
    )


def temporal_split(sessions: DataFrame) -> DataFrame:
    """Tag first visits as train, evaluate or score by date; other dates are left out."""
    tag = None
    for name, window in SPLITS:
        tag = F.when(in_window(window), name) if tag is None else tag.when(in_window(window), name)
    any_window = None
    for _, window in SPLITS:
        any_window = in_window(window) if any_window is None else any_window | in_window(window)
    return sessions.where(is_first_visit() & any_window).select(
        "fullVisitorId", "visitId", "date", tag.alias("split")
    )
