"""Table readers with explicit schemas.

Reading with a fixed schema skips footer inference and lets Spark prune nested
fields: a job that needs `totals.transactions` and `hits.eCommerceAction.action_type`
reads those leaves only, and filters on `date` or `totals.*` reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT = T.StructType([
    T.StructField("productSKU", T.StringType()),
    T.StructField("v2ProductName", T.StringType()),
    T.StructField("v2ProductCategory", T.StringType()),
    T.StructField("productQuantity", T.LongType()),
    T.StructField("productPrice", T.LongType()),
    T.StructField("localProductRevenue", T.LongType()),
    T.StructField("isImpression", T.BooleanType()),
])

HIT = T.StructType([
    T.StructField("hitNumber", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("page", T.StructType([
        T.StructField("hostname", T.StringType()),
        T.StructField("pagePath", T.StringType()),
    ])),
    T.StructField("eCommerceAction", T.StructType([
        T.StructField("action_type", T.StringType()),
        T.StructField("step", T.LongType()),
    ])),
    T.StructField("product", T.ArrayType(PRODUCT)),
])

TOTALS = T.StructType([
    T.StructField(name, T.LongType())
    for name in ("visits", "hits", "pageviews", "timeOnSite", "bounces",
                 "transactions", "transactionRevenue", "newVisits")
])

SESSION_SCHEMA = T.StructType([
    T.StructField("fullVisitorId", T.StringType()),
    T.StructField("visitId", T.LongType()),
    T.StructField("visitNumber", T.LongType()),
    T.StructField("visitStartTime", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("channelGrouping", T.StringType()),
    T.StructField("totals", TOTALS),
    T.StructField("trafficSource", T.StructType([
        T.StructField(name, T.StringType()) for name in ("source", "medium", "campaign", "keyword")
    ])),
    T.StructField("device", T.StructType([
        T.StructField("deviceCategory", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("operatingSystem", T.StringType()),
        T.StructField("isMobile", T.BooleanType()),
    ])),
    T.StructField("geoNetwork", T.StructType([
        T.StructField(name, T.StringType()) for name in ("country", "city", "continent")
    ])),
    T.StructField("hits", T.ArrayType(HIT)),
])

INTRADAY_SCHEMA = T.StructType(
    SESSION_SCHEMA.fields + [T.StructField("exported_at", T.TimestampType())]
)

SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("fullVisitorId", T.StringType()),
    T.StructField("visitId", T.LongType()),
    T.StructField("session_date", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SPEC_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("label_column", T.StringType()),
    T.StructField("feature_columns", T.ArrayType(T.StringType())),
    T.StructField("options", T.StructType([
        T.StructField("l2_reg", T.DoubleType()),
        T.StructField("num_parallel_tree", T.LongType()),
        T.StructField("max_tree_depth", T.LongType()),
        T.StructField("hidden_units", T.ArrayType(T.LongType())),
        T.StructField("learn_rate", T.DoubleType()),
    ])),
    T.StructField("train_start", T.StringType()),
    T.StructField("train_end", T.StringType()),
    T.StructField("eval_start", T.StringType()),
    T.StructField("eval_end", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS = {
    "web_sessions": SESSION_SCHEMA,
    "intraday_sessions": INTRADAY_SCHEMA,
    "visitor_scores": SCORE_SCHEMA,
    "model_specs": SPEC_SCHEMA,
}


def table_path(table_dir: str, name: str) -> str:
    """Location of table `name` in a folder that holds one Parquet dataset per table."""
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily session table: one nested row per exported visit."""
    return read_table(spark, table_dir, "web_sessions")


def read_intraday(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sessions re-exported while their day is still open, with `exported_at`."""
    return read_table(spark, table_dir, "intraday_sessions")


def read_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Probabilities written by earlier scoring runs."""
    return read_table(spark, table_dir, "visitor_scores")


def read_specs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Model specifications (a small table of named training recipes)."""
    return read_table(spark, table_dir, "model_specs")
