"""Jobs over tables that gain or replace rows, and rules that guard stored models. All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from visitlens.functions.columns import micros_to_cents_rounded
from visitlens.operators import models
from visitlens.operators.unnest import unnest_hits
from visitlens.plans import refresh
from visitlens.sources.model_store import namespace
from visitlens.sources.tables import read_intraday, read_sessions
from visitlens.streaming.jobs import stream_table


def test_refresh_equals_a_full_run_as_days_arrive(spark, sf_dir, tmp_path):
    daily, intraday = read_sessions(spark, sf_dir), read_intraday(spark, sf_dir)
    buyer = intraday.where("totals.transactions > 0 and totals.newVisits is null").select(
        "fullVisitorId", "visitId", "date").orderBy("fullVisitorId", "visitId").first()
    assert buyer is not None
    same = (F.col("fullVisitorId") == buyer[0]) & (F.col("visitId") == buyer[1]) & (F.col("date") == buyer[2])
    # The visitor is known only by this one session, which the daily table later has without its purchase.
    others = F.col("fullVisitorId") != buyer[0]
    first, exports = daily.where(others & (F.col("date") < "20170601")), intraday.where(others | same)
    corrected = exports.where(same).drop("exported_at").limit(1).withColumn(
        "totals", F.col("totals").withField("transactions", F.lit(None).cast("long")))
    exports.write.parquet(f"{tmp_path}/intraday_sessions.parquet")
    labels = []
    for rows in (first, daily.where(others & (F.col("date") >= "20170601")), corrected, corrected.limit(0)):
        rows.write.mode("append").parquet(f"{tmp_path}/web_sessions.parquet")
        found = {r[0]: r[1] for r in refresh.incremental_label_refresh(spark, str(tmp_path)).collect()}
        con = duck_views_of_folder(tmp_path)
        assert found == dict(con.execute(refresh.INCREMENTAL_LABEL_REFRESH_SQL).fetchall())
        labels.append(found[buyer[0]])
    assert labels == [1, 1, 0, 0]


def duck_views_of_folder(folder):
    import duckdb

    con = duckdb.connect()
    for name in ("web_sessions", "intraday_sessions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return con


def test_partly_separated_classes_have_no_maximum(spark):
    # Nobody who bounced ever bought.
    rows = spark.createDataFrame(
        [(int(i % 2), 0 if i % 2 else 10 * (i % 17), int(i % 2 == 0 and i % 3 == 0)) for i in range(600)],
        "bounces long, time_on_site long, will_buy_on_return_visit long")
    with pytest.raises(models.ModelError):
        models.create_model(rows, "logistic_reg", ["bounces", "time_on_site"])


def test_cents_of_very_large_sums(spark):
    rows = spark.createDataFrame([(9007199254744999,), (-5000,), (4999,), (None,)], "total long")
    found = [r[0] for r in rows.select(micros_to_cents_rounded(F.col("total"))).collect()]
    assert found == [9007199254.74, -0.01, 0.0, None]


def test_hits_without_products_count_zero(spark, sf_dir):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert unnest_hits(read_sessions(spark, sf_dir)).agg(F.min("product_count")).first()[0] == 0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_stream_reads_its_table_only(spark, sf_dir, tmp_path):
    rows = read_sessions(spark, sf_dir).limit(5)
    rows.write.parquet(f"{tmp_path}/web_sessions.parquet")
    rows.write.parquet(f"{tmp_path}/web_sessions.parquet_old")
    query = (stream_table(spark, str(tmp_path), "web_sessions").writeStream.format("memory").queryName("only_table")
             .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("only_table").count() == 5


def test_model_names_do_not_depend_on_the_working_directory(monkeypatch, tmp_path):
    before = namespace("s3a://bucket/shop")
    monkeypatch.chdir(tmp_path)
    assert namespace("s3a://bucket/shop/") == before
