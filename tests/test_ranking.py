"""Ranges of sorted rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitlens.operators import ranking


def test_ranges_with_few_rows_are_joined_in_order(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rows = spark.range(5000).select(F.pmod(F.col("id") * 7919, F.lit(5000)).alias("v"))
        ranges = ranking._sorted_ranges(rows, [F.col("v").asc()], None)
        assert ranges.rdd.getNumPartitions() < 40
        assert [r["v"] for r in ranges.collect()] == list(range(5000))
        asked = ranking._sorted_ranges(rows, [F.col("v").asc()], 5)
        assert asked.rdd.getNumPartitions() == 5
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
