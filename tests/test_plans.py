"""Physical plans: filters reach the scan, nested reads are pruned, no window runs in one task."""

from __future__ import annotations

import pytest

from tests.test_reports import CASES as REPORTS
from tests.test_score_reports import CASES as SCORE_REPORTS
from visitlens.plans import feature_tables, traffic


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def scans(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line]


def test_feature_filters_reach_the_scan(spark, sf_dir):
    text = plan_text(feature_tables.features_extended(spark, sf_dir))
    first_visit_scan = [s for s in scans(text) if "EqualTo(totals.newVisits,1)" in s]
    assert first_visit_scan, text
    assert "GreaterThanOrEqual(date,20160801)" in first_visit_scan[0]
    assert "LessThanOrEqual(date,20170430)" in first_visit_scan[0]
    buyer_scan = [s for s in scans(text) if "GreaterThan(totals.transactions,0)" in s]
    assert buyer_scan and "IsNull(totals.newVisits)" in buyer_scan[0]


def test_conversion_reads_two_leaves(spark, sf_dir):
    (scan,) = scans(plan_text(traffic.conversion_rate(spark, sf_dir)))
    assert "ReadSchema: struct<fullVisitorId:string,totals:struct<transactions:bigint>>" in scan


def test_progress_reads_one_hit_leaf(spark, sf_dir):
    from visitlens.plans.products import checkout_progress_job

    (scan,) = scans(plan_text(checkout_progress_job(spark, sf_dir)))
    assert "hits:array<struct<eCommerceAction:struct<action_type:string>>>" in scan


def _unpartitioned_windows(text: str) -> list[str]:
    lines = text.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" in line and any("Exchange SinglePartition" in nxt for nxt in lines[i + 1:i + 4]):
            found.append(line.strip())
    return found


@pytest.mark.parametrize("name", sorted(set(REPORTS) | set(SCORE_REPORTS)))
def test_no_window_over_one_partition(spark, sf_dir, name):
    job = {**REPORTS, **SCORE_REPORTS}[name][0]
    assert _unpartitioned_windows(plan_text(job(spark, sf_dir))) == []


def test_landing_pages_read_two_hit_leaves(spark, sf_dir):
    (scan,) = scans(plan_text(traffic.landing_pages_top(spark, sf_dir)))
    assert "hits:array<struct<hitNumber:bigint,page:struct<pagePath:string>>>" in scan
