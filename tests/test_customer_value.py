"""LTV, RFM and the customer analysis against reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from telcolens.plans import customer, ltv, rfm
from telcolens.plans.context import JobContext
from tests.sql_compare import assert_same


def test_ltv_snapshot_matches_sql(spark, sf001):
    assert_same(ltv.ltv_snapshot_job(spark, sf001), sf001, ltv.LTV_SNAPSHOT_SQL, key=["member_id"])


def test_ltv_lookup(spark, sf001):
    df = ltv.ltv_lookup_job(spark, sf001)
    assert_same(df, sf001, ltv.LTV_LOOKUP_SQL)
    assert df.count() == 1
    assert ltv.ltv_lookup_job(spark, sf001, member_id=-5).count() == 0


def test_rfm_matches_sql(spark, sf001):
    assert_same(rfm.rfm_summary_job(spark, sf001), sf001, rfm.RFM_SUMMARY_SQL, key=["member_id"])
    assert_same(rfm.rfm_ranks_job(spark, sf001), sf001, rfm.RFM_RANKS_SQL, key=["member_id"])
    assert_same(rfm.rfm_scores_job(spark, sf001), sf001, rfm.RFM_SCORES_SQL, key=["member_id"])
    assert_same(rfm.rfm_segments_job(spark, sf001), sf001, rfm.RFM_SEGMENTS_SQL, key=["member_id"])


def test_customer_analysis_and_history(spark, sf001):
    assert_same(customer.customer_analysis_job(spark, sf001), sf001, customer.CUSTOMER_ANALYSIS_SQL, key=["member_id"])
    assert_same(customer.latest_analysis_job(spark, sf001), sf001, customer.LATEST_ANALYSIS_SQL, key=["member_id"])
    assert_same(
        customer.snapshot_append_job(spark, sf001), sf001, customer.SNAPSHOT_APPEND_SQL, key=["member_id", "created_at"]
    )
    assert_same(customer.report_kpis_job(spark, sf001), sf001, customer.REPORT_KPIS_SQL)


def test_rfm_score_truncates_in_floating_point(spark):
    df = spark.createDataFrame([(1, 2, 1)], "r int, f int, m int")
    assert df.select(rfm.rfm_score_expr(F.col("r"), F.col("f"), F.col("m"))).first()[0] == 27
