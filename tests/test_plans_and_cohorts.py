"""Subscription, cohort and consultation jobs against reference SQL."""

from __future__ import annotations

import pytest

from telcolens.plans import advice, cohort, subscriptions
from telcolens.plans.context import JobContext
from tests.sql_compare import assert_same, run_sql


def test_plan_timeline(spark, sf001):
    assert_same(subscriptions.plan_timeline_job(spark, sf001), sf001, subscriptions.PLAN_TIMELINE_SQL, key=["subscription_id"])


def test_plan_snapshots(spark, sf001):
    assert_same(subscriptions.plan_conversions_job(spark, sf001), sf001, subscriptions.PLAN_CONVERSIONS_SQL)
    churn = subscriptions.plan_churn_job(spark, sf001)
    assert_same(churn, sf001, subscriptions.PLAN_CHURN_SQL, key=["product_name"])
    names = [r.product_name for r in churn.collect()]
    expected = list(run_sql(sf001, subscriptions.PLAN_CHURN_SQL)["product_name"])
    assert names == expected
    assert_same(subscriptions.churn_reasons_job(spark, sf001), sf001, subscriptions.CHURN_REASONS_SQL)


def test_base_and_current_plan(spark, sf001):
    assert_same(subscriptions.base_subscriptions_job(spark, sf001), sf001, subscriptions.BASE_SUBSCRIPTIONS_SQL, key=["subscription_id"])
    assert_same(subscriptions.current_plan_job(spark, sf001), sf001, subscriptions.CURRENT_PLAN_SQL, key=["member_id"])


@pytest.mark.parametrize("segment", cohort.SEGMENTS)
def test_cohort_segments(spark, sf001, segment):
    assert_same(cohort.cohort_retention_job(spark, sf001, segment), sf001, cohort.cohort_retention_sql(segment))


def test_cohort_snapshot_and_lookup(spark, sf001):
    assert_same(cohort.cohort_snapshot_job(spark, sf001), sf001, cohort.COHORT_SNAPSHOT_SQL)
    assert_same(cohort.cohort_lookup_job(spark, sf001), sf001, cohort.COHORT_LOOKUP_SQL)
    assert cohort.cohort_lookup_job(spark, sf001, "nope").count() == 0


def test_unknown_segment_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        cohort.cohort_counts(JobContext.open(spark, sf001), "gold")


def test_cohort_counts_approx_within_bounds(spark, sf001):
    approx = {(r.join_month, r.cohort_index): r.buyers_estimate for r in cohort.cohort_counts_approx_job(spark, sf001).collect()}
    exact = run_sql(sf001, cohort.COHORT_COUNTS_SQL)
    assert len(approx) == len(exact)
    for row in exact.itertuples():
        est = approx[(row.join_month, row.cohort_index)]
        if row.buyers < 100:
            assert est == row.buyers
        else:
            assert abs(est - row.buyers) <= 0.05 * row.buyers


def test_cohort_wide(spark, sf001):
    wide = cohort.cohort_retention_wide_job(spark, sf001)
    assert "m0" in wide.columns
    assert wide.count() == run_sql(sf001, f"SELECT count(DISTINCT join_month) FROM ({cohort.COHORT_COUNTS_SQL})").iloc[0, 0]


def test_advice_timeline(spark, sf001):
    assert_same(advice.advice_timeline_job(spark, sf001), sf001, advice.ADVICE_TIMELINE_SQL, key=["id"])
