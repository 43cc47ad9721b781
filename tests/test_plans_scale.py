"""Physical-plan checks: member-grain jobs never funnel rows into one task or pair all rows."""

from __future__ import annotations

import pytest

from telcolens.plans import  ltv
from telcolens.plans.churn import features
from telcolens.plans.context import JobContext
from telcolens.plans.reco import similar


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_pool_limits_per_task(spark, sf001):
    ctx = JobContext.open(spark, sf001)
    assert "WindowGroupLimit" in plan_text(similar.region_pool(similar.candidates(ctx)))


def test_latest_rows_filter_reaches_scan(spark, sf001):
    from telcolens.plans.region import latest_feature_rows

    text = plan_text(latest_feature_rows(JobContext.open(spark, sf001)))
    assert "PushedFilters: [IsNotNull(feature_base_date), EqualTo(feature_base_date" in text
