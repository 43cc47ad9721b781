"""Revenue per plan, churn after promotions and moves between segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telcolens.plans import ltv, migration, promotions, revenue, rfm
from telcolens.plans.context import JobContext
from tests.sql_compare import assert_same, run_sql


def test_revenue_per_plan(spark, sf001):
    result = revenue.plan_arpu_job(spark, sf001).cache()
    assert_same(result, sf001, revenue.PLAN_ARPU_SQL, key=["month", "product_id"])
    whole = run_sql(sf001, f"SELECT sum(total_revenue) AS s FROM ({ltv.LTV_SNAPSHOT_SQL})")["s"][0]
    assert float(result.agg(F.sum("revenue")).first()[0]) == float(whole)


def test_churn_after_promotions(spark, sf001):
    assert_same(promotions.promotion_churn_job(spark, sf001), sf001, promotions.PROMOTION_CHURN_SQL, key=["promotion_id"])


def test_moves_between_segments(spark, sf001):
    runs = migration.QUARTERLY_RUNS[-2:]
    moves = migration.segment_migration(JobContext.open(spark, sf001), runs).toPandas()
    assert set(moves["as_of"]) == {dt.datetime(2025, 1, 1)}
    for column, as_of in zip(("from_type", "to_type"), runs):
        ctx = JobContext.open(spark, sf001, as_of)
        ctx.sources = migration.SourcesKnownAt(ctx.sources, as_of)
        expected = {r["type"]: r["count"] for r in rfm.rfm_segments(ctx).groupBy("type").count().collect()}
        assert moves.dropna(subset=[column]).groupby(column)["members"].sum().to_dict() == expected


def test_moves_of_members_missing_in_one_run(spark):
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1)
    history = spark.createDataFrame(
        [(first, 1, "VIP"), (second, 1, "LOYAL"), (first, 2, "LOST"), (second, 3, "COMMON")],
        "as_of timestamp_ntz, member_id long, type string",
    )
    moves = migration.migrations(history, migration.QUARTERLY_RUNS[:2]).collect()
    assert {tuple(r) for r in moves} == {(second, "VIP", "LOYAL", 1), (second, "LOST", None, 1), (second, None, "COMMON", 1)}
