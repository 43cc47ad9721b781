"""Requests for one member give the rows of the job over all members."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from telcolens.plans import advice
from telcolens.plans.context import JobContext
from telcolens.plans.ltv import CORPORATE_MEMBER_ID
from telcolens.plans.reco import similar


def test_timeline_of_one_member(spark, sf001):
    ctx = JobContext.open(spark, sf001)
    everyone = advice.advice_timeline(ctx)
    busiest = everyone.groupBy("member_id").count().orderBy(F.desc("count"), "member_id").first()["member_id"]
    own = advice.member_timeline(ctx, busiest)
    expected = everyone.where(F.col("member_id") == busiest).orderBy("seq").select(own.columns).collect()
    assert expected and own.collect() == expected
    assert advice.member_timeline(ctx, -CORPORATE_MEMBER_ID).isEmpty()


def test_recommendations_for_one_member(spark, sf001):
    ctx = JobContext.open(spark, sf001)
    everyone = similar.similar_member_recommendations(ctx)
    member = everyone.agg(F.min("member_id")).first()[0]
    own = similar.similar_member_recommendations(ctx, member)
    expected = everyone.where(F.col("member_id") == member).select(own.columns).orderBy("rank").collect()
    assert expected and own.orderBy("rank").collect() == expected
    assert similar.similar_member_recommendations(ctx, -1).isEmpty()


def test_pool_statistics(spark, sf001):
    ctx = JobContext.open(spark, sf001)
    stats = similar.region_pool_stats(ctx).toPandas()
    rows = similar.candidates(ctx).toPandas()
    assert np.isclose(stats["candidate_share"].sum(), 1)
    assert stats["candidates"].sum() == len(rows)
    for s in stats.itertuples():
        own = rows[rows["region"] == s.region][similar.SIMILARITY_FEATURES].astype("float64")
        assert s.candidates == len(own) and s.pool_size == min(len(own), similar.POOL_SIZE)
        assert np.allclose(s.means, own.mean()) and np.allclose(s.stds, own.std(ddof=0).replace(0, 1))
