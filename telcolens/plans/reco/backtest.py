"""Would the recommendations have been right: plans recommended at a past date against plans taken soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.functions.dates import as_of_literal
from telcolens.plans.context import JobContext
from telcolens.plans.reco.similar import neighbour_votes, similar_members, similar_reco_top3
from telcolens.plans.subscriptions import base_subscriptions

BACKTEST = "recommendation_backtest"
CUTOFF = "2024-10-01 00:00:00"
DAYS = 90
OFFERED = 3


def plans_at(ctx: JobContext, moment: str) -> DataFrame:
    """Each member's main plan at a moment: of several in force, the one started last."""
    at = as_of_literal(moment)
    held = base_subscriptions(ctx).where((F.col("started_at") <= at) & (F.col("end_at").isNull() | (F.col("end_at") > at)))
    return held.groupBy("member_id").agg(F.max(F.struct("started_at", "subscription_id", "product_id")).alias("plan")).select(
        "member_id", F.col("plan.product_id").alias("product_id")
    )


def judged_members(ctx: JobContext, neighbours: DataFrame, cutoff: str = CUTOFF, days: int = DAYS) -> DataFrame:
    """member_id, taken, and what each method offered, for members who took another plan and had a recommendation."""
    plans = plans_at(ctx, cutoff)
    own = plans.select("member_id", F.col("product_id").alias("own"))
    start = as_of_literal(cutoff)
    soon = (F.col("started_at") > start) & (F.col("started_at") <= start + F.make_dt_interval(F.lit(days)))
    taken = (
        base_subscriptions(ctx).where(soon).join(own, "member_id", "left").where(~F.col("product_id").eqNullSafe(F.col("own")))
        .groupBy("member_id", "own").agg(F.collect_set("product_id").alias("taken"))
    )
    offered = similar_reco_top3(ctx, neighbour_votes(ctx, neighbours, plans)).groupBy("member_id").agg(
        F.collect_list("product_id").alias("similar_members")
    )
    # One more than is offered, as a member's own plan may be among them.
    most = Window.orderBy(F.desc("count"), "product_id")
    ranked = plans.groupBy("product_id").count().withColumn("place", F.row_number().over(most)).where(F.col("place") <= OFFERED + 1)
    popular = F.lit([r["product_id"] for r in ranked.orderBy("place").collect()]).cast("array<bigint>")
    others = F.slice(F.filter(popular, lambda p: ~p.eqNullSafe(F.col("own"))), 1, OFFERED)
    return taken.join(offered, "member_id").select("member_id", "taken", "similar_members", others.alias("most_popular"))


def recommendation_backtest(ctx: JobContext) -> DataFrame:
    """Members judged, hits and hit rate of similar-member recommendations and of the most popular plans.

    The judged members with their offered and taken plans are stored as well.
    """
    judged = ctx.refresh(BACKTEST, judged_members(ctx, similar_members(ctx)), keep_if_empty=False, key="member_id")
    methods = F.array(*[
        F.struct(F.lit(m).alias("method"), F.arrays_overlap("taken", m).alias("hit")) for m in ("similar_members", "most_popular")
    ])
    hits = judged.select(F.explode(methods).alias("m")).groupBy("m.method").agg(F.count(F.lit(1)).alias("members"), F.count_if("m.hit").alias("hits"))
    both = ctx.spark.createDataFrame([("similar_members",), ("most_popular",)], "method string")
    return both.join(hits, "method", "left").fillna(0, ["members", "hits"]).withColumn("hit_rate", F.try_divide("hits", "members"))


def recommendation_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommendation_backtest(JobContext.open(spark, source_dir))
