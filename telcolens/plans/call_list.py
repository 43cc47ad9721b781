"""Whom to call before they leave: members in danger, most valuable first, with what to say to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.operators.ranking import global_row_numbers
from telcolens.plans.churn.score import PREDICTION_SNAPSHOT
from telcolens.plans.context import JobContext
from telcolens.plans.customer import ANALYSIS
from telcolens.plans.reco.rules import RECOMMEND_SNAPSHOT
from telcolens.plans.subscriptions import current_plan

CALL_LIST = "retention_call_list"


def retention_call_list(ctx: JobContext) -> DataFrame:
    """Every member graded DANGER who has a plan, by churn score times lifetime value.

    Reads the stored predictions, customer analysis and recommendations. A
    member without an analysis counts as worth nothing; without a
    recommendation there is no offer.
    """
    danger = ctx.store.read(PREDICTION_SNAPSHOT).where(F.col("risk_grade") == "DANGER").select("member_id", "churn_score")
    values = ctx.store.read(ANALYSIS).select("member_id", "ltv")
    offers = ctx.store.read(RECOMMEND_SNAPSHOT).where(F.col("rank") == 1).select("member_id", F.col("product_name").alias("offer"))
    contacts = ctx.table("advice").groupBy("member_id").agg(F.max("created_at").cast("date").alias("last_contact"))
    plans = current_plan(ctx).select("member_id", F.col("product_name").alias("current_plan"))
    ltv = F.coalesce(F.col("ltv"), F.lit(0.0))
    rows = danger.join(plans, "member_id").join(values, "member_id", "left").join(offers, "member_id", "left").join(contacts, "member_id", "left").select(
        "member_id", "churn_score", ltv.alias("ltv"), (F.col("churn_score") * ltv).alias("value_at_risk"), "current_plan", "offer", "last_contact"
    )
    ranked, _ = global_row_numbers(rows, {"priority": [F.col("value_at_risk").desc(), F.col("member_id").asc()]})
    return ranked.select("priority", *rows.columns)


def refresh_call_list(ctx: JobContext) -> DataFrame:
    """Replace the stored call list; it can be empty."""
    return ctx.refresh(CALL_LIST, retention_call_list(ctx), keep_if_empty=False)


def call_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The call list from the snapshots of the last refresh."""
    return refresh_call_list(JobContext.open(spark, source_dir))
