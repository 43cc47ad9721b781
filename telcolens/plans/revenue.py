"""Revenue per main plan and month: which plan earns how much from how many payers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.operators.intervals import latest_covering
from telcolens.plans.context import JobContext
from telcolens.plans.ltv import current_invoices
from telcolens.plans.subscriptions import BASE_SUBSCRIPTIONS_SQL, base_subscriptions


def plan_arpu(ctx: JobContext) -> DataFrame:
    """Payers, revenue and average revenue per payer by bill month and main plan.

    A bill belongs to the plan in force when it was made: of several, the one
    started last. Bills of members without a plan form a row with a null plan.
    """
    bills = current_invoices(ctx).where(F.col("billed_amount").isNotNull()).select("invoice_id", "member_id", "created_at", "billed_amount")
    placed = latest_covering(
        bills, base_subscriptions(ctx), "member_id", "created_at", "started_at", "end_at", "subscription_id", ["product_id"], "plan"
    )
    month = F.date_format("created_at", "yyyyMM").alias("month")
    per_member = placed.groupBy("member_id", month, F.col("plan.product_id").alias("product_id")).agg(
        F.sum("billed_amount").alias("billed")
    )
    totals = (
        per_member.join(ctx.table("members").select("member_id"), "member_id", "left_semi")
        .groupBy("month", "product_id")
        .agg(F.count(F.lit(1)).alias("payers"), F.sum("billed").cast("decimal(28,2)").alias("revenue"))
    )
    names = ctx.dimension("products").select("product_id", "product_name")
    return totals.join(names, "product_id", "left").select(
        "month", "product_id", "product_name", "payers", "revenue",
        (F.col("revenue").cast("double") / F.col("payers")).alias("arpu"),
    )


def plan_arpu_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan_arpu(JobContext.open(spark, source_dir))


# Reference SQL (DuckDB).
PLAN_ARPU_SQL = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS version FROM invoices
), placed AS (
  SELECT i.invoice_id, i.member_id, i.created_at, i.billed_amount, s.product_id, s.product_name,
    row_number() OVER (PARTITION BY i.invoice_id ORDER BY s.started_at DESC, s.subscription_id DESC) AS choice
  FROM latest i LEFT JOIN ({BASE_SUBSCRIPTIONS_SQL}) s
    ON s.member_id = i.member_id AND s.started_at <= i.created_at AND (s.end_at IS NULL OR s.end_at > i.created_at)
  WHERE i.version = 1 AND i.billed_amount IS NOT NULL AND i.member_id IN (SELECT member_id FROM members)
)
SELECT strftime(created_at, '%Y%m') AS month, product_id, product_name, count(DISTINCT member_id) AS payers,
  sum(billed_amount) AS revenue, sum(billed_amount)::DOUBLE / count(DISTINCT member_id) AS arpu
FROM placed WHERE choice = 1 GROUP BY 1, 2, 3
"""
