"""Do promotions keep customers: cancellations soon after a consultation, by the offer made there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.functions.numeric import round_half_even, safe_ratio
from telcolens.operators.dedup import distinct_by_key
from telcolens.operators.intervals import any_within
from telcolens.plans.context import JobContext
from telcolens.plans.subscriptions import BASE_SUBSCRIPTIONS_SQL, CANCELED, base_subscriptions

WINDOW_DAYS = 60


def promotion_churn(ctx: JobContext, days: int = WINDOW_DAYS) -> DataFrame:
    """Contacts, members and the share of contacts followed by a cancelled main plan within `days`, per promotion.

    Contacts without an offer form the row with a null promotion, for comparison.
    """
    contacts = distinct_by_key(ctx.table("advice").select("advice_id", "member_id", "promotion_id", "created_at"), "advice_id")
    ends = base_subscriptions(ctx).where(F.col("subscription_status") == CANCELED)
    followed = any_within(contacts, ends, "member_id", "created_at", "end_at", days, "lost")
    offers = followed.groupBy("promotion_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_distinct("member_id").alias("members"), F.count_if("lost").alias("churned")
    )
    return (
        offers.join(ctx.dimension("promotions"), "promotion_id", "left")
        .select(
            "promotion_id", "promotion_name", "contacts", "members", "churned",
            round_half_even(safe_ratio(F.col("churned"), F.col("contacts")), 4).alias("churn_rate"),
        )
    )


def promotion_churn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return promotion_churn(JobContext.open(spark, source_dir))


# Reference SQL (DuckDB).
PROMOTION_CHURN_SQL = f"""
WITH contacts AS (
  SELECT DISTINCT advice_id, member_id, promotion_id, created_at FROM advice
), marked AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM ({BASE_SUBSCRIPTIONS_SQL}) s
    WHERE s.member_id = c.member_id AND s.subscription_status = 'CANCELED'
      AND s.end_at > c.created_at AND s.end_at <= c.created_at + INTERVAL 60 DAY
  ) AS lost FROM contacts c
)
SELECT m.promotion_id, p.promotion_name, count(*) AS contacts, count(DISTINCT m.member_id) AS members,
  count(*) FILTER (WHERE m.lost) AS churned, round_even(count(*) FILTER (WHERE m.lost) / count(*)::DOUBLE, 4) AS churn_rate
FROM marked m LEFT JOIN promotions p ON p.promotion_id = m.promotion_id GROUP BY 1, 2
"""
