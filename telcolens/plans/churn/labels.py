"""Churn labels: did a main plan end within 60 days after the feature base date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.functions.numeric import safe_ratio
from telcolens.operators.intervals import any_within
from telcolens.plans.churn.features import CHURN_BASE_SQL, churn_base
from telcolens.plans.context import JobContext
from telcolens.plans.subscriptions import BASE_SUBSCRIPTIONS_SQL, base_subscriptions

CHURN_WINDOW_DAYS = 60


def churn_labels(base: DataFrame, main_plans: DataFrame, days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """y = 1 when any main-plan period ends in (base date, base date + days], else 0.

    One row per member and base date.
    """
    labelled = any_within(base.select("member_id", "feature_base_date"), main_plans, "member_id", "feature_base_date", "end_at", days)
    return labelled.select("member_id", "feature_base_date", F.col("found").cast("int").alias("y"))


def label_distribution(labels: DataFrame) -> DataFrame:
    counts = labels.groupBy("y").agg(F.count(F.lit(1)).alias("count"))
    # One row per label value: the total is a window over a handful of rows.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("y", "count", safe_ratio(F.col("count"), total).alias("fraction"))


def labelled_base(ctx: JobContext) -> DataFrame:
    return churn_labels(churn_base(ctx), base_subscriptions(ctx))


def churn_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_base(JobContext.open(spark, source_dir))


def label_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_distribution(labelled_base(JobContext.open(spark, source_dir)))


# Reference SQL (DuckDB).
CHURN_LABELS_SQL = f"""
SELECT b.member_id, b.feature_base_date,
  CASE WHEN EXISTS (
    SELECT 1 FROM ({BASE_SUBSCRIPTIONS_SQL}) s
    WHERE s.member_id = b.member_id AND s.end_at IS NOT NULL
      AND s.end_at > CAST(b.feature_base_date AS TIMESTAMP)
      AND s.end_at <= CAST(b.feature_base_date AS TIMESTAMP) + INTERVAL 60 DAY
  ) THEN 1 ELSE 0 END AS y
FROM ({CHURN_BASE_SQL}) b
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT y, count(*) AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS fraction
FROM ({CHURN_LABELS_SQL}) GROUP BY y
"""
