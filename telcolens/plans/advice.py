"""Consultation timeline: every contact with its category and promotion names, newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.operators.dedup import distinct_by_key
from telcolens.operators.ranking import row_number_within
from telcolens.plans.context import JobContext
from telcolens.plans.ltv import CORPORATE_MEMBER_ID


def named_contacts(ctx: JobContext, advice: DataFrame) -> DataFrame:
    """Each contact once, with its category and promotion names."""
    categories = ctx.dimension("consult_categories").select("category_id", F.col("category_name").alias("category"))
    return (
        distinct_by_key(advice, "advice_id")
        .join(categories, "category_id", "left")
        .join(ctx.dimension("promotions"), "promotion_id", "left")
    )


def advice_timeline(ctx: JobContext) -> DataFrame:
    """One row per distinct contact; seq numbers each member's contacts newest first.

    Category and promotion names come from broadcast dimensions; the per-member
    numbering is skew-safe (a member with a huge contact history is split over
    several tasks, see `row_number_within`).
    """
    named = named_contacts(ctx, ctx.table("advice"))
    # Only (member, time, id) are sorted and checkpointed; the long notes join back on advice_id.
    numbered = row_number_within(
        named, "member_id", [F.col("created_at").desc(), F.col("advice_id").desc()], "seq",
        row_id="advice_id", order_columns=["created_at"],
    )
    return numbered.select(
        F.col("advice_id").alias("id"),
        "member_id",
        F.date_format("created_at", "yyyy-MM-dd").alias("date"),
        "category",
        "direction",
        F.col("advice_content").alias("content"),
        "promotion_name",
        "satisfaction_score",
        F.col("seq").cast("int").alias("seq"),
    )


def member_timeline(ctx: JobContext, member_id: int) -> DataFrame:
    """One member's timeline, newest first; only that member's contacts are read from the files."""
    own = ctx.table("advice").where(F.col("member_id") == F.lit(member_id).cast("bigint"))
    newest_first = [F.col("created_at").desc(), F.col("advice_id").desc()]
    return named_contacts(ctx, own).orderBy(*newest_first).select(
        F.col("advice_id").alias("id"),
        F.date_format("created_at", "yyyy-MM-dd").alias("date"),
        "category",
        "direction",
        F.col("advice_content").alias("content"),
        "promotion_name",
        "satisfaction_score",
    )


def advice_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return advice_timeline(JobContext.open(spark, source_dir))


def member_timeline_job(spark: SparkSession, source_dir: str, member_id: int = CORPORATE_MEMBER_ID) -> DataFrame:
    return member_timeline(JobContext.open(spark, source_dir), member_id)


# Reference SQL (DuckDB).
ADVICE_TIMELINE_SQL = """
SELECT a.advice_id AS id, a.member_id, strftime(a.created_at, '%Y-%m-%d') AS date, c.category_name AS category,
  a.direction, a.advice_content AS content, p.promotion_name, a.satisfaction_score,
  CAST(row_number() OVER (PARTITION BY a.member_id ORDER BY a.created_at DESC, a.advice_id DESC) AS INTEGER) AS seq
FROM (SELECT DISTINCT * FROM advice) a
LEFT JOIN consult_categories c ON c.category_id = a.category_id
LEFT JOIN promotions p ON p.promotion_id = a.promotion_id
"""
