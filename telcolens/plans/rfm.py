"""RFM: recency, frequency and monetary value per member, scored in quintiles.

Ranks are global (1..n over all members) with first-come ties broken by
member_id. They are computed with range partitioning instead of a
single-partition window, see `telcolens.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from telcolens.functions.dates import as_of_literal, whole_days_between
from telcolens.operators.ranking import global_row_numbers, quintile
from telcolens.plans.context import JobContext
from telcolens.plans.ltv import member_invoice_stats

# Weights of the combined RFM score, and its scale.
R_WEIGHT, F_WEIGHT, M_WEIGHT = 0.2, 0.4, 0.4

# Lifecycle stage thresholds, in whole days since the last bill.
CHURNED_DAYS, AT_RISK_DAYS, STAGNANT_DAYS = 90, 60, 30


def rfm_summary(ctx: JobContext) -> DataFrame:
    s = member_invoice_stats(ctx)
    return s.select(
        "member_id",
        F.col("last_billed_at").alias("recency"),
        F.col("invoice_count").cast("int").alias("frequency"),
        F.col("amount_sum").cast(DecimalType(18, 2)).alias("monetary"),
    )


def rfm_ranked(ctx: JobContext) -> tuple[DataFrame, int]:
    """Members with complete R, F and M, with r_rank, f_rank and m_rank; and their count n."""
    summary = rfm_summary(ctx).where(
        F.col("recency").isNotNull() & F.col("frequency").isNotNull() & F.col("monetary").isNotNull()
    )
    mid = F.col("member_id")
    return global_row_numbers(
        summary,
        {
            "r_rank": [F.col("recency").asc(), mid.asc()],
            "f_rank": [F.col("frequency").asc(), mid.asc()],
            "m_rank": [F.col("monetary").asc(), mid.asc()],
        },
    )


def rfm_ranks(ctx: JobContext) -> DataFrame:
    ranked, _ = rfm_ranked(ctx)
    return ranked.select("member_id", "r_rank", "f_rank", "m_rank")


def rfm_score_expr(r, f, m):
    """Integer part of (0.2 R + 0.4 F + 0.4 M) / 5 * 100 in binary floating point: (1,2,1) gives 27."""
    weighted = F.lit(R_WEIGHT) * r + F.lit(F_WEIGHT) * f + F.lit(M_WEIGHT) * m
    return (weighted / F.lit(5.0) * F.lit(100.0)).cast("int")


def rfm_scored(ctx: JobContext) -> DataFrame:
    """Scores plus the inputs the segment rules need (recency)."""
    ranked, n = rfm_ranked(ctx)
    scored = ranked.select(
        "member_id",
        "recency",
        quintile(F.col("r_rank"), n).alias("r_score"),
        quintile(F.col("f_rank"), n).alias("f_score"),
        quintile(F.col("m_rank"), n).alias("m_score"),
    )
    return scored.withColumn("rfm_score", rfm_score_expr(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_scores(ctx: JobContext) -> DataFrame:
    return rfm_scored(ctx).select("member_id", "r_score", "f_score", "m_score", "rfm_score")


def customer_type(status, r, f, m):
    """First matching rule: TERMINATED LOST, DORMANT RISK, all >= 4 VIP, all >= 3 LOYAL, R <= 2 and F >= 2 RISK, else COMMON."""
    return (
        F.when(status == "TERMINATED", "LOST")
        .when(status == "DORMANT", "RISK")
        .when((r >= 4) & (f >= 4) & (m >= 4), "VIP")
        .when((r >= 3) & (f >= 3) & (m >= 3), "LOYAL")
        .when((r <= 2) & (f >= 2), "RISK")
        .otherwise("COMMON")
    )


def lifecycle_stage(days, f):
    return (
        F.when(days >= CHURNED_DAYS, "CHURNED")
        .when(days >= AT_RISK_DAYS, "AT_RISK")
        .when(days >= STAGNANT_DAYS, "STAGNANT")
        .when(f <= 2, "NEW")
        .otherwise("GROWING")
    )


def rfm_segments(ctx: JobContext) -> DataFrame:
    scored = rfm_scored(ctx)
    status = ctx.table("members").select("member_id", "status")
    days = whole_days_between(F.col("recency"), as_of_literal(ctx.as_of))
    return scored.join(status, "member_id", "left").select(
        "member_id",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        customer_type(F.col("status"), F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("type"),
        lifecycle_stage(days, F.col("f_score")).alias("lifecycle_stage"),
    )


# -- jobs taking (spark, source_dir)

def rfm_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_summary(JobContext.open(spark, source_dir))


def rfm_ranks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_ranks(JobContext.open(spark, source_dir))


def rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_scores(JobContext.open(spark, source_dir))


def rfm_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_segments(JobContext.open(spark, source_dir))


# Reference SQL (DuckDB) for the RFM jobs, built on one another.
RFM_SUMMARY_SQL = """
WITH inv AS (
  SELECT invoice_id, arg_max_null(member_id, loaded_at) AS member_id,
         arg_max_null(billed_amount, loaded_at) AS billed_amount,
         arg_max_null(created_at, loaded_at) AS created_at
  FROM invoices GROUP BY invoice_id
)
SELECT member_id, max(created_at) AS recency, CAST(count(*) AS INTEGER) AS frequency,
       CAST(sum(billed_amount) AS DECIMAL(18,2)) AS monetary
FROM inv WHERE member_id IN (SELECT member_id FROM members)
GROUP BY member_id
"""

RFM_RANKS_SQL = f"""
SELECT member_id,
       row_number() OVER (ORDER BY recency, member_id) AS r_rank,
       row_number() OVER (ORDER BY frequency, member_id) AS f_rank,
       row_number() OVER (ORDER BY monetary, member_id) AS m_rank
FROM ({RFM_SUMMARY_SQL}) s
WHERE recency IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL
"""

RFM_SCORES_SQL = f"""
WITH r AS (SELECT *, count(*) OVER () AS n FROM ({RFM_RANKS_SQL})),
q AS (
  SELECT member_id,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, floor(((r_rank - 1) * 5 + n - 2) / (n - 1))) END AS INTEGER) AS r_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, floor(((f_rank - 1) * 5 + n - 2) / (n - 1))) END AS INTEGER) AS f_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, floor(((m_rank - 1) * 5 + n - 2) / (n - 1))) END AS INTEGER) AS m_score
  FROM r
)
SELECT member_id, r_score, f_score, m_score,
  CAST(trunc((0.2::DOUBLE * r_score + 0.4::DOUBLE * f_score + 0.4::DOUBLE * m_score) / 5.0::DOUBLE * 100.0::DOUBLE) AS INTEGER) AS rfm_score
FROM q
"""


def rfm_segments_sql(as_of: str = "2025-01-01 00:00:00") -> str:
    return f"""
SELECT q.member_id, r_score, f_score, m_score, rfm_score,
  CASE WHEN m.status = 'TERMINATED' THEN 'LOST'
       WHEN m.status = 'DORMANT' THEN 'RISK'
       WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'VIP'
       WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'LOYAL'
       WHEN r_score <= 2 AND f_score >= 2 THEN 'RISK'
       ELSE 'COMMON' END AS type,
  CASE WHEN d >= 90 THEN 'CHURNED' WHEN d >= 60 THEN 'AT_RISK' WHEN d >= 30 THEN 'STAGNANT'
       WHEN f_score <= 2 THEN 'NEW' ELSE 'GROWING' END AS lifecycle_stage
FROM ({RFM_SCORES_SQL}) q
JOIN (SELECT member_id, date_sub('day', recency, TIMESTAMP '{as_of}') AS d FROM ({RFM_SUMMARY_SQL})) s ON s.member_id = q.member_id
LEFT JOIN members m ON m.member_id = q.member_id
"""


RFM_SEGMENTS_SQL = rfm_segments_sql()

