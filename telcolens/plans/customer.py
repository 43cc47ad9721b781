"""The integrated customer table: LTV joined with RFM results, per run.

Each run replaces the current `analysis` snapshot and appends its rows to the
`analysis_history` table, partitioned by run time; running the same as_of
again replaces that run instead of adding it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from telcolens.functions.dates import as_of_literal
from telcolens.operators.ranking import global_row_numbers
from telcolens.plans.context import JobContext
from telcolens.plans.ltv import LTV_SNAPSHOT_SQL, ltv
from telcolens.plans.rfm import rfm_segments, rfm_segments_sql

ANALYSIS = "analysis"
ANALYSIS_HISTORY = "analysis_history"

ANALYSIS_COLUMNS = [
    "analysis_id", "member_id", "ltv", "rfm_score", "type", "lifecycle_stage",
    "created_at", "r_score", "f_score", "m_score",
]

# Earlier refresh used to build a two-run history.
PREVIOUS_AS_OF = "2024-10-01 00:00:00"


def customer_analysis(ctx: JobContext) -> DataFrame:
    """One row per LTV member with its RFM results (defaults when it has none).

    analysis_id is the 0-based position in member_id order, numbered without a
    single-partition window. Empty when either side is empty.
    """
    values = ltv(ctx).select("member_id", "ltv")
    segments = rfm_segments(ctx)
    joined = values.join(segments, "member_id", "left").select(
        "member_id",
        F.coalesce(F.col("ltv"), F.lit(0.0)).alias("ltv"),
        F.coalesce(F.col("rfm_score"), F.lit(0)).alias("rfm_score"),
        F.coalesce(F.col("type"), F.lit("COMMON")).alias("type"),
        F.coalesce(F.col("lifecycle_stage"), F.lit("ACTIVE")).alias("lifecycle_stage"),
        as_of_literal(ctx.as_of).alias("created_at"),
        F.coalesce(F.col("r_score"), F.lit(0)).alias("r_score"),
        F.coalesce(F.col("f_score"), F.lit(0)).alias("f_score"),
        F.coalesce(F.col("m_score"), F.lit(0)).alias("m_score"),
    )
    numbered, _ = global_row_numbers(joined, {"_position": [F.col("member_id").asc()]})
    result = numbered.withColumn("analysis_id", F.col("_position") - 1).select(*ANALYSIS_COLUMNS)
    # Either side empty means no analysis at all (segments were materialised by the ranking).
    if segments.isEmpty():
        return result.limit(0)
    return result


def run_id(as_of: str):
    return F.lit(as_of.replace("-", "").replace(":", "").replace(" ", "T"))


def refresh_customer_analysis(ctx: JobContext) -> DataFrame:
    """Replace the analysis snapshot, append the run to the history, return the run's rows."""
    written = ctx.store.publish(ANALYSIS, customer_analysis(ctx))
    if not written:
        return ctx.spark.createDataFrame([], ANALYSIS_SCHEMA)
    current = ctx.store.read(ANALYSIS).select(*ANALYSIS_COLUMNS)
    ctx.store.append_run(ANALYSIS_HISTORY, current, run_id(ctx.as_of))
    return current


ANALYSIS_SCHEMA = StructType([
    StructField("analysis_id", LongType()),
    StructField("member_id", LongType()),
    StructField("ltv", DoubleType()),
    StructField("rfm_score", IntegerType()),
    StructField("type", StringType()),
    StructField("lifecycle_stage", StringType()),
    StructField("created_at", TimestampNTZType()),
    StructField("r_score", IntegerType()),
    StructField("f_score", IntegerType()),
    StructField("m_score", IntegerType()),
])


def current_analysis(ctx: JobContext) -> DataFrame:
    """The analysis as of the context's reference time; a snapshot of another run is refreshed first."""
    if ctx.store.exists(ANALYSIS):
        stored = ctx.store.read(ANALYSIS).select(*ANALYSIS_COLUMNS)
        if stored.where(F.col("created_at") != as_of_literal(ctx.as_of)).isEmpty():
            return stored
    return refresh_customer_analysis(ctx)


def latest_analysis(history: DataFrame) -> DataFrame:
    """Per member, the history row with the greatest created_at, then the smaller analysis_id.

    An aggregate of a struct ordered by (created_at, -analysis_id): map-side
    combined, no sort, no window.
    """
    rest = [c for c in ANALYSIS_COLUMNS if c not in ("member_id", "created_at", "analysis_id")]
    row = F.max(
        F.struct(F.col("created_at"), (-F.col("analysis_id")).alias("neg_id"), F.col("analysis_id"), *[F.col(c) for c in rest])
    ).alias("_row")
    picked = history.groupBy("member_id").agg(row)
    return picked.select(*[
        F.col("member_id") if c == "member_id" else F.col(f"_row.{c}").alias(c) for c in ANALYSIS_COLUMNS
    ])


def build_two_run_history(ctx: JobContext, repeat_last: bool = False) -> DataFrame:
    """Run the analysis for the previous and the current as_of (optionally the current twice)."""
    refresh_customer_analysis(ctx.at(PREVIOUS_AS_OF))
    refresh_customer_analysis(ctx)
    if repeat_last:
        refresh_customer_analysis(ctx)
    return ctx.store.read_history(ANALYSIS_HISTORY).select(*ANALYSIS_COLUMNS)


def report_kpis(analysis: DataFrame, as_of: str) -> DataFrame:
    """One row: customers, VIP and RISK counts, mean LTV truncated to a whole number, run time."""
    return analysis.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("type") == "VIP").alias("vip_count"),
        F.count_if(F.col("type") == "RISK").alias("risk_count"),
        F.coalesce(F.avg("ltv").cast("bigint"), F.lit(0).cast("bigint")).alias("avg_ltv"),
    ).withColumn("generated_at", as_of_literal(as_of))


# -- jobs taking (spark, source_dir)

def customer_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_customer_analysis(JobContext.open(spark, source_dir))


def latest_analysis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_analysis(build_two_run_history(JobContext.open(spark, source_dir)))


def snapshot_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_two_run_history(JobContext.open(spark, source_dir), repeat_last=True)


def report_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext.open(spark, source_dir)
    return report_kpis(refresh_customer_analysis(ctx), ctx.as_of)


def customer_analysis_sql(as_of: str = "2025-01-01 00:00:00") -> str:
    """Reference SQL (DuckDB) for one run of the customer analysis."""
    return f"""
SELECT CAST(row_number() OVER (ORDER BY l.member_id) - 1 AS BIGINT) AS analysis_id, l.member_id,
  coalesce(l.ltv, 0.0::DOUBLE) AS ltv, coalesce(s.rfm_score, 0) AS rfm_score,
  coalesce(s.type, 'COMMON') AS type, coalesce(s.lifecycle_stage, 'ACTIVE') AS lifecycle_stage,
  TIMESTAMP '{as_of}' AS created_at,
  coalesce(s.r_score, 0) AS r_score, coalesce(s.f_score, 0) AS f_score, coalesce(s.m_score, 0) AS m_score
FROM ({LTV_SNAPSHOT_SQL}) l LEFT JOIN ({rfm_segments_sql(as_of)}) s ON s.member_id = l.member_id
"""


CUSTOMER_ANALYSIS_SQL = customer_analysis_sql()

LATEST_ANALYSIS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY created_at DESC, analysis_id) AS rn
  FROM ({customer_analysis_sql(PREVIOUS_AS_OF)} UNION ALL {customer_analysis_sql()})
) WHERE rn = 1
"""

SNAPSHOT_APPEND_SQL = f"{customer_analysis_sql(PREVIOUS_AS_OF)} UNION ALL {customer_analysis_sql()}"

REPORT_KPIS_SQL = f"""
SELECT count(*) AS total_customers, count(*) FILTER (WHERE type = 'VIP') AS vip_count,
  count(*) FILTER (WHERE type = 'RISK') AS risk_count,
  coalesce(CAST(trunc(avg(ltv)) AS BIGINT), 0) AS avg_ltv, TIMESTAMP '2025-01-01 00:00:00' AS generated_at
FROM ({customer_analysis_sql()})
"""
