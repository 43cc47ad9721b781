"""Cohort retention: distinct buying members per join month and months since joining.

All four customer segments are computed in one pass: each member carries the
list of segments it belongs to, its (member, bill month) pairs are exploded
over that list and counted once. The pairs are made distinct per member and
month before any join, so a member with a huge bill history contributes at
most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.functions.dates import month_index, year_month
from telcolens.functions.numeric import finite_or_null
from telcolens.plans.context import JobContext
from telcolens.plans.ltv import current_invoices, member_invoice_stats
from telcolens.sources.catalog import latest_per_member

COHORT_SNAPSHOT = "cohort_snapshot"

SEGMENTS = ("all", "high_consult", "vip", "big_spender")
HIGH_CONSULT_MIN_CONTACTS = 5
VIP_MIN_SPEND = 1_000_000
BIG_SPENDER_MIN_REVENUE = 1_000_000


def _check_segment(segment: str) -> None:
    if segment not in SEGMENTS:
        raise ValueError(f"unknown segment {segment!r}; expected one of {', '.join(SEGMENTS)}")


def member_segments(ctx: JobContext) -> DataFrame:
    """member_id, join month index and text, and the array of segments the member is in."""
    members = ctx.table("members").select("member_id", "created_at")
    consult = latest_per_member(ctx.table("feature_consultation").select("member_id", "feature_base_date", "total_consult_count"))
    monetary = latest_per_member(ctx.table("feature_monetary").select("member_id", "feature_base_date", "total_revenue"))
    spend = member_invoice_stats(ctx).select("member_id", "amount_sum")
    m = (
        members.join(consult.select("member_id", "total_consult_count"), "member_id", "left")
        .join(monetary.select("member_id", "total_revenue"), "member_id", "left")
        .join(spend, "member_id", "left")
    )
    segments = F.array_compact(
        F.array(
            F.lit("all"),
            F.when(F.coalesce(F.col("total_consult_count"), F.lit(0)) >= HIGH_CONSULT_MIN_CONTACTS, F.lit("high_consult")),
            F.when(F.col("amount_sum") >= VIP_MIN_SPEND, F.lit("vip")),
            F.when(F.coalesce(F.col("total_revenue"), F.lit(0)) >= BIG_SPENDER_MIN_REVENUE, F.lit("big_spender")),
        )
    )
    return m.select(
        "member_id",
        month_index(F.col("created_at")).alias("join_index"),
        year_month(F.col("created_at")).alias("join_month"),
        segments.alias("segments"),
    )


def member_bill_months(ctx: JobContext) -> DataFrame:
    """Distinct (member, bill month index) pairs of the current invoices."""
    if ctx.bills is not None:
        return ctx.bills.select("member_id", month_index(F.col("first_billed_at")).alias("bill_index"))
    inv = current_invoices(ctx).select("member_id", month_index(F.col("created_at")).alias("bill_index"))
    return inv.distinct()


def cohort_counts_all_segments(ctx: JobContext, segments: tuple[str, ...] = SEGMENTS) -> DataFrame:
    for s in segments:
        _check_segment(s)
    pairs = member_bill_months(ctx).join(member_segments(ctx), "member_id")
    exploded = pairs.select(
        F.explode(F.filter("segments", lambda s: s.isin(*segments))).alias("segment_type"),
        "join_month",
        (F.col("bill_index") - F.col("join_index")).cast("int").alias("cohort_index"),
    )
    return exploded.groupBy("segment_type", "join_month", "cohort_index").agg(F.count(F.lit(1)).alias("buyers"))


def cohort_counts(ctx: JobContext, segment: str = "all") -> DataFrame:
    return cohort_counts_all_segments(ctx, (segment,))


def with_retention(counts: DataFrame) -> DataFrame:
    """Ratio of buyers to the same join month's buyers at the segment's smallest index.

    The counts are already aggregated (months x indexes per segment), so the
    windows here run over a small table.
    """
    by_segment = Window.partitionBy("segment_type")
    by_cohort = Window.partitionBy("segment_type", "join_month")
    base_index = F.min("cohort_index").over(by_segment)
    base_buyers = F.max(F.when(F.col("cohort_index") == base_index, F.col("buyers"))).over(by_cohort)
    return counts.withColumn("retention", F.try_divide(F.col("buyers").cast("double"), base_buyers.cast("double")))


def cohort_retention(ctx: JobContext, segment: str = "all") -> DataFrame:
    return with_retention(cohort_counts(ctx, segment))


def cohort_snapshot(ctx: JobContext) -> DataFrame:
    return with_retention(cohort_counts_all_segments(ctx))


def refresh_cohort_snapshot(ctx: JobContext) -> DataFrame:
    return ctx.refresh(COHORT_SNAPSHOT, cohort_snapshot(ctx))


def cohort_lookup(ctx: JobContext, segment: str) -> DataFrame:
    """One segment's snapshot rows for display, NaN and infinities shown as null."""
    if not ctx.store.exists(COHORT_SNAPSHOT):
        refresh_cohort_snapshot(ctx)
    snap = ctx.store.read(COHORT_SNAPSHOT)
    return snap.where(F.col("segment_type") == F.lit(segment)).withColumn(
        "retention", finite_or_null(F.col("retention"))
    )


def cohort_retention_wide(retention: DataFrame) -> DataFrame:
    """One row per (segment, join month), one retention column per cohort index.

    The pivot values are the distinct indexes of the aggregated table, read
    first so the pivot does not have to discover them; columns are named
    `m<index>` with `m_<n>` for negative indexes.
    """
    indexes = sorted(r[0] for r in retention.select("cohort_index").distinct().collect())
    wide = retention.groupBy("segment_type", "join_month").pivot("cohort_index", indexes).agg(F.first("retention"))
    return wide.select(
        "segment_type",
        "join_month",
        *[F.col(f"`{i}`").alias(f"m{i}" if i >= 0 else f"m_{-i}") for i in indexes],
    )


def cohort_counts_approx(ctx: JobContext) -> DataFrame:
    """Approximate distinct buyers per (join month, cohort index), segment all.

    Theta sketches of up to 2**14 members are built map-side, so only sketches are
    shuffled. Groups with fewer members are counted exactly, larger ones within about 1%.
    """
    inv = current_invoices(ctx).select("member_id", "created_at")
    members = ctx.table("members").select("member_id", F.col("created_at").alias("joined_at"))
    return (
        inv.join(members, "member_id")
        .select(
            "member_id",
            year_month(F.col("joined_at")).alias("join_month"),
            (month_index(F.col("created_at")) - month_index(F.col("joined_at"))).cast("int").alias("cohort_index"),
        )
        .groupBy("join_month", "cohort_index")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("member_id", 14)).alias("buyers_estimate"))
    )


# -- jobs taking (spark, source_dir)

def cohort_counts_job(spark: SparkSession, source_dir: str, segment: str = "all") -> DataFrame:
    return cohort_counts(JobContext.open(spark, source_dir), segment)


def cohort_retention_job(spark: SparkSession, source_dir: str, segment: str = "all") -> DataFrame:
    return cohort_retention(JobContext.open(spark, source_dir), segment)


def cohort_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_cohort_snapshot(JobContext.open(spark, source_dir))


def cohort_lookup_job(spark: SparkSession, source_dir: str, segment: str = "high_consult") -> DataFrame:
    return cohort_lookup(JobContext.open(spark, source_dir), segment)


def cohort_retention_wide_job(spark: SparkSession, source_dir: str, segment: str = "all") -> DataFrame:
    return cohort_retention_wide(cohort_retention(JobContext.open(spark, source_dir), segment))


def cohort_counts_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_counts_approx(JobContext.open(spark, source_dir))


# Reference SQL (DuckDB).
def cohort_counts_sql(segment: str = "all") -> str:
    return f"""
WITH inv AS (
  SELECT invoice_id, arg_max_null(member_id, loaded_at) AS member_id, arg_max_null(billed_amount, loaded_at) AS billed_amount,
         arg_max_null(created_at, loaded_at) AS created_at
  FROM invoices GROUP BY invoice_id
), spend AS (SELECT member_id, sum(billed_amount) AS s FROM inv GROUP BY member_id),
fc AS (SELECT member_id, arg_max_null(total_consult_count, feature_base_date) AS c FROM feature_consultation GROUP BY member_id),
fm AS (SELECT member_id, arg_max_null(total_revenue, feature_base_date) AS r FROM feature_monetary GROUP BY member_id),
m AS (
  SELECT m.member_id, m.created_at,
    CASE '{segment}' WHEN 'all' THEN true
      WHEN 'high_consult' THEN coalesce(fc.c, 0) >= 5
      WHEN 'vip' THEN coalesce(spend.s >= 1000000, false)
      WHEN 'big_spender' THEN coalesce(fm.r, 0) >= 1000000 END AS keep
  FROM members m LEFT JOIN fc USING (member_id) LEFT JOIN fm USING (member_id) LEFT JOIN spend USING (member_id)
)
SELECT '{segment}' AS segment_type, strftime(m.created_at, '%Y-%m') AS join_month,
  CAST((year(i.created_at) * 12 + month(i.created_at)) - (year(m.created_at) * 12 + month(m.created_at)) AS INTEGER) AS cohort_index,
  count(DISTINCT i.member_id) AS buyers
FROM inv i JOIN m ON m.member_id = i.member_id WHERE m.keep
GROUP BY ALL
"""


def cohort_retention_sql(segment: str = "all") -> str:
    return f"""
WITH c AS ({cohort_counts_sql(segment)}), b AS (SELECT min(cohort_index) AS b FROM c)
SELECT c.*, c.buyers::DOUBLE / (SELECT c2.buyers FROM c c2, b WHERE c2.join_month = c.join_month AND c2.cohort_index = b.b) AS retention
FROM c
"""


COHORT_COUNTS_SQL = cohort_counts_sql("all")
COHORT_RETENTION_SQL = cohort_retention_sql("all")
COHORT_SNAPSHOT_SQL = " UNION ALL ".join(f"({cohort_retention_sql(s)})" for s in SEGMENTS)
COHORT_LOOKUP_SQL = cohort_retention_sql("high_consult")
