"""Lifetime value per member from the billing feed.

The billing feed delivers an invoice more than once (exact repeats and
corrections with a later `loaded_at`); every invoice counts once, as its
latest delivery. Per member: mean and sum of the non-null amounts, how many
there are, the whole days between the first and last bill, and
LTV = mean * count * 1.2.

Scale: the feed is deduplicated with a map-side-combined aggregate on
invoice_id, then aggregated per member (again combined map-side, so the bulk
corporate account, a tenth of all bills, reaches one reducer as one partial
row per map task). Members only filter the per-member result, so the join
sees one row per member instead of one per invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from telcolens.functions.dates import whole_days_between
from telcolens.functions.numeric import safe_ratio
from telcolens.operators.dedup import latest_version
from telcolens.plans.context import JobContext

LTV_MULTIPLIER = 1.2
LTV_SNAPSHOT = "ltv_snapshot"
CORPORATE_MEMBER_ID = 10000000000

MONTHLY_BILLS = StructType([
    StructField("member_id", LongType()), StructField("bill_month", StringType()), StructField("amount_sum", DecimalType(28, 2)),
    StructField("amount_count", LongType()), StructField("invoice_count", LongType()),
    StructField("first_billed_at", TimestampNTZType()), StructField("last_billed_at", TimestampNTZType()),
])

LTV_COLUMNS = ["member_id", "avg_value", "total_revenue", "frequency", "lifespan_days", "ltv"]


def current_invoices(ctx: JobContext) -> DataFrame:
    """One row per invoice_id: its latest delivery by loaded_at."""
    return latest_version(ctx.table("invoices"), "invoice_id", "loaded_at")


def monthly_bills(invoices: DataFrame) -> DataFrame:
    """Per member and bill month (yyyyMM): amount sum and count, invoice count, first and last bill."""
    return invoices.groupBy("member_id", F.date_format("created_at", "yyyyMM").alias("bill_month")).agg(
        F.sum("billed_amount").alias("amount_sum"),
        F.count("billed_amount").alias("amount_count"),
        F.count(F.lit(1)).alias("invoice_count"),
        F.min("created_at").alias("first_billed_at"),
        F.max("created_at").alias("last_billed_at"),
    )


def member_invoice_stats(ctx: JobContext) -> DataFrame:
    """Per member present in members: amount sum and count, invoice count, first and last bill.

    Shared by LTV, RFM and the cohort segments, so one plan computes it once.
    """
    if ctx.bills is not None:
        stats = ctx.bills.groupBy("member_id").agg(
            *[F.sum(c).alias(c) for c in ("amount_sum", "amount_count", "invoice_count")],
            F.min("first_billed_at").alias("first_billed_at"),
            F.max("last_billed_at").alias("last_billed_at"),
        )
    else:
        stats = current_invoices(ctx).groupBy("member_id").agg(
            F.sum("billed_amount").alias("amount_sum"),
            F.count("billed_amount").alias("amount_count"),
            F.count(F.lit(1)).alias("invoice_count"),
            F.min("created_at").alias("first_billed_at"),
            F.max("created_at").alias("last_billed_at"),
        )
    members = ctx.table("members").select("member_id")
    return stats.join(members, "member_id", "left_semi")


def ltv(ctx: JobContext) -> DataFrame:
    s = member_invoice_stats(ctx)
    avg_value = safe_ratio(F.col("amount_sum"), F.col("amount_count"))
    return s.select(
        "member_id",
        avg_value.alias("avg_value"),
        F.coalesce(F.col("amount_sum"), F.lit(0)).cast(DecimalType(18, 2)).alias("total_revenue"),
        F.col("amount_count").alias("frequency"),
        whole_days_between(F.col("first_billed_at"), F.col("last_billed_at")).alias("lifespan_days"),
        (avg_value * F.col("amount_count") * F.lit(LTV_MULTIPLIER)).alias("ltv"),
    )


def refresh_ltv(ctx: JobContext) -> DataFrame:
    """Replace the LTV snapshot (kept as is when the result is empty) and return it."""
    return ctx.refresh(LTV_SNAPSHOT, ltv(ctx), key="member_id").select(*LTV_COLUMNS)


def read_ltv_snapshot(ctx: JobContext) -> DataFrame:
    if not ctx.store.exists(LTV_SNAPSHOT):
        return ctx.spark.createDataFrame([], ltv(ctx).schema)
    return ctx.store.read(LTV_SNAPSHOT).select(*LTV_COLUMNS)


def lookup_ltv(ctx: JobContext, member_id: int) -> DataFrame:
    """The snapshot row of one member; zero rows when it has none.

    The filter reaches the Parquet scan as a pushed predicate.
    """
    return read_ltv_snapshot(ctx).where(F.col("member_id") == F.lit(member_id).cast("bigint"))


# -- jobs taking (spark, source_dir)

def ltv_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_ltv(JobContext.open(spark, source_dir))


def ltv_lookup_job(spark: SparkSession, source_dir: str, member_id: int = CORPORATE_MEMBER_ID) -> DataFrame:
    """Look one member up in the LTV snapshot, refreshing it first if it was never built."""
    ctx = JobContext.open(spark, source_dir)
    if not ctx.store.exists(LTV_SNAPSHOT):
        refresh_ltv(ctx)
    return lookup_ltv(ctx, member_id)


def snapshot_overwrite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the LTV snapshot twice in a row; the second write leaves the same rows."""
    ctx = JobContext.open(spark, source_dir)
    refresh_ltv(ctx)
    return refresh_ltv(ctx)


# Reference SQL (DuckDB) for the LTV snapshot over the source tables.
LTV_SNAPSHOT_SQL = """
WITH inv AS (
  SELECT invoice_id, arg_max_null(member_id, loaded_at) AS member_id,
         arg_max_null(billed_amount, loaded_at) AS billed_amount,
         arg_max_null(created_at, loaded_at) AS created_at
  FROM invoices GROUP BY invoice_id
)
SELECT member_id,
       CASE WHEN count(billed_amount) = 0 THEN NULL
            ELSE CAST(sum(billed_amount) AS DOUBLE) / count(billed_amount) END AS avg_value,
       CAST(coalesce(sum(billed_amount), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(count(billed_amount) AS BIGINT) AS frequency,
       CAST(date_sub('day', min(created_at), max(created_at)) AS INTEGER) AS lifespan_days,
       CASE WHEN count(billed_amount) = 0 THEN NULL
            ELSE CAST(sum(billed_amount) AS DOUBLE) / count(billed_amount) * count(billed_amount) * 1.2::DOUBLE END AS ltv
FROM inv
WHERE member_id IN (SELECT member_id FROM members)
GROUP BY member_id
"""

LTV_LOOKUP_SQL = f"SELECT * FROM ({LTV_SNAPSHOT_SQL}) WHERE member_id = {CORPORATE_MEMBER_ID}"
