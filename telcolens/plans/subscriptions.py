"""Subscription periods: plan timeline, conversions, plan churn, cancel reasons, current plan.

Periods are the distinct subscription rows (a repeated subscription_id is a
copy) whose product exists in the catalogue. The catalogue is a fixed-size
dimension and is broadcast once its row count is checked.

The previous plan of each period comes from a global numbering of periods by
(member, start time, id) and a join of each period to the one numbered just
before it on (member_id, position). Unlike a window partitioned by member,
this never puts one member's periods into a single task, so a bulk account
with millions of lines is spread like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.functions.numeric import round_half_even, safe_ratio
from telcolens.operators.dedup import distinct_by_key
from telcolens.operators.ranking import global_row_numbers
from telcolens.plans.context import JobContext

CONVERSION_SNAPSHOT = "conversion_snapshot"
PLAN_CHURN_SNAPSHOT = "churn_snapshot"
REASON_SNAPSHOT = "reason_snapshot"

CANCELED = "CANCELED"
ACTIVE = "ACTIVE"
BASE_CATEGORY = "BASE"


def periods(ctx: JobContext) -> DataFrame:
    """Distinct periods of catalogued products, with the product's columns."""
    subs = distinct_by_key(ctx.table("subscription_periods"), "subscription_id")
    return subs.join(ctx.dimension("products"), "product_id")


def plan_timeline(ctx: JobContext) -> DataFrame:
    p = periods(ctx).select(
        "subscription_id", "member_id", "product_id", "product_name", "status", "started_at"
    )
    numbered, _ = global_row_numbers(
        p, {"_pos": [F.col("member_id").asc(), F.col("started_at").asc(), F.col("subscription_id").asc()]}
    )
    previous = numbered.select(
        "member_id",
        (F.col("_pos") + 1).alias("_pos"),
        F.col("product_id").alias("prev_product_id"),
        F.col("product_name").alias("prev_product_name"),
    )
    joined = numbered.join(previous, ["member_id", "_pos"], "left")
    return joined.select(
        "subscription_id",
        "member_id",
        "product_id",
        "product_name",
        "status",
        "started_at",
        F.date_format("started_at", "yyyyMM").alias("start_month"),
        "prev_product_id",
        "prev_product_name",
        (F.col("prev_product_id").isNotNull() & (F.col("prev_product_id") != F.col("product_id"))).alias(
            "is_conversion"
        ),
    )


def plan_conversions(ctx: JobContext) -> DataFrame:
    t = plan_timeline(ctx).where(
        F.col("is_conversion") & F.col("prev_product_name").isNotNull() & F.col("product_name").isNotNull()
    )
    return t.groupBy("start_month", "prev_product_name", "product_name").agg(
        F.count(F.lit(1)).alias("conversion_count")
    )


def plan_churn(ctx: JobContext) -> DataFrame:
    """Cancellation rate per plan name, highest first."""
    p = periods(ctx)
    agg = p.groupBy("product_name").agg(
        F.count("status").alias("total_subs"),
        F.count_if(F.col("status") == CANCELED).alias("churn_count"),
    )
    return agg.withColumn(
        "specific_churn_rate", round_half_even(safe_ratio(F.col("churn_count"), F.col("total_subs")), 4)
    )


def order_plan_churn(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("specific_churn_rate").desc_nulls_last(), F.col("product_name").asc())


def churn_reasons(ctx: JobContext) -> DataFrame:
    p = periods(ctx).where((F.col("status") == CANCELED) & F.col("reason_code").isNotNull())
    return p.groupBy("product_name", "reason_code").agg(F.count(F.lit(1)).alias("count"))


def base_subscriptions(ctx: JobContext) -> DataFrame:
    p = periods(ctx).where(F.col("product_category") == BASE_CATEGORY)
    return p.select(
        "subscription_id",
        "member_id",
        "started_at",
        "end_at",
        F.col("status").alias("subscription_status"),
        "product_id",
        "product_name",
        "product_type",
        "product_category",
    )


def plan_limits_by_name(ctx: JobContext) -> DataFrame:
    """Data limit per exact plan name; null when the name is listed more than once."""
    return ctx.dimension("plan_limits").groupBy("product_name").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("limit_mb")).alias("limit_mb")
    )


def current_plan(ctx: JobContext) -> DataFrame:
    """Each member's one current base plan: latest start, then highest subscription_id.

    Chosen with an aggregate (maximum of a struct), which is combined map-side,
    so it holds for any number of active periods per member.
    """
    active = base_subscriptions(ctx).where(F.col("subscription_status") == ACTIVE)
    latest = active.groupBy("member_id").agg(
        F.max(F.struct("started_at", "subscription_id", "product_id", "product_name")).alias("_p")
    )
    plans = latest.select(
        "member_id",
        F.col("_p.subscription_id").alias("subscription_id"),
        F.col("_p.product_id").alias("product_id"),
        F.col("_p.product_name").alias("product_name"),
    )
    prices = ctx.dimension("products").select("product_id", "price")
    limits = plan_limits_by_name(ctx)
    listed = ctx.dimension("plan_limits").select("product_name").distinct().withColumn("_listed", F.lit(True))
    return (
        plans.join(prices, "product_id", "left")
        .join(F.broadcast(limits), "product_name", "left")
        .join(F.broadcast(listed), "product_name", "left")
        .select(
            "member_id",
            "subscription_id",
            "product_id",
            "product_name",
            "price",
            F.when(F.col("_listed").isNull(), F.lit(0)).otherwise(F.col("limit_mb")).cast("int").alias("limit_mb"),
        )
    )


# -- jobs taking (spark, source_dir)

def plan_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan_timeline(JobContext.open(spark, source_dir))


def plan_conversions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext.open(spark, source_dir)
    return ctx.refresh(CONVERSION_SNAPSHOT, plan_conversions(ctx))


def plan_churn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext.open(spark, source_dir)
    return order_plan_churn(ctx.refresh(PLAN_CHURN_SNAPSHOT, plan_churn(ctx), keep_if_empty=False))


def churn_reasons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext.open(spark, source_dir)
    return ctx.refresh(REASON_SNAPSHOT, churn_reasons(ctx), keep_if_empty=False)


def base_subscriptions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return base_subscriptions(JobContext.open(spark, source_dir))


def current_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_plan(JobContext.open(spark, source_dir))


# Reference SQL (DuckDB).
PERIODS_SQL = """
SELECT s.*, p.product_name, p.product_type, p.product_category, p.price
FROM (SELECT DISTINCT * FROM subscription_periods) s JOIN products p ON p.product_id = s.product_id
"""

PLAN_TIMELINE_SQL = f"""
SELECT subscription_id, member_id, product_id, product_name, status, started_at,
  strftime(started_at, '%Y%m') AS start_month,
  lag(product_id) OVER w AS prev_product_id, lag(product_name) OVER w AS prev_product_name,
  coalesce(lag(product_id) OVER w IS NOT NULL AND lag(product_id) OVER w <> product_id, false) AS is_conversion
FROM ({PERIODS_SQL}) WINDOW w AS (PARTITION BY member_id ORDER BY started_at, subscription_id)
"""

PLAN_CONVERSIONS_SQL = f"""
SELECT start_month, prev_product_name, product_name, count(*) AS conversion_count
FROM ({PLAN_TIMELINE_SQL}) WHERE is_conversion AND prev_product_name IS NOT NULL AND product_name IS NOT NULL
GROUP BY ALL
"""

PLAN_CHURN_SQL = f"""
SELECT product_name, count(status) AS total_subs, count(*) FILTER (WHERE status = 'CANCELED') AS churn_count,
  CASE WHEN count(status) = 0 THEN NULL
       ELSE round_even(count(*) FILTER (WHERE status = 'CANCELED')::DOUBLE / count(status), 4) END AS specific_churn_rate
FROM ({PERIODS_SQL}) GROUP BY product_name
ORDER BY specific_churn_rate DESC NULLS LAST, product_name
"""

CHURN_REASONS_SQL = f"""
SELECT product_name, reason_code, count(*) AS count
FROM ({PERIODS_SQL}) WHERE status = 'CANCELED' AND reason_code IS NOT NULL GROUP BY ALL
"""

BASE_SUBSCRIPTIONS_SQL = f"""
SELECT subscription_id, member_id, started_at, end_at, status AS subscription_status,
  product_id, product_name, product_type, product_category
FROM ({PERIODS_SQL}) WHERE product_category = 'BASE'
"""

CURRENT_PLAN_SQL = f"""
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY started_at DESC, subscription_id DESC) AS rn
  FROM ({BASE_SUBSCRIPTIONS_SQL}) WHERE subscription_status = 'ACTIVE'
), l AS (
  SELECT product_name, CASE WHEN count(*) = 1 THEN max(limit_mb) END AS limit_mb FROM plan_limits GROUP BY 1
)
SELECT a.member_id, a.subscription_id, a.product_id, a.product_name, p.price,
  CAST(CASE WHEN l.product_name IS NULL THEN 0 ELSE l.limit_mb END AS INTEGER) AS limit_mb
FROM a JOIN products p ON p.product_id = a.product_id LEFT JOIN l ON l.product_name = a.product_name
WHERE rn = 1
"""
