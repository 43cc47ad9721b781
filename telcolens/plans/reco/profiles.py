"""Member profiles for plan recommendation and their standardised feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.functions.dates import as_of_literal
from telcolens.operators.quantiles import exact_quantile
from telcolens.operators.sizing import bounded_broadcast
from telcolens.plans.context import JobContext
from telcolens.plans.customer import current_analysis
from telcolens.plans.subscriptions import current_plan
from telcolens.sources.catalog import latest_per_member

# Features of the profile vector, in order.
PROFILE_FEATURES = [
    "household_type", "total_usage_amount", "usage_active_days_30d", "avg_monthly_bill",
    "usage_peak_hour", "payment_delay_count", "total_consult_count", "age",
]

# Birth year assumed when a member has no birth date.
UNKNOWN_BIRTH_YEAR = 1970


def reco_profiles(ctx: JobContext) -> DataFrame:
    """One row per member with latest usage, monetary and consultation rows and an analysis row."""
    usage = latest_per_member(ctx.table("feature_usage").select(
        "member_id", "feature_base_date", "total_usage_amount", "usage_active_days_30d", "usage_peak_hour"
    )).drop("feature_base_date")
    monetary = latest_per_member(ctx.table("feature_monetary").select(
        "member_id", "feature_base_date", "avg_monthly_bill", "total_revenue", "payment_delay_count"
    )).drop("feature_base_date")
    consult = latest_per_member(ctx.table("feature_consultation").select(
        "member_id", "feature_base_date", "top_consult_category", "total_consult_count"
    )).drop("feature_base_date")
    analysis = current_analysis(ctx).select("member_id", "rfm_score", "type", "ltv")
    plan = current_plan(ctx).select(
        "member_id",
        F.col("product_id").alias("current_product_id"),
        F.col("product_name").alias("current_product_name"),
        F.col("price").alias("current_price"),
        F.col("limit_mb").alias("current_limit"),
    )
    members = ctx.table("members").select("member_id", "region", "gender", "household_type", "birth_date", "created_at")
    joined = (
        members.join(usage, "member_id")
        .join(monetary, "member_id")
        .join(consult, "member_id")
        .join(analysis, "member_id")
        .join(plan, "member_id", "left")
    )
    birth_year = F.coalesce(F.year("birth_date"), F.lit(UNKNOWN_BIRTH_YEAR))

    def zero(c, dtype):
        return F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c)

    return joined.select(
        "member_id",
        "region",
        "gender",
        zero("household_type", "int"),
        (F.year(as_of_literal(ctx.as_of)) - birth_year).cast("int").alias("age"),
        "created_at",
        zero("total_usage_amount", "double"),
        zero("usage_active_days_30d", "int"),
        zero("usage_peak_hour", "int"),
        zero("avg_monthly_bill", "decimal(18,2)"),
        zero("total_revenue", "decimal(18,2)"),
        zero("payment_delay_count", "int"),
        zero("top_consult_category", "int"),
        zero("total_consult_count", "int"),
        zero("rfm_score", "int"),
        "type",
        zero("ltv", "double"),
        "current_product_id",
        "current_product_name",
        zero("current_price", "int"),
        zero("current_limit", "int"),
    )


def standardise(
    df: DataFrame,
    columns: list[str],
    by: list[str] | None = None,
    fit_on: DataFrame | None = None,
    out: str = "features",
) -> DataFrame:
    """Array of (x - mean) / population std per column (std 0 -> 1).

    Statistics come from `fit_on` (default `df`), over all rows or per `by`
    group. Global statistics are one row read back as literals; per-group
    statistics are one row per group, joined with a size-checked broadcast.
    """
    by = by or []
    source = fit_on if fit_on is not None else df
    aggs = [F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in columns] + [
        F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in columns
    ]

    def scale(c, mean, std):
        safe_std = F.when(F.coalesce(std, F.lit(0.0)) == 0, F.lit(1.0)).otherwise(std)
        return (F.col(c).cast("double") - mean) / safe_std

    if not by:
        row = source.agg(*aggs).first()
        scaled = [scale(c, F.lit(row[f"_m_{c}"]).cast("double"), F.lit(row[f"_s_{c}"]).cast("double")) for c in columns]
        return df.withColumn(out, F.array(*scaled))
    stats = bounded_broadcast(source.groupBy(*by).agg(*aggs))
    joined = df.join(stats, by)
    scaled = [scale(c, F.col(f"_m_{c}"), F.col(f"_s_{c}")) for c in columns]
    return joined.withColumn(out, F.array(*scaled)).drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


def reco_scaled_features(profiles: DataFrame) -> DataFrame:
    return standardise(profiles, PROFILE_FEATURES).select("member_id", "features")


def ltv_p80(profiles: DataFrame) -> DataFrame:
    """Exact 0.8 quantile of ltv, linear interpolation; null without rows."""
    return exact_quantile(profiles, "ltv", 0.8).select(F.col("quantile").alias("ltv_p80"))


def ltv_p80_approx(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.8 quantile (rank error at most 1 / accuracy) from mergeable sketches."""
    return profiles.agg(F.percentile_approx("ltv", 0.8, accuracy).alias("ltv_p80_estimate"))


# -- jobs taking (spark, source_dir)

def reco_profiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reco_profiles(JobContext.open(spark, source_dir))


def reco_scaled_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reco_scaled_features(reco_profiles(JobContext.open(spark, source_dir)))


def ltv_p80_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ltv_p80(reco_profiles(JobContext.open(spark, source_dir)))


def ltv_p80_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ltv_p80_approx(reco_profiles(JobContext.open(spark, source_dir)))


# Reference SQL (DuckDB).
def _latest(table: str, cols: str) -> str:
    return (
        f"(SELECT member_id, {cols} FROM (SELECT *, row_number() OVER (PARTITION BY member_id "
        f"ORDER BY feature_base_date DESC) AS rn FROM {table}) WHERE rn = 1)"
    )


def reco_profiles_sql(as_of: str = "2025-01-01 00:00:00") -> str:
    from telcolens.plans.customer import customer_analysis_sql
    from telcolens.plans.subscriptions import CURRENT_PLAN_SQL

    return f"""
SELECT m.member_id, m.region, m.gender, coalesce(m.household_type, 0) AS household_type,
  CAST(year(TIMESTAMP '{as_of}') - coalesce(year(m.birth_date), 1970) AS INTEGER) AS age, m.created_at,
  coalesce(u.total_usage_amount, 0) AS total_usage_amount, coalesce(u.usage_active_days_30d, 0) AS usage_active_days_30d,
  coalesce(u.usage_peak_hour, 0) AS usage_peak_hour, coalesce(mo.avg_monthly_bill, 0) AS avg_monthly_bill,
  coalesce(mo.total_revenue, 0) AS total_revenue, coalesce(mo.payment_delay_count, 0) AS payment_delay_count,
  coalesce(c.top_consult_category, 0) AS top_consult_category, coalesce(c.total_consult_count, 0) AS total_consult_count,
  a.rfm_score, a.type, a.ltv,
  cp.product_id AS current_product_id, cp.product_name AS current_product_name,
  coalesce(cp.price, 0) AS current_price, coalesce(cp.limit_mb, 0) AS current_limit
FROM members m
JOIN {_latest('feature_usage', 'total_usage_amount, usage_active_days_30d, usage_peak_hour')} u ON u.member_id = m.member_id
JOIN {_latest('feature_monetary', 'avg_monthly_bill, total_revenue, payment_delay_count')} mo ON mo.member_id = m.member_id
JOIN {_latest('feature_consultation', 'top_consult_category, total_consult_count')} c ON c.member_id = m.member_id
JOIN ({customer_analysis_sql(as_of)}) a ON a.member_id = m.member_id
LEFT JOIN ({CURRENT_PLAN_SQL}) cp ON cp.member_id = m.member_id
"""


RECO_PROFILES_SQL = reco_profiles_sql()

_SCALED = ", ".join(
    f"(CAST({c} AS DOUBLE) - avg(CAST({c} AS DOUBLE)) OVER ()) / "
    f"CASE WHEN coalesce(stddev_pop(CAST({c} AS DOUBLE)) OVER (), 0) = 0 THEN 1 ELSE stddev_pop(CAST({c} AS DOUBLE)) OVER () END"
    for c in PROFILE_FEATURES
)

RECO_SCALED_FEATURES_SQL = f"SELECT member_id, [{_SCALED}] AS features FROM ({RECO_PROFILES_SQL})"

LTV_P80_SQL = f"SELECT quantile_cont(CAST(ltv AS DOUBLE), 0.8) AS ltv_p80 FROM ({RECO_PROFILES_SQL})"
