"""Regional sales: revenue, VIP and churn-risk statistics per region at the latest snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, LongType

from telcolens.functions.numeric import round_half_even, safe_ratio
from telcolens.plans.churn.score import PREDICTION_SNAPSHOT
from telcolens.plans.context import JobContext
from telcolens.plans.customer import current_analysis

REGION_SNAPSHOT = "region_snapshot"

PREDICTIONS_SCHEMA = StructType([StructField("member_id", LongType()), StructField("risk_grade", StringType())])


def latest_feature_rows(ctx: JobContext, table: str = "feature_monetary") -> DataFrame:
    """Rows of a feature snapshot at its greatest base date; empty when the table is.

    The date is read first and applied as a literal, so it reaches the Parquet
    scan as a pushed filter (and prunes partitions of a date-partitioned table).
    """
    df = ctx.table(table)
    latest = df.agg(F.max("feature_base_date").alias("d")).first()["d"]
    if latest is None:
        return df.limit(0)
    return df.where(F.col("feature_base_date") == F.lit(latest))


def regional_sales(ctx: JobContext, predictions: DataFrame | None = None) -> DataFrame:
    """One row per non-null region of members with a monetary row at the latest date.

    `predictions` (member_id, risk_grade) defaults to the prediction snapshot;
    members without a prediction count as SAFE. Null regions stay in the
    denominator of `ratio`.
    """
    if predictions is None:
        predictions = ctx.store.read_or_empty(PREDICTION_SNAPSHOT, PREDICTIONS_SCHEMA)
    monetary = latest_feature_rows(ctx).select(
        "member_id",
        F.coalesce(F.col("total_revenue"), F.lit(0).cast("decimal(18,2)")).alias("revenue"),
        F.coalesce(F.col("monthly_revenue"), F.lit(0).cast("decimal(18,2)")).alias("monthly"),
    )
    rows = (
        ctx.table("members").select("member_id", "region")
        .join(monetary, "member_id")
        .join(current_analysis(ctx).select("member_id", "type"), "member_id", "left")
        .join(predictions.select("member_id", "risk_grade"), "member_id", "left")
    )
    per_region = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("monthly").alias("total_monthly_revenue"),
        F.count_if(F.col("type") == "VIP").alias("vip_count"),
        F.count_if(F.coalesce(F.col("risk_grade"), F.lit("SAFE")) == "DANGER").alias("churn_risk_count"),
    )
    # One row per region: the grand total is a window over a small table.
    all_rows = F.sum("count").over(Window.partitionBy())
    with_share = per_region.withColumn("_all", all_rows).where(F.col("region").isNotNull())
    return with_share.select(
        "region",
        "count",
        F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.col("total_monthly_revenue").cast("decimal(28,2)").alias("total_monthly_revenue"),
        safe_ratio(F.col("total_revenue"), F.col("count")).alias("avg_revenue"),
        safe_ratio(F.col("total_monthly_revenue"), F.col("count")).alias("avg_monthly_revenue"),
        "vip_count",
        "churn_risk_count",
        round_half_even(safe_ratio(F.col("count") * 100, F.col("_all")), 2).alias("ratio"),
        round_half_even(safe_ratio(F.col("churn_risk_count") * 100, F.col("count")), 2).alias("churn_risk_ratio"),
    )


def refresh_regional_sales(ctx: JobContext, predictions: DataFrame | None = None) -> DataFrame:
    return ctx.refresh(REGION_SNAPSHOT, regional_sales(ctx, predictions), keep_if_empty=False)


def latest_feature_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_feature_rows(JobContext.open(spark, source_dir))


def regional_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional statistics with the churn grades of the current prediction snapshot."""
    return refresh_regional_sales(JobContext.open(spark, source_dir))


# Reference SQL (DuckDB).
LATEST_FEATURE_ROWS_SQL = """
SELECT * FROM feature_monetary WHERE feature_base_date = (SELECT max(feature_base_date) FROM feature_monetary)
"""
