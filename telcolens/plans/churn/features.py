"""Churn feature base: the four monthly feature snapshots joined per member.

Each snapshot contributes its latest row per member (one aggregate each);
the four reduced tables and members are joined on member_id, so Spark
shuffles each side once into the same partitioning and the join chain runs
without further exchanges.

Jobs that need the features several times, such as training followed by scoring,
prepare them first: the five tables are then stored in buckets by member, and
joining them takes no shuffle at all.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.functions.dates import age_in_years
from telcolens.plans.context import JobContext
from telcolens.sources.catalog import latest_per_member
from telcolens.sources.schemas import (
    FEATURE_CONSULTATION,
    FEATURE_LIFECYCLE,
    FEATURE_MONETARY,
    FEATURE_USAGE,
    MEMBERS,
)


def _cols(schema, skip=("member_id", "feature_base_date")) -> list[str]:
    return [f.name for f in schema.fields if f.name not in skip]


CONSULTATION_COLUMNS = _cols(FEATURE_CONSULTATION)
MONETARY_COLUMNS = _cols(FEATURE_MONETARY)
LIFECYCLE_COLUMNS = _cols(FEATURE_LIFECYCLE)
USAGE_COLUMNS = _cols(FEATURE_USAGE)
MEMBER_COLUMNS = _cols(MEMBERS, skip=("member_id",))

FEATURE_TABLES = ["feature_consultation", "feature_monetary", "feature_lifecycle", "feature_usage", "members"]

BASE_COLUMNS = (
    ["member_id", "feature_base_date"]
    + CONSULTATION_COLUMNS
    + MONETARY_COLUMNS
    + LIFECYCLE_COLUMNS
    + USAGE_COLUMNS
    + MEMBER_COLUMNS
)

# Model inputs: 28 numeric, 3 categorical and 3 binary features.
NUMERIC_FEATURES = [
    "total_consult_count", "last_7d_consult_count", "last_30d_consult_count", "avg_monthly_consult_count",
    "night_consult_count", "weekend_consult_count", "total_complaint_count", "last_consult_days_ago",
    "total_revenue", "last_payment_amount", "avg_monthly_bill", "payment_count_6m", "monthly_revenue",
    "payment_delay_count", "prev_monthly_revenue", "avg_order_val", "purchase_cycle",
    "member_lifetime_days", "days_since_last_activity", "contract_end_days_left",
    "total_usage_amount", "avg_daily_usage", "max_usage_amount", "usage_peak_hour",
    "premium_service_count", "usage_active_days_30d", "household_type", "age",
]
CATEGORICAL_FEATURES = ["top_consult_category", "gender", "region"]
BINARY_FEATURES = ["is_vip_prev_month", "is_dormant_flag", "is_new_customer_flag"]
ALL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES + BINARY_FEATURES


def _latest_features(ctx: JobContext, name: str) -> DataFrame:
    if name in ctx.prepared:
        return ctx.prepared[name]
    return ctx.table(name) if name == "members" else latest_per_member(ctx.table(name))


def prepare_features(ctx: JobContext, buckets: int | None = None) -> JobContext:
    """The context with the latest features of each member stored in buckets, for jobs that read them more than once.

    A table gets as many buckets as a shuffle has partitions, unless told otherwise.
    The tables belong to the session's catalogue; their files lie in the snapshot store.
    """
    buckets = buckets or int(ctx.spark.conf.get("spark.sql.shuffle.partitions"))
    run = uuid.uuid4().hex[:12]
    prepared = {}
    for name in FEATURE_TABLES:
        table = f"{name}_{run}"
        rows = _latest_features(ctx, name).repartition(buckets, "member_id")
        rows.write.bucketBy(buckets, "member_id").sortBy("member_id").option("path", f"{ctx.store.root}/prepared/{table}").saveAsTable(table)
        prepared[name] = ctx.spark.table(table)
    return replace(ctx, prepared=prepared)


def churn_base(ctx: JobContext) -> DataFrame:
    consult, monetary, lifecycle, usage, members = (_latest_features(ctx, name) for name in FEATURE_TABLES)
    joined = (
        consult.join(monetary.drop("feature_base_date"), "member_id")
        .join(lifecycle.drop("feature_base_date"), "member_id")
        .join(usage.drop("feature_base_date"), "member_id")
        .join(members, "member_id", "left")
    )
    return joined.select(*BASE_COLUMNS)


def yes_flag(c) -> F.Column:
    """1 when the value is exactly 'Y', else 0 (N, y, empty and null)."""
    return F.when(c == "Y", F.lit(1)).otherwise(F.lit(0))


def churn_features(base: DataFrame) -> DataFrame:
    numeric = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES if c != "age"]
    return base.select(
        "member_id",
        "feature_base_date",
        *numeric,
        age_in_years(F.col("birth_date"), F.col("feature_base_date")).alias("age"),
        "top_consult_category",
        "gender",
        "region",
        *[yes_flag(F.col(c)).alias(c) for c in BINARY_FEATURES],
    )


def churn_base_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_base(JobContext.open(spark, source_dir))


def churn_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_features(churn_base(JobContext.open(spark, source_dir)))


# Reference SQL (DuckDB).
def _latest(table: str) -> str:
    return f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY feature_base_date DESC) AS rn FROM {table}) WHERE rn = 1)"


CHURN_BASE_SQL = f"""
SELECT c.member_id, c.feature_base_date, {', '.join('c.' + x for x in CONSULTATION_COLUMNS)},
  {', '.join('mo.' + x for x in MONETARY_COLUMNS)}, {', '.join('l.' + x for x in LIFECYCLE_COLUMNS)},
  {', '.join('u.' + x for x in USAGE_COLUMNS)}, {', '.join('m.' + x for x in MEMBER_COLUMNS)}
FROM {_latest('feature_consultation')} c
JOIN {_latest('feature_monetary')} mo ON mo.member_id = c.member_id
JOIN {_latest('feature_lifecycle')} l ON l.member_id = c.member_id
JOIN {_latest('feature_usage')} u ON u.member_id = c.member_id
LEFT JOIN members m ON m.member_id = c.member_id
"""

CHURN_FEATURES_SQL = f"""
SELECT member_id, feature_base_date,
  {', '.join(f'CAST({x} AS DOUBLE) AS {x}' for x in NUMERIC_FEATURES if x != 'age')},
  coalesce(CAST(trunc(date_diff('day', birth_date, feature_base_date) / 365.25) AS INTEGER), 0) AS age,
  top_consult_category, gender, region,
  {', '.join(f"CASE WHEN {x} = 'Y' THEN 1 ELSE 0 END AS {x}" for x in BINARY_FEATURES)}
FROM ({CHURN_BASE_SQL})
"""
