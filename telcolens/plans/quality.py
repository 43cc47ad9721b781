"""Validation of the raw sources before a refresh.

Each table is grouped once by all its columns; the distinct rows carry their
multiplicity, so repeat counts and every other check come from that one
aggregate (weighted by multiplicity where a check counts every raw row).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.plans.context import JobContext


def _distinct_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _count_checks(table: str, frame: DataFrame, checks: dict[str, F.Column]) -> DataFrame:
    """One row per check: (table_name, check, rows) from sums over `frame`."""
    sums = frame.agg(*[F.coalesce(F.sum(expr), F.lit(0)).cast("bigint").alias(name) for name, expr in checks.items()])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).alias("rows")) for name in checks
    ])).alias("c")
    return sums.select(F.lit(table).alias("table_name"), stacked).select("table_name", "c.check", "c.rows")


def invoice_checks(ctx: JobContext) -> DataFrame:
    rows = _distinct_rows(ctx.table("invoices"))
    members = ctx.table("members").select("member_id", F.col("created_at").alias("_joined_at"), F.lit(True).alias("_known"))
    tagged = rows.join(members, "member_id", "left")
    per_invoice = rows.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_versions"))
    copies = F.col("_copies")
    main = _count_checks("invoices", tagged, {
        "exact_repeat": copies - 1,
        "null_amount": F.when(F.col("billed_amount").isNull(), copies),
        "unknown_member": F.when(F.col("_known").isNull(), copies),
        "before_join": F.when(F.col("created_at") < F.col("_joined_at"), copies),
    })
    corrections = _count_checks("invoices", per_invoice, {"correction": F.col("_versions") - 1})
    return main.unionByName(corrections)


def subscription_checks(ctx: JobContext) -> DataFrame:
    rows = _distinct_rows(ctx.table("subscription_periods"))
    products = ctx.dimension("products").select("product_id", F.lit(True).alias("_known"))
    tagged = rows.join(products, "product_id", "left")
    copies = F.col("_copies")
    return _count_checks("subscription_periods", tagged, {
        "exact_repeat": copies - 1,
        "unknown_product": F.when(F.col("_known").isNull(), copies),
        "end_before_start": F.when(F.col("end_at") < F.col("started_at"), copies),
        "null_status": F.when(F.col("status").isNull(), copies),
    })


def advice_checks(ctx: JobContext) -> DataFrame:
    rows = _distinct_rows(ctx.table("advice"))
    categories = ctx.dimension("consult_categories").select("category_id", F.lit(True).alias("_cat"))
    promotions = ctx.dimension("promotions").select("promotion_id", F.lit(True).alias("_promo"))
    tagged = rows.join(categories, "category_id", "left").join(promotions, "promotion_id", "left")
    copies = F.col("_copies")
    return _count_checks("advice", tagged, {
        "exact_repeat": copies - 1,
        "unknown_category": F.when(F.col("category_id").isNotNull() & F.col("_cat").isNull(), copies),
        "unknown_promotion": F.when(F.col("promotion_id").isNotNull() & F.col("_promo").isNull(), copies),
    })


def plan_limit_checks(ctx: JobContext) -> DataFrame:
    names = ctx.dimension("plan_limits").groupBy("product_name").agg(F.count(F.lit(1)).alias("_n"))
    return _count_checks("plan_limits", names, {"repeated_name": F.when(F.col("_n") > 1, F.col("_n"))})


def source_quality_report(ctx: JobContext) -> DataFrame:
    parts = [invoice_checks(ctx), subscription_checks(ctx), advice_checks(ctx), plan_limit_checks(ctx)]
    return reduce(DataFrame.unionByName, parts)


def plan_limit_check(ctx: JobContext) -> DataFrame:
    """Plan names in the limit list that are listed twice or match no catalogue product."""
    limits = ctx.dimension("plan_limits")
    per_name = limits.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("limit_mb").alias("distinct_limits")
    )
    catalogue = ctx.dimension("products").select("product_name").distinct().withColumn("_known", F.lit(True))
    tagged = per_name.join(catalogue, "product_name", "left")
    duplicate = tagged.where(F.col("entries") > 1).select("product_name", F.lit("duplicate").alias("issue"), "entries", "distinct_limits")
    missing = tagged.where(F.col("_known").isNull()).select("product_name", F.lit("no_product").alias("issue"), "entries", "distinct_limits")
    return duplicate.unionByName(missing)


def source_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_quality_report(JobContext.open(spark, source_dir))


def plan_limit_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan_limit_check(JobContext.open(spark, source_dir))


# Reference SQL (DuckDB).
SOURCE_QUALITY_REPORT_SQL = """
WITH inv AS (SELECT *, count(*) AS c FROM invoices GROUP BY ALL),
sp AS (SELECT *, count(*) AS c FROM subscription_periods GROUP BY ALL),
ad AS (SELECT *, count(*) AS c FROM advice GROUP BY ALL)
SELECT 'invoices' AS table_name, 'exact_repeat' AS "check", CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS rows FROM inv
UNION ALL SELECT 'invoices', 'correction', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT invoice_id, count(*) AS n FROM inv GROUP BY invoice_id)
UNION ALL SELECT 'invoices', 'null_amount', count(*) FROM invoices WHERE billed_amount IS NULL
UNION ALL SELECT 'invoices', 'unknown_member', count(*) FROM invoices WHERE member_id NOT IN (SELECT member_id FROM members)
UNION ALL SELECT 'invoices', 'before_join', count(*) FROM invoices i JOIN members m ON m.member_id = i.member_id WHERE i.created_at < m.created_at
UNION ALL SELECT 'subscription_periods', 'exact_repeat', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM sp
UNION ALL SELECT 'subscription_periods', 'unknown_product', count(*) FROM subscription_periods WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'subscription_periods', 'end_before_start', count(*) FROM subscription_periods WHERE end_at < started_at
UNION ALL SELECT 'subscription_periods', 'null_status', count(*) FROM subscription_periods WHERE status IS NULL
UNION ALL SELECT 'advice', 'exact_repeat', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM ad
UNION ALL SELECT 'advice', 'unknown_category', count(*) FROM advice WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM consult_categories)
UNION ALL SELECT 'advice', 'unknown_promotion', count(*) FROM advice WHERE promotion_id IS NOT NULL AND promotion_id NOT IN (SELECT promotion_id FROM promotions)
UNION ALL SELECT 'plan_limits', 'repeated_name', count(*) FROM plan_limits WHERE product_name IN (SELECT product_name FROM plan_limits GROUP BY 1 HAVING count(*) > 1)
"""

PLAN_LIMIT_CHECK_SQL = """
WITH n AS (SELECT product_name, count(*) AS entries, count(DISTINCT limit_mb) AS distinct_limits FROM plan_limits GROUP BY 1)
SELECT product_name, 'duplicate' AS issue, entries, distinct_limits FROM n WHERE entries > 1
UNION ALL
SELECT product_name, 'no_product', entries, distinct_limits FROM n WHERE product_name NOT IN (SELECT product_name FROM products)
"""
