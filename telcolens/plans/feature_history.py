"""Monthly feature snapshots rebuilt from the raw feeds, as they stood at each base date.

Each snapshot uses only what was known by then, so models can learn from past
months without looking into the future. Every record is written out for the
base dates at which it counts and summed up per member. What counts at the same base
dates is summed up before the shuffle, which keeps accounts with very many records small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.operators.dedup import distinct_by_key
from telcolens.plans.context import JobContext

MONETARY_HISTORY = "monetary_feature_history"
CONSULTATION_HISTORY = "consultation_feature_history"
BASE_DATES = [f"2024-{month:02d}-01" for month in range(1, 13)]
COMPLAINT_CATEGORY = "Complaint"
NIGHT_FROM, NIGHT_TO = 22, 6
# Months before a base date from which bills are told apart.
BILL_MONTHS = (1, 2, 6)
# Invoices are spread over so many slices, and summed up within each.
INVOICE_SLICES = 1000


def _dates(base_dates: list[str]) -> Column:
    return F.lit(base_dates).cast("array<date>")


def _start(date: str = "feature_base_date") -> Column:
    return F.col(date).cast("timestamp_ntz")


def members_at(ctx: JobContext, base_dates: list[str]) -> DataFrame:
    """A row for each base date and member who had joined before it."""
    joined = ctx.table("members").select("member_id", F.col("created_at").alias("joined_at"))
    return joined.select("*", F.explode(_dates(base_dates)).alias("feature_base_date")).where(F.col("joined_at") < _start())


def invoice_sums(ctx: JobContext, base_dates: list[str]) -> DataFrame:
    """Sums of the invoices of each member that are alike at all base dates, partitioned by member_id.

    A delivery counts from when it was both billed and loaded until a later delivery of the same invoice does.
    Two are alike if no base date, and no start of a span of months before one, lies between their times.
    """
    # A few dates, from one row.
    starts = [F.add_months(F.lit(d).cast("date"), -m) for d in base_dates for m in (0, *BILL_MONTHS)]
    limits = sorted(set(ctx.spark.range(1).select(F.array(*starts)).first()[0]))

    def span(time: str) -> Column:
        """How many limits have passed; null without a time."""
        return sum(((F.col(time) >= F.lit(d).cast("timestamp_ntz")).cast("int") for d in limits), F.lit(0))

    later = Window.partitionBy("slice", "invoice_id").orderBy("loaded_at").rowsBetween(1, Window.unboundedFollowing)
    return (
        ctx.table("invoices").withColumn("slice", F.pmod(F.xxhash64("invoice_id"), F.lit(INVOICE_SLICES)))
        .repartition("slice").distinct()
        .withColumn("known", F.greatest("created_at", "loaded_at"))
        .withColumn("replaced", F.min("known").over(later))
        .where(F.col("billed_amount").isNotNull())
        .groupBy("slice", "member_id", span("created_at").alias("_billed"), span("known").alias("_known"), span("replaced").alias("_replaced"))
        .agg(
            F.min("known").alias("known"), F.min("replaced").alias("replaced"),
            F.sum("billed_amount").alias("total"), F.count(F.lit(1)).alias("bills"), F.min("created_at").alias("first"),
            F.max(F.struct(F.col("created_at").alias("at"), F.col("invoice_id"), F.col("billed_amount").alias("amount"))).alias("last"),
        )
        .drop("slice", "_billed", "_known", "_replaced")
        .repartition("member_id")
    )


def monetary_features(ctx: JobContext, base_dates: list[str] = BASE_DATES) -> DataFrame:
    """Billing features of all members at each base date.

    avg_monthly_bill is the total over the calendar months since the first bill.
    """
    base = F.col("feature_base_date")
    last_month, two_months, half_year = (F.col("first") >= F.add_months(base, -m).cast("timestamp_ntz") for m in BILL_MONTHS)
    counts = (F.col("known") < _start()) & (F.col("replaced").isNull() | (F.col("replaced") >= _start()))
    known = invoice_sums(ctx, base_dates).select("*", F.explode(_dates(base_dates)).alias("feature_base_date")).where(counts)
    sums = known.groupBy("member_id", "feature_base_date").agg(
        F.sum("total").alias("total"),
        F.sum(F.when(last_month, F.col("total"))).alias("last_month"),
        F.sum(F.when(two_months & ~last_month, F.col("total"))).alias("month_before"),
        F.sum(F.when(half_year, F.col("bills"))).alias("recent"),
        F.sum("bills").alias("bills"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    days = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last.at")) / 86_400_000_000
    money = "decimal(18,2)"
    return members_at(ctx, base_dates).join(sums, ["member_id", "feature_base_date"], "left").select(
        "member_id", "feature_base_date",
        F.coalesce("total", F.lit(0)).cast(money).alias("total_revenue"),
        F.col("last.amount").alias("last_payment_amount"),
        (F.col("total") / F.ceil(F.months_between(base, F.trunc(F.col("first").cast("date"), "month")))).cast(money).alias("avg_monthly_bill"),
        F.col("last.at").cast("date").alias("last_payment_date"),
        F.coalesce("recent", F.lit(0)).cast("int").alias("payment_count_6m"),
        F.coalesce("last_month", F.lit(0)).cast(money).alias("monthly_revenue"),
        F.coalesce("month_before", F.lit(0)).cast(money).alias("prev_monthly_revenue"),
        (F.col("total").cast("double") / F.col("bills")).alias("avg_order_val"),
        F.when(F.col("bills") > 1, days / (F.col("bills") - 1)).alias("purchase_cycle"),
    )


def consultation_features(ctx: JobContext, base_dates: list[str] = BASE_DATES) -> DataFrame:
    """Consultation features of all members at each base date.

    Night is from 22:00 to 06:00; a complaint is a contact whose category name
    says so; the monthly average runs over the months since the member joined.
    """
    at, base = F.col("created_at"), F.col("feature_base_date")
    contacts = distinct_by_key(ctx.table("advice").select("advice_id", "member_id", "category_id", "created_at"), "advice_id")
    complaints = ctx.dimension("consult_categories").where(F.col("category_name").contains(COMPLAINT_CATEGORY)).select(
        "category_id", F.lit(True).alias("complaint")
    )

    def within(days: int) -> Column:
        return F.count_if(at >= _start() - F.make_dt_interval(F.lit(days)))

    per_category = (
        contacts.join(complaints, "category_id", "left")
        .select("*", F.explode(_dates(base_dates)).alias("feature_base_date"))
        .where(at < _start())
        .groupBy("member_id", "feature_base_date", "category_id")
        .agg(
            F.count(F.lit(1)).alias("n"), within(7).alias("n7"), within(30).alias("n30"),
            F.count_if(F.weekday(at) >= 5).alias("weekend"),
            F.count_if((F.hour(at) >= NIGHT_FROM) | (F.hour(at) < NIGHT_TO)).alias("night"),
            F.count_if("complaint").alias("complaints"), F.max(at).alias("last"),
        )
    )
    most = F.max(F.when(F.col("category_id").isNotNull(), F.struct("n", (-F.col("category_id")).alias("id"))))
    totals = ["n", "n7", "n30", "weekend", "night", "complaints"]
    sums = per_category.groupBy("member_id", "feature_base_date").agg(
        *[F.sum(c).alias(c) for c in totals], F.max("last").cast("date").alias("last"), (-most["id"]).alias("top")
    )
    count = {c: F.coalesce(c, F.lit(0)).cast("int") for c in totals}
    months = F.greatest(F.lit(1.0), F.months_between(base, F.col("joined_at").cast("date")))
    return members_at(ctx, base_dates).join(sums, ["member_id", "feature_base_date"], "left").select(
        "member_id", "feature_base_date",
        count["n"].alias("total_consult_count"), count["n7"].alias("last_7d_consult_count"), count["n30"].alias("last_30d_consult_count"),
        (count["n"] / months).alias("avg_monthly_consult_count"),
        F.col("last").alias("last_consult_date"),
        count["night"].alias("night_consult_count"), count["weekend"].alias("weekend_consult_count"),
        F.col("top").alias("top_consult_category"),
        count["complaints"].alias("total_complaint_count"),
        F.datediff(base, "last").alias("last_consult_days_ago"),
    )


def store_features(ctx: JobContext, name: str, features: DataFrame) -> DataFrame:
    """Keep one snapshot for each base date; writing a base date again replaces it."""
    ctx.store.append_run(name, features, F.date_format("feature_base_date", "yyyyMMdd"))
    return ctx.store.read_history(name).select(*features.columns)


def monetary_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext.open(spark, source_dir)
    return store_features(ctx, MONETARY_HISTORY, monetary_features(ctx))


def consultation_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = JobContext.open(spark, source_dir)
    return store_features(ctx, CONSULTATION_HISTORY, consultation_features(ctx))


# Reference SQL (DuckDB), without the columns that only this library defines.
_MEMBERS_AT_SQL = """
SELECT member_id, b::DATE AS feature_base_date FROM members, generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(b)
WHERE created_at < b
"""

MONETARY_FEATURES_SQL = f"""
WITH m AS ({_MEMBERS_AT_SQL}), known AS (
  SELECT m.feature_base_date AS b, i.* FROM (SELECT DISTINCT feature_base_date FROM m) m
  JOIN invoices i ON i.created_at < m.feature_base_date AND i.loaded_at < m.feature_base_date
  QUALIFY row_number() OVER (PARTITION BY m.feature_base_date, invoice_id ORDER BY loaded_at DESC) = 1
), sums AS (
  SELECT member_id, b, sum(billed_amount) AS total, avg(billed_amount) AS mean, count(*) AS n, min(created_at) AS first, max(created_at) AS last,
    arg_max(billed_amount, (created_at, invoice_id)) AS last_amount,
    sum(billed_amount) FILTER (WHERE created_at >= b - INTERVAL 1 MONTH) AS m1,
    sum(billed_amount) FILTER (WHERE created_at >= b - INTERVAL 2 MONTH AND created_at < b - INTERVAL 1 MONTH) AS m2,
    count(*) FILTER (WHERE created_at >= b - INTERVAL 6 MONTH) AS n6
  FROM known WHERE billed_amount IS NOT NULL GROUP BY member_id, b
)
SELECT m.member_id, m.feature_base_date, coalesce(total, 0)::DECIMAL(18,2) AS total_revenue, last_amount AS last_payment_amount,
  last::DATE AS last_payment_date, coalesce(n6, 0)::INTEGER AS payment_count_6m, coalesce(m1, 0)::DECIMAL(18,2) AS monthly_revenue,
  coalesce(m2, 0)::DECIMAL(18,2) AS prev_monthly_revenue, total::DOUBLE / n AS avg_order_val,
  CASE WHEN n > 1 THEN epoch_us(last) - epoch_us(first) END / 86400000000.0 / (n - 1) AS purchase_cycle
FROM m LEFT JOIN sums s ON s.member_id = m.member_id AND s.b = m.feature_base_date
"""

CONSULTATION_FEATURES_SQL = f"""
WITH m AS ({_MEMBERS_AT_SQL}), c AS (SELECT DISTINCT advice_id, member_id, category_id, created_at FROM advice),
seen AS (SELECT m.*, c.category_id, c.created_at AS t FROM m JOIN c ON c.member_id = m.member_id AND c.created_at < m.feature_base_date),
top AS (
  SELECT member_id, feature_base_date, category_id FROM seen WHERE category_id IS NOT NULL
  GROUP BY member_id, feature_base_date, category_id
  QUALIFY row_number() OVER (PARTITION BY member_id, feature_base_date ORDER BY count(*) DESC, category_id) = 1
), sums AS (
  SELECT member_id, feature_base_date, count(*) AS n, count(*) FILTER (WHERE t >= feature_base_date - INTERVAL 7 DAY) AS n7,
    count(*) FILTER (WHERE t >= feature_base_date - INTERVAL 30 DAY) AS n30, count(*) FILTER (WHERE isodow(t) > 5) AS weekend, max(t)::DATE AS last
  FROM seen GROUP BY ALL
)
SELECT m.member_id, m.feature_base_date, coalesce(n, 0)::INTEGER AS total_consult_count, coalesce(n7, 0)::INTEGER AS last_7d_consult_count,
  coalesce(n30, 0)::INTEGER AS last_30d_consult_count, last AS last_consult_date, coalesce(weekend, 0)::INTEGER AS weekend_consult_count,
  top.category_id AS top_consult_category, (m.feature_base_date - last)::INTEGER AS last_consult_days_ago
FROM m LEFT JOIN sums USING (member_id, feature_base_date) LEFT JOIN top USING (member_id, feature_base_date)
"""
