"""Subscriber movements between main plans, and how long plans are kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.functions.dates import as_of_literal, month_index
from telcolens.plans.context import JobContext
from telcolens.plans.subscriptions import BASE_SUBSCRIPTIONS_SQL, base_subscriptions

FIRST_MONTH = (2019, 1)
MONTHS = 72
TENURE_DAYS = 30


def _next_month_start(time: Column, first: tuple[int, int]) -> Column:
    """Number of the first month that starts at or after `time`; `first` has number 0."""
    started = time > F.trunc(time.cast("date"), "month").cast("timestamp_ntz")
    return month_index(time) - (first[0] * 12 + first[1]) + started.cast("int")


def subscriber_movements(ctx: JobContext, first: tuple[int, int] = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Monthly balance per main plan: members at the start, joined, switched in and out, lost, and members at the end.

    A member's plan at a month's start is the period in force, the one started
    last if several are. Periods are reduced to one plan for each member and month
    start before they are shuffled, so accounts with very many periods weigh no more than others.
    """
    begins = F.greatest(_next_month_start(F.col("started_at"), first), F.lit(0))
    ends = F.least(F.coalesce(_next_month_start(F.col("end_at"), first) - 1, F.lit(months)), F.lit(months))
    held = (
        base_subscriptions(ctx)
        .select("member_id", "product_id", "started_at", "subscription_id", begins.alias("begins"), ends.alias("ends"))
        .where("begins <= ends")
        .select("*", F.explode(F.sequence("begins", "ends")).alias("month"))
        .groupBy("member_id", "month")
        .agg(F.max(F.struct("started_at", "subscription_id", "product_id")).alias("plan"))
    )
    # Each month start closes one month and opens the next.
    sides = held.select("member_id", F.explode(F.array(
        F.struct(F.col("month").alias("month"), F.col("plan.product_id").alias("opening"), F.lit(None).cast("bigint").alias("closing")),
        F.struct((F.col("month") - 1).alias("month"), F.lit(None).cast("bigint").alias("opening"), F.col("plan.product_id").alias("closing")),
    )).alias("s")).select("member_id", "s.*").where(F.col("month").between(0, months - 1))
    moves = sides.groupBy("member_id", "month").agg(F.max("opening").alias("opening"), F.max("closing").alias("closing"))
    plans = moves.select("month", "opening", "closing", F.explode(F.array_distinct(F.array_compact(F.array("opening", "closing")))).alias("product_id"))
    opening, closing = F.col("opening") == F.col("product_id"), F.col("closing") == F.col("product_id")
    balance = plans.groupBy("month", "product_id").agg(
        F.count_if(opening).alias("opening"),
        F.count_if(closing & F.col("opening").isNull()).alias("joined"),
        F.count_if(closing & (F.col("opening") != F.col("closing"))).alias("switched_in"),
        F.count_if(opening & (F.col("opening") != F.col("closing"))).alias("switched_out"),
        F.count_if(opening & F.col("closing").isNull()).alias("lost"),
        F.count_if(closing).alias("closing"),
    )
    month = F.date_format(F.add_months(F.make_date(F.lit(first[0]), F.lit(first[1]), F.lit(1)), F.col("month")), "yyyyMM")
    names = ctx.dimension("products").select("product_id", "product_name")
    return balance.join(names, "product_id").select(
        month.alias("month"), "product_id", "product_name", "opening", "joined", "switched_in", "switched_out", "lost", "closing"
    )


def plan_survival(ctx: JobContext, tenure_days: int = TENURE_DAYS) -> DataFrame:
    """Share of each main plan's periods still held after each `tenure_days`, from 0 on.

    Periods that are still running at the reference time count until then, and
    are neither lost nor kept afterwards (the product-limit estimate).
    """
    as_of = as_of_literal(ctx.as_of)
    ended = F.coalesce(F.col("end_at") <= as_of, F.lit(False))
    periods = base_subscriptions(ctx).where((F.col("started_at") < as_of) & (F.col("end_at").isNull() | (F.col("end_at") > F.col("started_at"))))
    tenure = F.floor(F.timestamp_diff("DAY", "started_at", F.when(ended, F.col("end_at")).otherwise(as_of)) / tenure_days).cast("int")
    counts = periods.groupBy("product_id", "product_name", tenure.alias("tenure_month")).agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(ended).alias("ended")
    )
    # From here on there is at most one row for each plan and month of tenure.
    filled = counts.groupBy("product_id", "product_name").agg(F.max("tenure_month").alias("longest")).select(
        "product_id", "product_name", F.explode(F.sequence(F.lit(0), "longest")).alias("tenure_month")
    )
    table = filled.join(counts.drop("product_name"), ["product_id", "tenure_month"], "left").fillna(0, ["periods", "ended"])
    longer = Window.partitionBy("product_id").orderBy(F.desc("tenure_month"))
    sofar = Window.partitionBy("product_id").orderBy("tenure_month")
    return table.withColumn("at_risk", F.sum("periods").over(longer)).select(
        "product_id", "product_name", "tenure_month", "at_risk", "ended",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(sofar).alias("survival"),
    )


def subscriber_movements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return subscriber_movements(JobContext.open(spark, source_dir))


def plan_survival_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan_survival(JobContext.open(spark, source_dir))


# Reference SQL (DuckDB).
SUBSCRIBER_MOVEMENTS_SQL = f"""
WITH starts AS (
  SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS moment
), held AS (
  SELECT s.member_id, moment, product_id FROM starts JOIN ({BASE_SUBSCRIPTIONS_SQL}) s
    ON s.started_at <= moment AND (s.end_at IS NULL OR s.end_at > moment)
  QUALIFY row_number() OVER (PARTITION BY s.member_id, moment ORDER BY s.started_at DESC, s.subscription_id DESC) = 1
), moves AS (
  SELECT coalesce(a.moment, b.moment - INTERVAL 1 MONTH) AS month, a.product_id AS o, b.product_id AS c
  FROM held a FULL JOIN held b ON a.member_id = b.member_id AND b.moment = a.moment + INTERVAL 1 MONTH
), sides AS (
  SELECT month, o AS product_id, 1 AS opening, 0 AS joined, 0 AS switched_in, (c <> o)::INT AS switched_out, (c IS NULL)::INT AS lost, 0 AS closing
  FROM moves WHERE o IS NOT NULL
  UNION ALL
  SELECT month, c, 0, (o IS NULL)::INT, (o <> c)::INT, 0, 0, 1 FROM moves WHERE c IS NOT NULL
)
SELECT strftime(month, '%Y%m') AS month, s.product_id, p.product_name, sum(opening)::BIGINT AS opening, sum(joined)::BIGINT AS joined,
  coalesce(sum(switched_in), 0)::BIGINT AS switched_in, coalesce(sum(switched_out), 0)::BIGINT AS switched_out,
  sum(lost)::BIGINT AS lost, sum(closing)::BIGINT AS closing
FROM sides s JOIN products p ON p.product_id = s.product_id
WHERE month >= TIMESTAMP '2019-01-01' AND month < TIMESTAMP '2025-01-01' GROUP BY ALL
"""

PLAN_SURVIVAL_SQL = f"""
WITH periods AS (
  SELECT product_id, product_name, coalesce(end_at <= TIMESTAMP '2025-01-01', false) AS ended,
    date_sub('day', started_at, CASE WHEN end_at <= TIMESTAMP '2025-01-01' THEN end_at ELSE TIMESTAMP '2025-01-01' END) // 30 AS tenure
  FROM ({BASE_SUBSCRIPTIONS_SQL}) WHERE started_at < TIMESTAMP '2025-01-01' AND (end_at IS NULL OR end_at > started_at)
), months AS (
  SELECT product_id, product_name, unnest(range(max(tenure) + 1)) AS m FROM periods GROUP BY 1, 2
), risks AS (
  SELECT m.product_id, m.product_name, m.m::INTEGER AS tenure_month, count(*) AS at_risk, count(*) FILTER (WHERE ended AND tenure = m.m) AS ended
  FROM months m JOIN periods p ON p.product_id = m.product_id AND p.tenure >= m.m GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY product_id ORDER BY tenure_month) AS survival FROM risks
"""
