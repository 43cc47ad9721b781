"""Keep the stored snapshots up to date from new invoice deliveries alone.

Three bucketed tables stand between the billing feed and the snapshots: the last
delivery of every invoice, the same rows by member and bill month, and their sums per
member and month. New deliveries change the buckets they belong to. The snapshots are
then built from the monthly sums, so an update never reads the whole feed
again, and corrections, moved invoices and late bills come out as in a full refresh.

The table of last deliveries is written last. After a stop, the same deliveries are
taken up again, with the same result; deliveries already taken up change nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from telcolens.operators.dedup import latest_version
from telcolens.plans.cohort import COHORT_SNAPSHOT, refresh_cohort_snapshot
from telcolens.plans.context import JobContext
from telcolens.plans.customer import ANALYSIS, refresh_customer_analysis
from telcolens.plans.ltv import LTV_SNAPSHOT, MONTHLY_BILLS, monthly_bills, refresh_ltv
from telcolens.plans.region import REGION_SNAPSHOT, refresh_regional_sales
from telcolens.session import shared_dir
from telcolens.sources.buckets import BucketedTable
from telcolens.sources.schemas import INVOICES

# Snapshots that depend on invoices, with their keys.
UPDATED_TABLES = {
    LTV_SNAPSHOT: ["member_id"],
    COHORT_SNAPSHOT: ["segment_type", "join_month", "cohort_index"],
    ANALYSIS: ["member_id"],
    REGION_SNAPSHOT: ["region"],
}
# analysis_id numbers the rows anew in each run.
NOT_COMPARED = ["analysis_id"]
SLOT = StructField("slot", LongType())


def last_deliveries(ctx: JobContext) -> BucketedTable:
    return BucketedTable(ctx.store, "last_deliveries", "invoice_id", INVOICES)


def bills_by_month(ctx: JobContext) -> BucketedTable:
    return BucketedTable(ctx.store, "bills_by_month", "slot", StructType([SLOT, *INVOICES.fields]))


def monthly_sums(ctx: JobContext) -> BucketedTable:
    return BucketedTable(ctx.store, "monthly_sums", "slot", StructType([SLOT, *MONTHLY_BILLS.fields]))


def _with_slot(rows: DataFrame, month: Column) -> DataFrame:
    """One number for each member and month, by which the rows of both monthly tables are put into buckets."""
    return rows.withColumn("slot", F.xxhash64("member_id", month))


def take_up(ctx: JobContext, deliveries: DataFrame) -> None:
    """Merge invoice deliveries into the three tables; the latest loaded one of each invoice counts."""
    shared_dir(ctx.spark)
    versions, bills, sums = last_deliveries(ctx), bills_by_month(ctx), monthly_sums(ctx)
    new = latest_version(deliveries.select(*INVOICES.fieldNames()), "invoice_id", "loaded_at").checkpoint(eager=True)
    buckets = versions.buckets_of(new)
    stored = versions.read(buckets)
    had = stored.select("invoice_id", F.col("loaded_at").alias("had"))
    changed = new.join(had, "invoice_id", "left").where("had IS NULL OR loaded_at > had").select(new.columns).checkpoint(eager=True)
    if changed.isEmpty():
        return
    month = F.date_format("created_at", "yyyyMM")
    added = _with_slot(changed, month)
    former = _with_slot(stored.join(changed.select("invoice_id"), "invoice_id", "left_semi"), month)
    touched = bills.buckets_of(added.select("slot").union(former.select("slot")))
    kept = bills.read(touched).join(changed.select("invoice_id"), "invoice_id", "left_anti")
    current = kept.unionByName(added).checkpoint(eager=True)
    bills.replace(current, touched)
    sums.replace(_with_slot(monthly_bills(current), F.col("bill_month")), touched)
    versions.replace(latest_version(stored.unionByName(new), "invoice_id", "loaded_at"), buckets)


def update_snapshots(ctx: JobContext, deliveries: DataFrame) -> DataFrame:
    """Take up deliveries and bring the four snapshots up to date; returns what changed in each.

    On a store without snapshots this builds them. rows_before + added - removed = rows_after.
    """
    before = {name: ctx.store.read(name) if ctx.store.exists(name) else None for name in UPDATED_TABLES}
    take_up(ctx, deliveries)
    current = replace(ctx, bills=monthly_sums(ctx).read().drop("slot"))
    after = {
        LTV_SNAPSHOT: refresh_ltv(current),
        COHORT_SNAPSHOT: refresh_cohort_snapshot(current),
        ANALYSIS: refresh_customer_analysis(current),
        REGION_SNAPSHOT: refresh_regional_sales(current),
    }
    rows = []
    for name, key in UPDATED_TABLES.items():
        old = before[name] if before[name] is not None else after[name].limit(0)
        rows.append((name, *compare(old, after[name], key)))
    return ctx.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, added long, removed long, changed long")


def compare(before: DataFrame, after: DataFrame, key: list[str]) -> tuple[int, ...]:
    """Rows before and after, keys added and removed, and keys in both whose other columns differ.

    Nulls are equal, and so are doubles within a relative 1e-9.
    """
    values = [f for f in after.schema.fields if f.name not in (*key, *NOT_COMPARED)]

    def same(f: StructField) -> Column:
        a, b = F.col(f"a.{f.name}"), F.col(f"b.{f.name}")
        equal = a.eqNullSafe(b)
        if isinstance(f.dataType, DoubleType):
            equal |= F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        return equal

    def side(df: DataFrame) -> DataFrame:
        return df.select(*key, F.struct(*[f.name for f in values]).alias("row"))

    a, b = (side(df).withColumnRenamed("row", name) for df, name in ((before, "a"), (after, "b")))
    differs = F.lit(False)
    for f in values:
        differs |= ~same(f)
    counts = a.join(b, key, "full").agg(
        F.count("a"), F.count("b"), F.count_if(F.col("a").isNull()), F.count_if(F.col("b").isNull()),
        F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull() & differs),
    )
    return tuple(counts.first())
