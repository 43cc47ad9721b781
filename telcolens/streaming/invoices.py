"""Incremental invoice processing on Structured Streaming.

The billing feed lands as Parquet files in a folder. Each micro-batch is
merged into tables of the latest delivery per invoice_id ("latest
loaded_at wins", a deterministic aggregate), so applying a batch twice, or
the feed in any split into batches, yields the same tables. They are kept in
buckets, of which a batch rewrites those that it touches. Writes become visible
atomically, and the stream's own checkpoint records which files were consumed:
after a stop the stream resumes at the first unfinished batch, and replaying
that batch cannot double anything because the merge is idempotent.

Two consumers:
* `invoice_upsert`: the current invoice table (latest delivery accepted) and a
  quarantine side table for latest deliveries with no amount or an unknown
  member.
* `invoice_stream_ltv`: lifetime value per member, recomputed after each batch
  for the members the batch touched only, and merged into the LTV table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from telcolens.functions.dates import whole_days_between
from telcolens.functions.numeric import safe_ratio
from telcolens.operators.dedup import latest_version
from telcolens.plans.context import JobContext
from telcolens.plans.ltv import LTV_MULTIPLIER
from telcolens.session import shared_dir
from telcolens.sources.buckets import BucketedTable
from telcolens.sources.schemas import INVOICES

LTV_STATE = "stream_ltv_invoice_state"
CURRENT_INVOICES = "current_invoices"
QUARANTINE = "invoice_quarantine"
STREAM_LTV = "stream_ltv"
NO_AMOUNT, UNKNOWN_MEMBER = "null_amount", "unknown_member"
LTV_SCHEMA = StructType([
    StructField("member_id", LongType()), StructField("avg_value", DoubleType()), StructField("total_revenue", DecimalType(18, 2)),
    StructField("frequency", LongType()), StructField("lifespan_days", IntegerType()), StructField("ltv", DoubleType()),
])


def stream_checkpoint(ctx: JobContext, name: str) -> str:
    return f"{ctx.store.root}/streams/{name}/checkpoint"


def read_feed(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The billing feed as a stream, with the declared schema, oldest files first."""
    return (
        spark.readStream.schema(INVOICES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def current_table(ctx: JobContext) -> BucketedTable:
    return BucketedTable(ctx.store, CURRENT_INVOICES, "invoice_id", INVOICES)


def quarantine_table(ctx: JobContext) -> BucketedTable:
    return BucketedTable(ctx.store, QUARANTINE, "invoice_id", StructType([*INVOICES.fields, StructField("reason", StringType())]))


def ltv_table(ctx: JobContext) -> BucketedTable:
    return BucketedTable(ctx.store, STREAM_LTV, "member_id", LTV_SCHEMA)


def classify(ctx: JobContext, invoices: DataFrame) -> DataFrame:
    """The rows with a quarantine reason (null when accepted)."""
    members = ctx.table("members").select("member_id").withColumn("_known", F.lit(True))
    tagged = invoices.join(members, "member_id", "left")
    reason = (
        F.when(F.col("billed_amount").isNull(), F.lit(NO_AMOUNT))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_MEMBER))
    )
    return tagged.withColumn("reason", reason).drop("_known")


def upsert_batch(ctx: JobContext, batch: DataFrame, batch_id: int) -> None:
    shared_dir(ctx.spark)
    columns = INVOICES.fieldNames()
    accepted, held = current_table(ctx), quarantine_table(ctx)
    # Members may be registered after their first bill.
    released = held.read().where(F.col("reason") == UNKNOWN_MEMBER).join(ctx.table("members").select("member_id"), "member_id", "left_semi")
    deliveries = batch.select(*columns).unionByName(released.select(*columns)).checkpoint(eager=True)
    buckets = accepted.buckets_of(deliveries)
    stored = accepted.read(buckets).unionByName(held.read(buckets).select(*columns))
    tagged = classify(ctx, latest_version(stored.unionByName(deliveries), "invoice_id", "loaded_at")).checkpoint(eager=True)
    # A stop between the two leaves an invoice in both tables or in none; the batch then comes again and is merged with both.
    held.replace(tagged.where(F.col("reason").isNotNull()), buckets)
    accepted.replace(tagged.where(F.col("reason").isNull()), buckets)


def ltv_batch(ctx: JobContext, batch: DataFrame, batch_id: int) -> None:
    shared_dir(ctx.spark)
    state, values = BucketedTable(ctx.store, LTV_STATE, "invoice_id", INVOICES), ltv_table(ctx)
    batch = batch.select(*INVOICES.fieldNames()).checkpoint(eager=True)
    buckets = state.buckets_of(batch)
    before = state.read(buckets)
    # A correction can move an invoice, so its former owner changes as well.
    former = before.join(batch.select("invoice_id").distinct(), "invoice_id", "left_semi").select("member_id")
    touched = batch.select("member_id").union(former).distinct().checkpoint(eager=True)
    merged = latest_version(before.unionByName(batch), "invoice_id", "loaded_at").checkpoint(eager=True)
    invoices = merged.unionByName(state.read(set(range(state.buckets)) - set(buckets)))
    members = ctx.table("members").select("member_id")
    # One row per member before any join, so that a member with very many invoices is no hot key.
    stats = invoices.groupBy("member_id").agg(
        F.sum("billed_amount").alias("s"), F.count("billed_amount").alias("n"),
        F.min("created_at").alias("first"), F.max("created_at").alias("last"),
    ).join(touched, "member_id", "left_semi").join(members, "member_id", "left_semi")
    avg_value = safe_ratio(F.col("s"), F.col("n"))
    fresh = stats.select(
        "member_id",
        avg_value.alias("avg_value"),
        F.coalesce(F.col("s"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.col("n").alias("frequency"),
        whole_days_between(F.col("first"), F.col("last")).alias("lifespan_days"),
        (avg_value * F.col("n") * F.lit(LTV_MULTIPLIER)).alias("ltv"),
    )
    changed = values.buckets_of(touched)
    values.replace(values.read(changed).join(touched, "member_id", "left_anti").unionByName(fresh), changed)
    # The state comes last: if the batch is replayed, the former owners are still known.
    state.replace(merged, buckets)


def run_invoice_stream(ctx: JobContext, landing_dir: str, handler, name: str, files_per_batch: int = 1) -> None:
    """Process every file that has landed (available-now trigger), then stop."""
    query = (
        read_feed(ctx.spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(lambda df, batch_id: handler(ctx, df, batch_id))
        .option("checkpointLocation", stream_checkpoint(ctx, name))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def invoice_upsert(ctx: JobContext, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    run_invoice_stream(ctx, landing_dir, upsert_batch, "invoice_upsert", files_per_batch)
    return current_table(ctx).read()


def invoice_stream_ltv(ctx: JobContext, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    run_invoice_stream(ctx, landing_dir, ltv_batch, "invoice_stream_ltv", files_per_batch)
    return ltv_table(ctx).read()
