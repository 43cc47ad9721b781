"""Running consultation counts per day and category as contacts arrive.

Repeated deliveries are dropped by a streaming deduplication on advice_id
(state kept in Spark's checkpointed state store, partitioned by advice_id),
then counted per (day, category). The running table is small (days x
categories); each micro-batch publishes it whole, joined to the category
names, as an atomically replaced snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.plans.context import JobContext
from telcolens.sources.schemas import ADVICE

ADVICE_COUNTS = "advice_stream_counts"


def read_contacts(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(ADVICE).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def running_counts(contacts: DataFrame) -> DataFrame:
    unique = contacts.dropDuplicates(["advice_id"])
    return unique.groupBy(F.to_date("created_at").alias("day"), "category_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("direction") == "IN").alias("inbound"),
    )


def advice_stream_counts(ctx: JobContext, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    names = ctx.dimension("consult_categories")

    def publish(batch: DataFrame, batch_id: int) -> None:
        named = batch.join(names, "category_id", "left").select("day", "category_id", "category_name", "contacts", "inbound")
        ctx.store.publish(ADVICE_COUNTS, named)

    query = (
        running_counts(read_contacts(ctx.spark, landing_dir, files_per_batch))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{ctx.store.root}/streams/advice_counts/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return ctx.store.read(ADVICE_COUNTS)
