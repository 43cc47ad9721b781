"""How members move between customer segments from one run to the next.

Past runs are rebuilt from what was known then: bills and corrections that
reached the feed later are left out, so a late delivery never rewrites history.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.functions.dates import as_of_literal
from telcolens.plans.context import JobContext
from telcolens.plans.customer import run_id
from telcolens.plans.rfm import rfm_segments
from telcolens.sources.catalog import Sources

SEGMENT_HISTORY = "segment_history"
QUARTERLY_RUNS = (
    "2024-01-01 00:00:00", "2024-04-01 00:00:00", "2024-07-01 00:00:00", "2024-10-01 00:00:00", "2025-01-01 00:00:00",
)


class SourcesKnownAt(Sources):
    """The source tables without the invoice deliveries that arrived at `as_of` or later."""

    def __init__(self, sources: Sources, as_of: str):
        super().__init__(sources.spark, sources.root, sources.validate)
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        return rows.where(F.col("loaded_at") < as_of_literal(self.as_of)) if name == "invoices" else rows


def record_segments(ctx: JobContext, as_of: str) -> None:
    """Store each member's segment at `as_of` in the history; a repeated run replaces itself."""
    then = replace(ctx, sources=SourcesKnownAt(ctx.sources, as_of), as_of=as_of)
    segments = rfm_segments(then).select(as_of_literal(as_of).alias("as_of"), "member_id", "type")
    ctx.store.append_run(SEGMENT_HISTORY, segments, run_id(as_of))


def migrations(history: DataFrame, runs: tuple[str, ...]) -> DataFrame:
    """Members by segment in a run (to_type) and in the run before it (from_type); null where a member has no row."""
    following = F.coalesce(*[
        F.when(F.col("as_of") == as_of_literal(a), as_of_literal(b)) for a, b in zip(runs[:-1], runs[1:])
    ])
    before = history.select(following.alias("as_of"), "member_id", F.col("type").alias("from_type")).where("as_of IS NOT NULL")
    later = F.coalesce(*[F.when(F.col("as_of") == as_of_literal(b), F.lit(True)) for b in runs[1:]])
    after = history.where(later).select("as_of", "member_id", F.col("type").alias("to_type"))
    return before.join(after, ["as_of", "member_id"], "full").groupBy("as_of", "from_type", "to_type").agg(
        F.count(F.lit(1)).alias("members")
    )


def segment_migration(ctx: JobContext, runs: tuple[str, ...] = QUARTERLY_RUNS) -> DataFrame:
    """Rebuild the runs, oldest first, and count the moves between neighbouring ones."""
    for as_of in runs:
        record_segments(ctx, as_of)
    return migrations(ctx.store.read_history(SEGMENT_HISTORY), runs)


def segment_migration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_migration(JobContext.open(spark, source_dir))
