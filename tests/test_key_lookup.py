"""Lookups of one key read a small part of a snapshot."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from telcolens.plans import ltv
from telcolens.plans.context import JobContext
from telcolens.sources.snapshots import SnapshotStore


def scanned_rows(df) -> int:
    """Rows that the scan of `df` handed on, after skipping files, row groups and pages."""
    df._jdf.queryExecution().executedPlan().executeCollect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookup_skips_nearly_all_rows(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    rows = spark.range(400_000).select((F.col("id") * 2).alias("member_id"), F.rand(1).alias("value")).orderBy(F.rand(2))
    store.publish("plain", rows)
    store.publish("keyed", rows, key="member_id")
    assert scanned_rows(store.read("plain").where("member_id = 123456")) == 400_000
    found = store.read("keyed").where("member_id = 123456")
    assert found.count() == 1 and scanned_rows(found) <= 400_000 / 8
    # An odd number lies inside the range of some file, but its bloom filter does not know it.
    assert scanned_rows(store.read("keyed").where("member_id = 123457")) == 0


def test_lifetime_values_are_stored_by_member(spark, sf001):
    ctx = JobContext.open(spark, sf001)
    ltv.refresh_ltv(ctx)
    folder = f"{ctx.store.root}/{ltv.LTV_SNAPSHOT}/{ctx.store.current_version(ltv.LTV_SNAPSHOT)}"
    groups = []
    for path in glob.glob(f"{folder}/*.parquet"):
        file = pq.ParquetFile(path).metadata
        groups += [file.row_group(i).column(0).statistics for i in range(file.num_row_groups)]
    spans = sorted((g.min, g.max) for g in groups)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
