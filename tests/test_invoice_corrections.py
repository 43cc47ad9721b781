"""Corrections in the billing feed give the same tables as one batch with all deliveries. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telcolens.plans import customer, incremental
from telcolens.plans.context import JobContext
from telcolens.sources.catalog import Sources
from telcolens.sources.schemas import INVOICES
from telcolens.sources.snapshots import SnapshotStore
from telcolens.streaming import invoices


@pytest.fixture()
def members(spark, sf001):
    return [r.member_id for r in spark.read.parquet(f"{sf001}/members.parquet").orderBy("member_id").limit(2).collect()]


def replay(spark, sf001, folder, batches, run):
    """Apply the batches one after the other, and all at once; returns both results."""
    results = []
    for name, split in (("split", batches), ("whole", [[r for b in batches for r in b]])):
        ctx = JobContext(spark, Sources(spark, sf001), SnapshotStore(spark, f"{folder}/{name}"))
        for i, rows in enumerate(split):
            days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=d) for d in range(9)]
            data = [(n, m, None if a is None else Decimal(a), days[0], days[loaded]) for n, m, a, loaded in rows]
            run(ctx, spark.createDataFrame(data, INVOICES), i)
        results.append(ctx)
    return results


def rows(table):
    return sorted(map(str, table.read().collect()))


def test_moved_invoice_leaves_its_former_owner(spark, sf001, tmp_path, members):
    a, b = members
    split, whole = replay(spark, sf001, tmp_path, [[(1, a, 50, 1), (2, b, 10, 1)], [(1, b, 50, 2)]], invoices.ltv_batch)
    assert rows(invoices.ltv_table(split)) == rows(invoices.ltv_table(whole))
    assert [r.member_id for r in invoices.ltv_table(split).read().collect()] == [b]


@pytest.mark.parametrize("first, second", [(None, 20), (20, None)])
def test_last_row_can_leave_either_table(spark, sf001, tmp_path, members, first, second):
    batches = [[(1, members[0], first, 1)], [(1, members[0], second, 2)]]
    split, whole = replay(spark, sf001, tmp_path, batches, invoices.upsert_batch)
    for table in (invoices.current_table, invoices.quarantine_table):
        assert rows(table(split)) == rows(table(whole))


def test_a_batch_rewrites_its_own_buckets_only(spark, sf001, tmp_path, members):
    ctx = replay(spark, sf001, tmp_path, [[(n, members[0], 5, 1) for n in range(300)], [(7, members[0], 9, 2)]], invoices.upsert_batch)[0]
    table = invoices.current_table(ctx)
    before = table.folders()
    assert len(before) == table.buckets
    again = ctx.spark.createDataFrame(table.lookup(7).collect(), INVOICES)
    invoices.upsert_batch(ctx, again, 2)
    after = table.folders()
    assert {b for b in before if before[b] != after[b]} == set(table.buckets_of(again))
    assert table.read().count() == 300 and table.lookup(7).first()["billed_amount"] == 9


def test_invoices_leave_quarantine_when_their_member_appears(spark, sf001, tmp_path, members):
    ctx = replay(spark, sf001, tmp_path, [[(1, -5, 10, 1)]], invoices.upsert_batch)[0]
    assert invoices.quarantine_table(ctx).read().count() == 1
    everyone = ctx.table("members")
    late = everyone.limit(1).withColumn("member_id", F.lit(-5).cast("long"))
    ctx.sources._frames["members"] = everyone.unionByName(late)
    invoices.upsert_batch(ctx, spark.createDataFrame([], INVOICES), 1)
    assert invoices.quarantine_table(ctx).read().isEmpty() and invoices.current_table(ctx).read().count() == 1


def test_snapshots_follow_moved_and_late_invoices(spark, sf001, tmp_path, members):
    """An invoice moves to another member, one is corrected, and one arrives twice."""
    a, b = members
    batches = [[(1, a, 50, 1), (2, b, 10, 1), (3, b, None, 1)], [(1, b, 50, 2), (3, b, 7, 3)], [(2, b, 10, 1), (1, a, 9, 1)]]
    reports = []
    split, whole = replay(spark, sf001, tmp_path, batches, lambda ctx, df, i: reports.append(incremental.update_snapshots(ctx, df)))
    for name, key in incremental.UPDATED_TABLES.items():
        assert incremental.compare(whole.store.read(name), split.store.read(name), key)[2:] == (0, 0, 0)
    assert [tuple(r.where("table_name = 'ltv_snapshot'").first())[1:] for r in reports[:3]] == [(0, 2, 2, 0, 0), (2, 1, 0, 1, 1), (1, 1, 0, 0, 0)]


def test_analysis_of_another_run_is_not_reused(spark, sf001, tmp_path):
    ctx = JobContext(spark, Sources(spark, sf001), SnapshotStore(spark, str(tmp_path)))
    customer.refresh_customer_analysis(ctx.at("2024-10-01 00:00:00"))
    assert {r[0] for r in customer.current_analysis(ctx).select("created_at").distinct().collect()} == {dt.datetime(2025, 1, 1)}
