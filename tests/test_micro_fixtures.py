"""Hand-made tables for edge semantics: spans, null amounts, conversions, rounding, quintiles, stages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from telcolens.operators.ranking import quintile
from telcolens.plans import ltv, rfm, subscriptions
from telcolens.plans.context import JobContext
from telcolens.sources.schemas import SOURCE_SCHEMAS

T = dt.datetime


def write_tables(spark, folder, tables: dict[str, list[tuple]]) -> str:
    """Write each table with its declared schema (empty when not given) under `folder`."""
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def member(mid, status="ACTIVE", created=T(2023, 1, 1)):
    return (mid, "M", dt.date(1990, 1, 1), "North", 2, status, created)


def test_ltv_span_and_null_amounts(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {
        "members": [member(1), member(2)],
        "invoices": [
            (10, 1, Decimal("100.00"), T(2024, 1, 1, 23), T(2024, 1, 2)),
            (11, 1, Decimal("200.00"), T(2024, 1, 3, 1), T(2024, 1, 4)),
            # A correction of invoice 11 that arrived earlier than the delivery above: superseded.
            (11, 1, Decimal("999.00"), T(2024, 1, 3, 1), T(2024, 1, 3, 12)),
            (12, 2, None, T(2024, 2, 1), T(2024, 2, 2)),
            (13, 3, Decimal("50.00"), T(2024, 2, 1), T(2024, 2, 2)),
        ],
    })
    rows = {r.member_id: r for r in ltv.ltv(JobContext.open(spark, folder)).collect()}
    assert set(rows) == {1, 2}
    one = rows[1]
    assert (one.avg_value, one.total_revenue, one.frequency, one.lifespan_days) == (150.0, Decimal("300.00"), 2, 1)
    assert abs(one.ltv - 360.0) < 1e-9
    two = rows[2]
    assert (two.avg_value, two.total_revenue, two.frequency, two.ltv) == (None, Decimal("0.00"), 0, None)


def test_conversions_and_half_even_rate(spark, tmp_path):
    products = [(1, "Plan A", "PLAN_5G", "BASE", 100), (2, "Plan B", "PLAN_5G", "BASE", 200)]
    periods = [
        (1, 7, 1, "CHANGED", T(2024, 1, 1), None, None),
        (2, 7, 1, "CHANGED", T(2024, 2, 1), None, None),
        (3, 7, 2, "CHANGED", T(2024, 3, 1), None, None),
        (4, 7, 1, "ACTIVE", T(2024, 4, 1), None, None),
    ]
    # 32 periods of plan B for one more member, one of them cancelled: 1/32 = 0.03125 -> 0.0312.
    periods += [(100 + i, 8, 2, "CANCELED" if i == 0 else "ACTIVE", T(2023, 1, 1) + dt.timedelta(days=i), None, None)
                for i in range(31)]
    folder = write_tables(spark, str(tmp_path), {"products": products, "subscription_periods": periods})
    ctx = JobContext.open(spark, folder)
    conv = {(r.prev_product_name, r.product_name): r.conversion_count for r in subscriptions.plan_conversions(ctx).collect()}
    assert conv == {("Plan A", "Plan B"): 1, ("Plan B", "Plan A"): 1}
    churn = {r.product_name: r.specific_churn_rate for r in subscriptions.plan_churn(ctx).collect()}
    assert churn["Plan B"] == 0.0312


def test_quintiles_of_seven_ranks(spark):
    df = spark.range(1, 8).withColumnRenamed("id", "rank")
    assert [r[0] for r in df.select(quintile(F.col("rank"), 7)).orderBy("rank").collect()] == [1, 1, 2, 3, 4, 5, 5]


def test_lifecycle_stage_boundaries(spark):
    rows = [(90, 5), (60, 5), (30, 5), (29, 2), (29, 3)]
    df = spark.createDataFrame(rows, "days int, f int")
    got = [r[0] for r in df.select(rfm.lifecycle_stage(F.col("days"), F.col("f"))).collect()]
    assert got == ["CHURNED", "AT_RISK", "STAGNANT", "NEW", "GROWING"]


def test_customer_type_rules(spark):
    df = spark.createDataFrame([("ACTIVE", 1, 2, 5), ("TERMINATED", 1, 2, 5), (None, 4, 4, 4)], "s string, r int, f int, m int")
    got = [r[0] for r in df.select(rfm.customer_type(F.col("s"), F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == ["RISK", "LOST", "VIP"]


def test_cohort_base_index_may_be_negative(spark, tmp_path):
    # Cohort 2024-01: one buyer billed a month before joining (index -1), five at index 0.
    # Cohort 2024-02: seven buyers at index 0 and none at -1, so its ratios are null.
    members, invoices = [], []
    inv = 1
    for i in range(1, 6):
        members.append(member(i, created=T(2024, 1, 10)))
        invoices.append((inv, i, Decimal("1.00"), T(2024, 1, 15), T(2024, 1, 16)))
        inv += 1
    invoices.append((inv, 1, Decimal("1.00"), T(2023, 12, 20), T(2023, 12, 21)))
    inv += 1
    for i in range(6, 13):
        members.append(member(i, created=T(2024, 2, 3)))
        invoices.append((inv, i, Decimal("1.00"), T(2024, 2, 10), T(2024, 2, 11)))
        inv += 1
    folder = write_tables(spark, str(tmp_path), {"members": members, "invoices": invoices})
    from telcolens.plans import cohort

    rows = {(r.join_month, r.cohort_index): (r.buyers, r.retention)
            for r in cohort.cohort_retention(JobContext.open(spark, folder), "all").collect()}
    assert rows == {("2024-01", -1): (1, 1.0), ("2024-01", 0): (5, 5.0), ("2024-02", 0): (7, None)}


def test_regional_share_keeps_null_regions_in_denominator(spark, tmp_path):
    def m(mid, region):
        return (mid, "F", dt.date(1980, 1, 1), region, 1, "ACTIVE", T(2023, 1, 1))

    monetary = [(mid, dt.date(2024, 10, 1), Decimal("10.00"), None, None, None, None, None, None, None, "N", None, None)
                for mid in (1, 2, 3)]
    folder = write_tables(spark, str(tmp_path), {
        "members": [m(1, "a"), m(2, None), m(3, "a")],
        "feature_monetary": monetary,
        "invoices": [(i, i, Decimal("5.00"), T(2024, 5, 1), T(2024, 5, 2)) for i in (1, 2, 3)],
    })
    from telcolens.plans import region

    rows = region.regional_sales(JobContext.open(spark, folder)).collect()
    assert [(r.region, r["count"], r.ratio, r.churn_risk_count) for r in rows] == [("a", 2, 66.67, 0)]


def test_members_without_rfm_get_defaults(spark, tmp_path):
    # Member 2's only bill has no amount, so its monetary value is null and it has no RFM row.
    folder = write_tables(spark, str(tmp_path), {
        "members": [member(1), member(2)],
        "invoices": [(1, 1, Decimal("5.00"), T(2024, 12, 1), T(2024, 12, 2)),
                     (2, 2, None, T(2024, 12, 1), T(2024, 12, 2))],
    })
    from telcolens.plans import customer

    rows = {r.member_id: r for r in customer.customer_analysis(JobContext.open(spark, folder)).collect()}
    two = rows[2]
    assert (two.ltv, two.rfm_score, two.type, two.lifecycle_stage, two.r_score, two.f_score, two.m_score) == (
        0.0, 0, "COMMON", "ACTIVE", 0, 0, 0)
    assert sorted(r.analysis_id for r in rows.values()) == [0, 1]
