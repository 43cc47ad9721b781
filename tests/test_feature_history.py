"""Feature snapshots of past months against SQL over what was known then."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telcolens.plans import feature_history
from telcolens.plans.context import JobContext
from telcolens.sources.schemas import INVOICES, MEMBERS
from tests.sql_compare import assert_same

KEY = ["member_id", "feature_base_date"]


def test_monetary_features(spark, sf001):
    result = feature_history.monetary_features_job(spark, sf001)
    assert_same(result.drop("avg_monthly_bill"), sf001, feature_history.MONETARY_FEATURES_SQL, key=KEY)
    assert result.where("avg_monthly_bill > total_revenue AND total_revenue > 0").isEmpty()


def test_consultation_features(spark, sf001):
    own = ["avg_monthly_consult_count", "night_consult_count", "total_complaint_count"]
    result = feature_history.consultation_features_job(spark, sf001)
    assert_same(result.drop(*own), sf001, feature_history.CONSULTATION_FEATURES_SQL, key=KEY)
    assert result.where("night_consult_count > total_consult_count OR total_complaint_count > total_consult_count").isEmpty()


@pytest.mark.parametrize("date", ["2024-03-01"])
def test_writing_a_date_again_replaces_it(spark, sf001, date):
    ctx = JobContext.open(spark, sf001)
    before = feature_history.monetary_features_job(spark, sf001).count()
    one = feature_history.monetary_features(ctx, [date]).withColumn("payment_count_6m", F.lit(-1))
    after = feature_history.store_features(ctx, feature_history.MONETARY_HISTORY, one)
    assert after.count() == before
    assert {str(r[0]) for r in after.where("payment_count_6m = -1").select("feature_base_date").distinct().collect()} == {date}


def test_a_busy_account_is_summed_up_before_it_moves(spark, tmp_path):
    """20,000 invoices of one member, made up for this test."""
    spark.createDataFrame([(1,)], "member_id long").withColumn("created_at", F.lit("2023-01-01").cast("timestamp_ntz")).select(
        *[F.col(f.name) if f.name in ("member_id", "created_at") else F.lit(None).cast(f.dataType).alias(f.name) for f in MEMBERS.fields]
    ).write.parquet(f"{tmp_path}/members.parquet")
    billed = F.lit("2024-01-10").cast("timestamp_ntz")
    given = {"invoice_id": F.col("id"), "member_id": F.lit(1), "created_at": billed, "loaded_at": billed, "billed_amount": F.lit(2)}
    spark.range(20_000).select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in INVOICES.fields]
    ).write.parquet(f"{tmp_path}/invoices.parquet")
    ctx = JobContext.open(spark, str(tmp_path))
    assert feature_history.invoice_sums(ctx, feature_history.BASE_DATES).count() <= feature_history.INVOICE_SLICES
    months = feature_history.monetary_features(ctx).orderBy("feature_base_date").collect()
    assert [int(m.total_revenue) for m in months] == [0] + [40_000] * 11
    assert [m.payment_count_6m for m in months] == [0] + [20_000] * 6 + [0] * 5
