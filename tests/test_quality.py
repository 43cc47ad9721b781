"""Source validation and plan-limit checks against reference SQL, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from telcolens.plans import quality
from telcolens.plans.context import JobContext
from telcolens.sources.catalog import SchemaMismatch, Sources
from tests.sql_compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_quality_report(spark, folder):
    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(quality.source_quality_report_job(spark, src), src, quality.SOURCE_QUALITY_REPORT_SQL, key=["table_name", "check"])
    assert_same(quality.plan_limit_check_job(spark, src), src, quality.PLAN_LIMIT_CHECK_SQL, key=["product_name", "issue"])


def test_schema_mismatch_fails(spark, tmp_path):
    # Made-up extract whose amount column has the wrong type.
    spark.createDataFrame([(1, 2, "10.0")], "invoice_id long, member_id long, billed_amount string").write.parquet(
        str(tmp_path / "invoices.parquet")
    )
    with pytest.raises(SchemaMismatch):
        Sources(spark, str(tmp_path)).table("invoices")
