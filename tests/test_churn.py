"""Churn features, labels, split, preprocessing statistics and metric operators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from telcolens.operators.quantiles import exact_quantiles
from telcolens.plans.churn import features, labels
from telcolens.plans.churn.score import grade, risk_summary
from telcolens.plans.context import JobContext
from tests.sql_compare import assert_same


def test_churn_base_and_features(spark, sf001):
    assert_same(features.churn_base_job(spark, sf001), sf001, features.CHURN_BASE_SQL, key=["member_id"])
    assert_same(features.churn_features_job(spark, sf001), sf001, features.CHURN_FEATURES_SQL, key=["member_id"])


def test_labels_and_distribution(spark, sf001):
    assert_same(labels.churn_labels_job(spark, sf001), sf001, labels.CHURN_LABELS_SQL, key=["member_id"])
    assert_same(labels.label_distribution_job(spark, sf001), sf001, labels.LABEL_DISTRIBUTION_SQL, key=["y"])


def test_label_window_edges(spark):
    base = spark.createDataFrame([(1, "2024-10-01"), (2, "2024-10-01"), (3, "2024-10-01"), (4, "2024-10-01")],
                                 "member_id long, d string").select("member_id", F.to_date("d").alias("feature_base_date"))
    plans = spark.createDataFrame(
        [(1, "2024-10-01 00:00:00"), (2, "2024-11-30 00:00:00"), (3, "2024-11-30 00:00:01"), (4, None)],
        "member_id long, e string",
    ).select("member_id", F.col("e").cast("timestamp_ntz").alias("end_at"))
    got = {r.member_id: r.y for r in labels.churn_labels(base, plans).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    got = exact_quantiles(df, ["x"], 0.5).first()
    assert got["quantile"] == 2.5 and got["n"] == 4
    assert exact_quantiles(df, ["x"], 0.8).first()["quantile"] == pytest.approx(float(np.percentile([1, 2, 3, 10], 80)))


def test_grades_and_summary(spark):
    df = spark.createDataFrame([(1, 0.7), (2, 0.69999), (3, 0.4), (4, 0.39999)], "member_id long, score double")
    got = {r.member_id: (r.churn_score, r.risk_grade) for r in grade(df).collect()}
    assert got == {1: (0.7, "DANGER"), 2: (0.7, "WARNING"), 3: (0.4, "WARNING"), 4: (0.4, "SAFE")}
    only_safe = grade(spark.createDataFrame([(1, 0.1)], "member_id long, score double"))
    rows = risk_summary(only_safe).collect()
    assert [(r.order, r.risk_grade, r["count"], r.percentage) for r in rows] == [
        (1, "DANGER", 0, 0.0), (2, "WARNING", 0, 0.0), (3, "SAFE", 1, 100.0)
    ]
    empty = risk_summary(grade(spark.createDataFrame([], "member_id long, score double"))).collect()
    assert [r["count"] for r in empty] == [0, 0, 0] and all(r.percentage == 0.0 for r in empty)


def test_prepared_features_join_without_a_shuffle(spark, sf001):
    ctx = features.prepare_features(JobContext.open(spark, sf001))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        base = features.churn_base(ctx)
        plan = base._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == 4 and "Exchange" not in plan
        assert_same(base, sf001, features.CHURN_BASE_SQL, key=["member_id"])
    finally:
        spark.conf.set(key, before)
