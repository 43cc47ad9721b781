"""Full refresh ordering, failure isolation, snapshot semantics and the report export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telcolens.plans import ltv
from telcolens.plans.churn.score import ModelMissing, score_members
from telcolens.plans.context import JobContext
from telcolens.sources.snapshots import SnapshotStore


def test_scoring_without_model_fails_clearly(spark, sf001, tmp_path):
    ctx = JobContext(spark, JobContext.open(spark, sf001).sources, SnapshotStore(spark, str(tmp_path / "wh")))
    with pytest.raises(ModelMissing):
        score_members(ctx)


def test_empty_result_keeps_previous_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "wh"))
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert store.publish("t", first)
    assert not store.publish("t", first.where(F.lit(False)))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2]
    assert store.publish("t", first.where("k = 2"))
    assert [r.k for r in store.read("t").collect()] == [2]


def test_history_rerun_replaces_run(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([(1, "x")], "k int, v string")
    store.append_run("h", rows, F.lit("r1"))
    store.append_run("h", rows, F.lit("r2"))
    store.append_run("h", rows, F.lit("r2"))
    assert store.read_history("h").count() == 2


def test_uncommitted_version_is_invisible(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "wh"))
    store.publish("t", spark.createDataFrame([(1,)], "k int"))
    # A version folder whose write never committed (as after a crash mid-write).
    spark.createDataFrame([(9,)], "k int").write.parquet(str(tmp_path / "wh" / "t" / "v99999999999999999999-partial"))
    assert [r.k for r in store.read("t").collect()] == [1]
