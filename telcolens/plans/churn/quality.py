"""Quality of the deployed churn model on held-out members, followed from refresh to refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.functions.dates import as_of_literal
from telcolens.functions.numeric import round_half_even
from telcolens.operators.metrics import exact_auc, threshold_metrics
from telcolens.plans.churn.score import load_deployed_model
from telcolens.plans.churn.train import score_rows, training_frame
from telcolens.plans.context import JobContext
from telcolens.plans.customer import run_id

TEST_SCORES = "churn_test_scores"
QUALITY_HISTORY = "churn_quality_history"
QUALITY_COLUMNS = ["as_of", "test_rows", "positives", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc"]


def score_held_out(ctx: JobContext) -> DataFrame:
    """Store and return member_id, y and probability of all test rows under the deployed model; nothing is fitted."""
    model = load_deployed_model(ctx)
    frame = training_frame(ctx)
    scored = score_rows(model, frame.where(F.col("split") == "test")).select("member_id", "y", "probability")
    stored = ctx.refresh(TEST_SCORES, scored, keep_if_empty=False, key="member_id")
    frame.unpersist()
    return stored


def model_quality(ctx: JobContext) -> DataFrame:
    """One row of threshold metrics and exact ROC-AUC for this refresh, which also replaces its row in the history."""
    scored = score_held_out(ctx)
    metrics = threshold_metrics(scored.withColumn("prediction", F.when(F.col("probability") >= 0.5, 1).otherwise(0)))
    # Both sides are a single row.
    row = metrics.crossJoin(exact_auc(scored, "y", "probability").select(round_half_even(F.col("roc_auc"), 4).alias("roc_auc"))).select(
        as_of_literal(ctx.as_of).alias("as_of"),
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
        (F.col("fn") + F.col("tp")).alias("positives"),
        *QUALITY_COLUMNS[3:],
    )
    ctx.store.append_run(QUALITY_HISTORY, row, run_id(ctx.as_of))
    return quality_history(ctx).where(F.col("as_of") == as_of_literal(ctx.as_of))


def quality_history(ctx: JobContext) -> DataFrame:
    """One row for each refresh whose model was tested."""
    return ctx.store.read_history(QUALITY_HISTORY).select(*QUALITY_COLUMNS)


def model_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the deployed model; fails when none was trained."""
    return model_quality(JobContext.open(spark, source_dir))
