"""Churn scoring: probability of churn per member, risk grade and the grade summary."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens.functions.numeric import round_half_even
from telcolens.operators.metrics import score_column
from telcolens.plans.churn.features import ALL_FEATURES, churn_base, churn_features
from telcolens.plans.churn.train import _exists, deployed_model_path
from telcolens.plans.context import JobContext

PREDICTION_SNAPSHOT = "churn_prediction_snapshot"
SUMMARY_SNAPSHOT = "churn_prediction_summary_snapshot"

# Risk grades by unrounded churn probability, highest first.
DANGER_FROM, WARNING_FROM = 0.7, 0.4
GRADES = ("DANGER", "WARNING", "SAFE")


class ModelMissing(FileNotFoundError):
    """The deployed churn model has not been trained and saved yet."""


def risk_grade(score) -> F.Column:
    return F.when(score >= DANGER_FROM, "DANGER").when(score >= WARNING_FROM, "WARNING").otherwise("SAFE")


def grade(scores: DataFrame, score: str = "score") -> DataFrame:
    """member_id, churn_score (4 dp, half-even) and risk_grade (from the unrounded score)."""
    s = F.col(score)
    return scores.select("member_id", round_half_even(s, 4).alias("churn_score"), risk_grade(s).alias("risk_grade"))


def risk_summary(grades: DataFrame) -> DataFrame:
    """Exactly three rows in grade order: count and share of members per grade."""
    spark = grades.sparkSession
    fixed = spark.createDataFrame([(i + 1, g) for i, g in enumerate(GRADES)], "order int, risk_grade string")
    counts = grades.groupBy("risk_grade").agg(F.count(F.lit(1)).alias("count"))
    # Both sides have at most three rows.
    joined = fixed.join(counts, "risk_grade", "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    total = F.sum(count).over(Window.partitionBy())
    pct = F.coalesce(round_half_even(F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double")), 2), F.lit(0.0))
    return joined.select("order", "risk_grade", count.alias("count"), pct.alias("percentage")).orderBy("order")


def load_deployed_model(ctx: JobContext) -> PipelineModel:
    path = deployed_model_path(ctx)
    if not _exists(ctx, path):
        raise ModelMissing(f"no deployed churn model at {path}; run the churn training job first")
    return PipelineModel.load(path)


def check_feature_columns(df: DataFrame) -> None:
    missing = [c for c in ALL_FEATURES if c not in df.columns]
    if missing:
        raise ValueError(f"feature columns missing for churn scoring: {', '.join(missing)}")


def score_members(ctx: JobContext, features: DataFrame | None = None) -> DataFrame:
    """Grades of every feature-base member under the deployed model."""
    model = load_deployed_model(ctx)
    features = features if features is not None else churn_features(churn_base(ctx))
    check_feature_columns(features)
    scored = model.transform(features).select("member_id", score_column("probability").alias("score"))
    return grade(scored)


def refresh_predictions(ctx: JobContext, grades: DataFrame) -> DataFrame:
    """Replace the prediction and summary snapshots; returns the prediction snapshot."""
    predictions = ctx.refresh(PREDICTION_SNAPSHOT, grades, key="member_id")
    ctx.refresh(SUMMARY_SNAPSHOT, risk_summary(predictions))
    return predictions


def lookup_prediction(predictions: DataFrame, member_id: int) -> DataFrame:
    return predictions.where(F.col("member_id") == F.lit(member_id).cast("bigint"))


def churn_scoring_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score with the deployed model; fails when none was trained."""
    ctx = JobContext.open(spark, source_dir)
    return refresh_predictions(ctx, score_members(ctx))
