"""Predict a transfer's failure probability from features available at initiation."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from lanewise.models.training import (
    FEATURES,
    MAX_STEPS,
    TrainingResult,
    fit_linear_model,
    split_by_time,
    with_features,
)
from lanewise.operators.totals import union_by_name
from lanewise.schema import ID_COLUMN
from lanewise.sources.workspace import create_small_dataframe

_PRIOR_WEIGHT = 20.0
_DECIMALS = 4


def train(facts: DataFrame) -> TrainingResult:
    """Fit a logistic regression on finished transfers before the holdout period, and score the holdout set."""
    train_df, holdout_df = split_by_time(facts.filter("is_completed OR is_failed"))
    aggregated_df = (
        with_features(train_df)
        .groupBy(*FEATURES, col("is_failed").cast("double").alias("label"))
        .agg(F.sum("weight").alias("weight"))
    )
    # One pseudo-observation per class keeps the fit well defined when either or both classes are missing.
    uniform_prior = [{"label": 0.0, "weight": 1}, {"label": 1.0, "weight": 1}]
    aggregated_df = union_by_name(
        aggregated_df,
        create_small_dataframe(
            facts.sparkSession, uniform_prior, "label double, weight bigint"
        ),
    )
    model = fit_linear_model(
        aggregated_df,
        LogisticRegression(family="binomial", maxIter=MAX_STEPS, tol=1e-5),
        _PRIOR_WEIGHT,
    )
    return TrainingResult(
        model,
        score(model, holdout_df).select(ID_COLUMN, "is_failed", "failure_probability"),
    )


def score(model: PipelineModel, transfers: DataFrame) -> DataFrame:
    """Add ``failure_probability``, clipped to lie strictly between 0 and 1."""
    epsilon = 10.0**-_DECIMALS
    probability = F.round(vector_to_array(col("probability"))[1], _DECIMALS)
    return (
        model.transform(with_features(transfers))
        .withColumn(
            "failure_probability",
            greatest(least(probability, lit(1 - epsilon)), lit(epsilon)),
        )
        .drop(*FEATURES, "features", "rawPrediction", "probability", "prediction")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC and calibration metrics for the scored transfers.

    Probabilities have four decimal places, so the AUC is computed exactly from at most 10,000 buckets.
    """
    buckets = predictions.groupBy("failure_probability").agg(
        expr("count_if(is_failed) AS failed"),
        expr("count_if(NOT is_failed) AS succeeded"),
    )
    ranked_lower = (
        F.sum("succeeded").over(Window.orderBy("failure_probability"))
        - col("succeeded") / 2
    )
    return buckets.withColumn("ranked_lower", ranked_lower).selectExpr(
        "coalesce(sum(failed + succeeded), 0) AS transfers",
        "try_divide(sum(failed * ranked_lower), double(sum(failed)) * sum(succeeded)) AS area_under_roc",
        "sum(failure_probability * (failed + succeeded)) / sum(failed + succeeded) AS mean_probability",
        "sum(failed) / sum(failed + succeeded) AS failed_share",
    )
