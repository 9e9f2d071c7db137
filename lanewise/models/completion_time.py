"""Predict a transfer's completion time from features available at initiation."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, percentile, rint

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

# Added to every duration to avoid log(0).
_ONE_SECOND_IN_HOURS = 1 / 3600
_PRIOR_WEIGHT = 3.0


def train(facts: DataFrame) -> TrainingResult:
    """Fit a log-duration regression on transfers before the holdout period, and score the holdout set.

    Durations vary multiplicatively, so the target is log-transformed. Each feature combination is labelled
    with its median, which minimises absolute error and is robust to outliers.
    """
    hours = col("time_to_completion_hours")
    train_df, holdout_df = split_by_time(facts.filter(hours >= 0))
    # Quantise to thousandths to reduce cardinality, so the exact median needs little memory.
    log_thousandths = rint(log(hours + _ONE_SECOND_IN_HOURS) * 1000).try_cast("bigint")
    aggregated_df = (
        with_features(train_df)
        .groupBy(*FEATURES)
        .agg(
            (percentile(log_thousandths, 0.5, col("weight")) / 1000).alias("label"),
            F.sum("weight").alias("weight"),
        )
        .dropna(subset="label")
    )
    # Two pseudo-observations with different durations keep the fit well defined when there is no history.
    weak_prior = [{"label": 0.0, "weight": 0.01}, {"label": 3.0, "weight": 0.01}]
    aggregated_df = union_by_name(
        aggregated_df,
        create_small_dataframe(
            facts.sparkSession, weak_prior, "label double, weight double"
        ),
    )
    model = fit_linear_model(
        aggregated_df,
        LinearRegression(solver="l-bfgs", maxIter=MAX_STEPS, tol=1e-4),
        _PRIOR_WEIGHT,
    )
    return TrainingResult(
        model,
        score(model, holdout_df).select(
            ID_COLUMN, hours.alias("actual_hours"), "predicted_hours"
        ),
    )


def score(model: PipelineModel, transfers: DataFrame) -> DataFrame:
    """Add ``predicted_hours``."""
    scored = model.transform(with_features(transfers)).withColumn(
        "predicted_hours", F.round(exp("prediction"), 3)
    )
    return scored.drop(*FEATURES, "features", "prediction")


def quality(predictions: DataFrame) -> DataFrame:
    """Return a single row of error metrics for the scored transfers."""
    return predictions.selectExpr(
        "count(*) AS transfers",
        "avg(abs(predicted_hours - actual_hours)) AS mean_absolute_error_hours",
        "avg(int(actual_hours BETWEEN predicted_hours / 2 AND predicted_hours * 2)) AS within_factor_two",
    )
