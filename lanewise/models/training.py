"""Shared training utilities for the per-transfer models: a time-based holdout and features known at initiation.

All features are categorical, so training rows are pre-aggregated by feature combination. The optimizer
then iterates over a small set of weighted rows instead of repeatedly scanning the transfers.
"""

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from lanewise.functions.times import days
from lanewise.sources.workspace import materialize

logger = logging.getLogger(__name__)

HOLD_OUT_DAYS = 14
RECENT_DAYS = 30
MAX_STEPS = 100

_FEATURE_EXPRESSIONS = {
    "x_corridor": "corridor",
    "x_method": "lower(payout_method)",
    "x_lane": "concat(corridor, ' by ', lower(payout_method))",
    "x_speed": "lower(delivery_speed_label)",
    "x_quarter_of_day": "string(hour(initiated_at) div 6)",
    "x_size": "coalesce(string(floor(log10(amount_usd))), 'none')",
}
FEATURES = tuple(_FEATURE_EXPRESSIONS)

_NUM_HASH_BUCKETS = 2**15
_CELLS_PER_TASK = 250_000


class TrainingResult(NamedTuple):
    """A fitted model and its predictions for the held-out transfers."""

    model: PipelineModel
    predictions: DataFrame


def with_features(facts: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns, which use only data available when a transfer is initiated."""
    return facts.withColumns(
        {name: expr(expression) for name, expression in _FEATURE_EXPRESSIONS.items()}
    )


def split_by_time(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into a training set and a holdout of the last 14 days; recent training rows get double ``weight``."""
    cutoff = df.agg(F.max("initiated_at") - days(HOLD_OUT_DAYS)).scalar()
    initiated_at = col("initiated_at")
    train_df = df.filter(initiated_at < cutoff).withColumn(
        "weight", _recency_weight(cutoff - initiated_at)
    )
    return train_df, df.filter(initiated_at >= cutoff)


def fit_linear_model(
    train_df: DataFrame, estimator: Predictor, prior_weight: float
) -> PipelineModel:
    """Fit a linear model to pre-aggregated rows of ``FEATURES``, ``label`` and ``weight``.

    The ridge penalty is equivalent to a fixed sample weight, so a high-volume lane gets its own estimate
    while a sparse or unseen lane shrinks toward that of its corridor and payout method. Partitioning and
    row order depend only on the data, which makes the fit reproducible.
    """
    train_df = materialize(train_df)
    row_count, total_weight = train_df.agg(count("*"), F.sum("weight")).first()
    partitioned = train_df.repartition(
        row_count // _CELLS_PER_TASK + 1, *FEATURES
    ).sortWithinPartitions(*train_df.columns)
    estimator.setParams(
        weightCol="weight", regParam=prior_weight / total_weight, standardization=False
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASH_BUCKETS
    )
    model = Pipeline(stages=[hasher, estimator]).fit(partitioned)
    linear_model = model.stages[-1]
    if linear_model.summary.totalIterations >= estimator.getMaxIter():
        logger.warning("The fit had not settled after %d steps", estimator.getMaxIter())
    # The summary references the session, which Spark 4.1 cannot serialize once any query has used an Observation.
    linear_model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model


def _recency_weight(age: Column) -> Column:
    return when(age <= days(RECENT_DAYS), 2).otherwise(1)
