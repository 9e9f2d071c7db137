"""Train, save and apply the per-transfer models."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lanewise.errors import InputError, OutputError, explained_as
from lanewise.models import completion_time, failure_risk
from lanewise.schema import ID_COLUMN
from lanewise.sources.files import Location
from lanewise.sources.inputs import REPORTING_COLUMNS, read_facts
from lanewise.sources.outputs import require_no_path_overlap, write_parquet

logger = logging.getLogger(__name__)

MODELS = {"failure-risk": failure_risk, "completion-time": completion_time}
KNOWN_AT_INITIATION = (
    "corridor",
    "payout_method",
    "delivery_speed_label",
    "amount_usd",
    "initiated_at",
)


def train_model(
    spark: SparkSession, kind: str, facts_path: str, output: str
) -> DataFrame:
    """Train a model and write ``model``, ``predictions`` and ``quality`` to a new folder.

    Returns the predictions for the held-out transfers. An existing model is never overwritten.
    """
    require_no_path_overlap(spark, output, facts_path)
    if Location(spark, f"{output}/model").exists():
        raise OutputError(f"'{output}' already holds a model; choose another path")
    required_cols = (ID_COLUMN, *REPORTING_COLUMNS, "time_to_completion_hours")
    training_result = MODELS[kind].train(
        read_facts(spark, facts_path, required=required_cols, allow_empty=True)
    )
    predictions_df = write_parquet(training_result.predictions, f"{output}/predictions")
    metrics_df = write_parquet(
        MODELS[kind].quality(predictions_df), f"{output}/quality"
    )
    with explained_as(OutputError, f"'{output}' cannot be written"):
        training_result.model.save(f"{output}/model")
    logger.info(
        "Saved the %s model to %s; on held-out transfers: %s",
        kind,
        output,
        metrics_df.first().asDict(),
    )
    return predictions_df


def score_transfers(
    spark: SparkSession, kind: str, trained_path: str, facts_path: str, output: str
) -> DataFrame:
    """Score transfers with the model saved by :func:`train_model` at ``trained_path`` and write the result."""
    require_no_path_overlap(spark, output, facts_path, trained_path)
    model = load_model(spark, trained_path)
    transfers_df = read_facts(spark, facts_path, required=KNOWN_AT_INITIATION)
    return write_parquet(MODELS[kind].score(model, transfers_df), output)


def load_model(spark: SparkSession, trained_path: str) -> PipelineModel:
    """Load a model saved by :func:`train_model`."""
    path = f"{trained_path}/model"
    if not Location(spark, path).exists():
        raise InputError(f"'{trained_path}' holds no model")
    with explained_as(InputError, f"no model can be read from '{trained_path}'"):
        return PipelineModel.load(path)
