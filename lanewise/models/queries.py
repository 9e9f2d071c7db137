"""Named queries that run the models against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs.modelling import train_model
from lanewise.models import forecast, segments, unusual
from lanewise.sources.tables import FACTS, read_table, table_path
from lanewise.sources.workspace import new_scratch_path


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probabilities for the last two weeks of transfers, training on earlier transfers."""
    return train_model(
        spark,
        "failure-risk",
        table_path(data_dir, FACTS),
        new_scratch_path(spark, "model"),
    )


def completion_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict completion times for the last two weeks of transfers, training on earlier transfers."""
    return train_model(
        spark,
        "completion-time",
        table_path(data_dir, FACTS),
        new_scratch_path(spark, "model"),
    )


def corridor_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corridor's forecast and actual daily paid value for the latest week."""
    return forecast.backtest_week(read_table(spark, data_dir, FACTS))


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into four segments by transfer frequency, mean amount and failure rate."""
    return segments.segment_senders(read_table(spark, data_dir, FACTS))


def unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transfers by how anomalous their amount, timing or lifecycle is for their lane or sender."""
    return unusual.rank_by_anomaly_score(read_table(spark, data_dir, FACTS))
