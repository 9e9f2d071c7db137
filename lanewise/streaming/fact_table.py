"""Incremental updates to the fact table from the event stream."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.plans.cleaning import build_facts
from lanewise.schema import ID_COLUMN
from lanewise.streaming.runner import CATCH_UP_TRIGGER, LogStream, TriggerConfig
from lanewise.streaming.state import upsert_batch


def maintain_facts(
    spark: SparkSession,
    log_path: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert each transfer's most advanced lifecycle event into the ``facts`` table and return that table.

    Runs the same aggregation as the batch load, as a stream. Each micro-batch writes only the transfers it contains.
    The directory is valid input for any job that reads facts.
    """
    stream = LogStream(spark, log_path, output, pace)
    table = stream.table("facts", [ID_COLUMN])
    stream.run(
        build_facts(stream.rows),
        lambda batch_df, version: upsert_batch(table, version, batch_df),
    )
    return table.read()
