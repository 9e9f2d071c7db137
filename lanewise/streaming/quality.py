"""Hourly data quality metrics for the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, lit

from lanewise.functions.lifecycle import has_out_of_order_timestamps
from lanewise.functions.times import floor_to_interval
from lanewise.operators.totals import sum_by_key, union_by_name
from lanewise.plans.cleaning import parse_columns
from lanewise.schema import ID_COLUMN, LABEL_COLUMNS, UNKNOWN
from lanewise.streaming.runner import CATCH_UP_TRIGGER, LogStream, TriggerConfig
from lanewise.streaming.state import write_snapshot


def watch_quality(
    spark: SparkSession,
    log_path: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain hourly defect counts in the ``counters`` table and return that table.

    The counts are additive, so the table itself is the only state required.
    """
    stream = LogStream(spark, log_path, output, pace)
    table = stream.table("counters")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        counts = (
            union_by_name(batch_df, table.read(version - 1))
            if version > 1
            else batch_df
        )
        write_snapshot(
            table,
            version,
            sum_by_key(counts, ["hour_start"], batch_df.drop("hour_start").columns),
        )

    stream.run(_compute_defect_measures(stream.rows), process_batch)
    return table.read()


def _compute_defect_measures(events: DataFrame) -> DataFrame:
    """Return the hour received and the counter increments for each event, including duplicates."""
    conditions = {
        "rows_in": lit(True),
        "missing_ids": col(ID_COLUMN).isNull(),
        "bad_amounts": ~col("amount_is_valid"),
        "missing_initiated_at": col("initiated_at").isNull(),
        "unknown_labels": array_contains(array(*LABEL_COLUMNS), UNKNOWN),
        "out_of_order": has_out_of_order_timestamps(),
    }
    measures = (
        condition.cast("int").alias(name) for name, condition in conditions.items()
    )
    return parse_columns(events).select(
        floor_to_interval("received_at", 60).alias("hour_start"), *measures
    )
