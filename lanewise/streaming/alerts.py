"""Alerts for corridors with a high failure rate over a 24-hour sliding window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, struct, window

from lanewise.functions.lifecycle import corridor
from lanewise.plans.cleaning import drop_missing_ids, parse_columns
from lanewise.schema import FINAL_STATUSES, ID_COLUMN
from lanewise.streaming.runner import CATCH_UP_TRIGGER, LogStream, TriggerConfig
from lanewise.streaming.state import AggregationSpec, maintain_totals

WINDOW_LENGTH, WINDOW_STEP = "24 hours", "6 hours"
MIN_FINISHED = 10
ALERT_THRESHOLD_PERCENT = 40

_GROUP_KEY = ("window_start", "corridor")


def watch_failures(
    spark: SparkSession,
    log_path: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain finished and failed transfer counts per corridor and sliding window in ``totals``, with an alert flag.

    The counts are exact: transfers are deduplicated per window and corridor, so retries count once.
    """
    stream = LogStream(spark, log_path, output, pace)
    spec = AggregationSpec(
        [*_GROUP_KEY, ID_COLUMN], _GROUP_KEY, _any_failure, _measures, _metrics
    )
    return maintain_totals(stream, _select_final_events(stream.rows), spec)


def _select_final_events(events: DataFrame) -> DataFrame:
    return (
        parse_columns(drop_missing_ids(events))
        .filter(col("status").isin(*FINAL_STATUSES))
        .select(
            ID_COLUMN,
            "received_at",
            corridor().alias("corridor"),
            expr("status = 'failed' AS has_failed"),
        )
        .withColumn(
            "window_start", window("received_at", WINDOW_LENGTH, WINDOW_STEP)["start"]
        )
        .drop("received_at")
    )


def _any_failure() -> Column:
    return struct(*_GROUP_KEY, bool_or("has_failed").alias("has_failed"))


def _measures() -> dict[str, Column]:
    return {"failed": col("has_failed").cast("int")}


def _metrics() -> dict[str, Column]:
    finished, failed = col("items"), col("failed")
    is_alert = (finished >= MIN_FINISHED) & (
        failed * 100 >= finished * ALERT_THRESHOLD_PERCENT
    )
    return {"finished": finished, "failed": failed, "is_alert": is_alert}
