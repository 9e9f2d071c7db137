"""Streaming payout totals per corridor and day, with late events aggregated separately."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, min_by, struct, when

from lanewise.functions.lifecycle import corridor
from lanewise.functions.times import day_of, hours
from lanewise.plans.cleaning import drop_missing_ids, parse_columns
from lanewise.schema import ID_COLUMN
from lanewise.streaming.runner import CATCH_UP_TRIGGER, LogStream, TriggerConfig
from lanewise.streaming.state import AggregationSpec, to_decimal_usd, maintain_totals

LATE_AFTER_HOURS = 24

_GROUP_KEY = ("corridor", "completed_date")


def total_payouts(
    spark: SparkSession,
    log_path: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain on-time and late payouts per corridor and day in ``totals`` and return that table.

    Each transfer counts once, using its completion event with the lowest ``event_seq``, even if it arrives last.
    """
    stream = LogStream(spark, log_path, output, pace)
    spec = AggregationSpec(
        [ID_COLUMN], _GROUP_KEY, _first_completion, _measures, _metrics
    )
    return maintain_totals(stream, _select_completed_events(stream.rows), spec)


def _select_completed_events(events: DataFrame) -> DataFrame:
    return (
        parse_columns(drop_missing_ids(events))
        .filter("status = 'completed' AND completed_at IS NOT NULL")
        .select(
            ID_COLUMN,
            "event_seq",
            corridor().alias("corridor"),
            day_of("completed_at").alias("completed_date"),
            (col("received_at") - col("completed_at") > hours(LATE_AFTER_HOURS)).alias(
                "is_late"
            ),
            expr("if(amount_is_valid, amount_usd, 0) AS valid_usd"),
        )
    )


def _first_completion() -> Column:
    return min_by(struct(*_GROUP_KEY, "is_late", "valid_usd"), "event_seq")


def _measures() -> dict[str, Column]:
    is_late = col("is_late")
    amount = to_decimal_usd(col("valid_usd"))
    return {
        "late_payouts": is_late.cast("int"),
        "paid_usd": when(~is_late, amount),
        "late_usd": when(is_late, amount),
    }


def _metrics() -> dict[str, Column]:
    return {
        "payouts": expr("items - late_payouts"),
        "late_payouts": col("late_payouts"),
        "paid_usd": col("paid_usd").cast("double"),
        "late_usd": col("late_usd").cast("double"),
    }
