"""Drop-off, failure and value KPIs per lane, maintained incrementally as stored transfers are updated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, try_divide, when

from lanewise.functions.lifecycle import is_paid, progress_sort_key
from lanewise.plans.cleaning import (
    RANKING_COLUMNS,
    enrich,
    drop_missing_ids,
    parse_columns,
)
from lanewise.schema import ID_COLUMN, LANE_COLUMNS
from lanewise.sources.inputs import REPORTING_COLUMNS, read_facts
from lanewise.sources.outputs import require_no_path_overlap
from lanewise.streaming.runner import CATCH_UP_TRIGGER, LogStream, TriggerConfig
from lanewise.streaming.state import AggregationSpec, to_decimal_usd, maintain_totals


def track_lanes(
    spark: SparkSession,
    facts_path: str,
    log_path: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Bootstrap from a stored fact table, stream its update log, and maintain per-lane KPIs in ``totals``."""
    require_no_path_overlap(spark, output, facts_path)
    stream = LogStream(spark, log_path, output, pace)

    def load_initial_states() -> DataFrame:
        facts = read_facts(
            spark,
            facts_path,
            required=(ID_COLUMN, "status", *REPORTING_COLUMNS),
            allow_empty=True,
        )
        # A stored row has no event_seq, so any update with at least the same lifecycle progress replaces it.
        return _select_transfer_states(
            facts.withColumn("event_seq", lit(None).cast("bigint"))
        )

    states = _select_transfer_states(
        enrich(parse_columns(drop_missing_ids(stream.rows)))
    ).union(stream.starting_rows(load_initial_states))
    return maintain_totals(
        stream,
        states,
        AggregationSpec(
            [ID_COLUMN], LANE_COLUMNS, _most_advanced_state, _measures, _metrics
        ),
    )


def _select_transfer_states(facts: DataFrame) -> DataFrame:
    paid_amount = when(is_paid(), col("amount_usd")).alias("paid_amount")
    return facts.select(
        ID_COLUMN,
        *RANKING_COLUMNS,
        "event_seq",
        *LANE_COLUMNS,
        "is_failed",
        "is_dropped_off",
        paid_amount
    )


def _most_advanced_state() -> Column:
    return max_by(
        struct(*LANE_COLUMNS, "is_failed", "is_dropped_off", "paid_amount"),
        struct(progress_sort_key(), "event_seq"),
    )


def _measures() -> dict[str, Column]:
    return {
        "failed": col("is_failed").cast("int"),
        "dropped_off": col("is_dropped_off").cast("int"),
        "paid_count": col("paid_amount").isNotNull().cast("int"),
        "paid_usd": to_decimal_usd(col("paid_amount")),
    }


def _metrics() -> dict[str, Column]:
    return {
        "transactions": col("items"),
        "failed": col("failed"),
        "dropped_off": col("dropped_off"),
        "paid_count": col("paid_count"),
        "atv_usd": try_divide(col("paid_usd").cast("double"), "paid_count"),
    }
