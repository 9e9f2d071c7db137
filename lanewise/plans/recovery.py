"""Retry chain analysis: value lost to failed transfers and value recovered by retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from lanewise.functions.columns import build_struct
from lanewise.functions.numbers import sum_where
from lanewise.functions.times import days
from lanewise.operators.next_row import RANGE_ID, with_next_row_and_range_id
from lanewise.schema import ID_COLUMN, UNKNOWN

_ORDER_COLUMNS = ("initiated_at", ID_COLUMN)


def summarize_retry_chains(facts: DataFrame, within_days: int = 7) -> DataFrame:
    """Summarize retry chains by corridor, first payout method and outcome (``lost``, ``recovered`` or ``open``).

    A sender's next transfer in a corridor is a retry if it starts within ``within_days`` of a failed one. Rows with
    a null sender or timestamp are never linked. To handle skew, high-volume senders are split into ranges and chains
    are pre-aggregated within each range; only the two chains at a range's boundaries are merged across ranges.
    """
    is_unlinkable = expr("sender_id IS NULL OR initiated_at IS NULL")
    valid_usd = expr("if(amount_is_valid, amount_usd, NULL)")
    outcome = expr(
        "CASE WHEN is_failed THEN 'lost' WHEN is_completed THEN 'recovered' ELSE 'open' END"
    )
    attempts = facts.select(
        struct(
            "corridor", "sender_id", when(is_unlinkable, col(ID_COLUMN)).alias("alone")
        ).alias("series"),
        *_ORDER_COLUMNS,
        build_struct(
            method=coalesce("payout_method", lit(UNKNOWN)), usd=valid_usd
        ).alias("first"),
        build_struct(outcome=outcome, usd=valid_usd).alias("last"),
        lit(1).alias("attempts"),
        col("is_failed").cast("int").alias("failed_attempts"),
    )
    in_retry_window = col("next.initiated_at") <= col("initiated_at") + days(
        within_days
    )
    linked = with_next_row_and_range_id(attempts, "series", _ORDER_COLUMNS, carry=[])
    linked = linked.withColumn(
        "is_retried", (col("failed_attempts") > 0) & in_retry_window.eqNullSafe(True)
    )

    at_boundary = col("is_retried") | ((col("run") == 0) & (col(RANGE_ID) > 0))
    runs = _aggregate_retry_runs(
        linked, ["series", RANGE_ID], struct(*_ORDER_COLUMNS)
    ).filter(at_boundary | (col("failed_attempts") > 0))
    runs = runs.withColumn("place", struct(RANGE_ID, "run")).withColumn(
        "inside", when(~at_boundary, col("place"))
    )
    return (
        _aggregate_retry_runs(runs, ["series", "inside"], col("place"))
        .filter("failed_attempts > 0")
        .groupBy(
            "series.corridor",
            col("first.method").alias("payout_method"),
            "last.outcome",
        )
        .agg(
            count("*").alias("chains"),
            *(F.sum(name).alias(name) for name in ("attempts", "failed_attempts")),
            coalesce(F.sum("first.usd"), lit(0.0)).alias("intended_usd"),
            sum_where(col("last.outcome") == "recovered", col("last.usd")).alias(
                "recovered_usd"
            ),
        )
    )


def _aggregate_retry_runs(
    df: DataFrame, keys: list[str], sort_key: Column
) -> DataFrame:
    """Collapse each maximal ``run`` of rows linked by retries into one row that can be aggregated again."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("order", sort_key)
        .withColumn("run", count_if(~col("is_retried")).over(preceding_window))
        .groupBy(*keys, "run")
        .agg(
            min_by("first", "order").alias("first"),
            *(max_by(name, "order").alias(name) for name in ("last", "is_retried")),
            *(F.sum(name).alias(name) for name in ("attempts", "failed_attempts")),
        )
    )
