"""Delivery metrics: lifecycle funnel, completion and dwell times, SLA compliance and in-flight balances."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lead,
    sequence,
    try_divide,
)

from lanewise.functions.columns import explode_records, build_struct
from lanewise.functions.lifecycle import is_paid
from lanewise.functions.times import day_of, hours_between, month_of
from lanewise.operators.best_row import min_row_per_key
from lanewise.operators.order_statistics import exact_percentiles
from lanewise.operators.totals import sum_by_key
from lanewise.schema import LANE_COLUMNS, STAGE_TIME_COLUMNS, STAGES

# Names of the steps between consecutive stage timestamps.
LIFECYCLE_STEPS = ("authorization", "dispatch", "payout")


def compute_funnel(facts: DataFrame) -> DataFrame:
    """Compute reached and failed counts per lane and stage, with the conversion rate from the previous stage."""
    furthest_stage = expr("""CASE WHEN lifecycle_stage = 'completed' THEN 3
                WHEN lifecycle_stage = 'failed_in_transit' OR status = 'in_transit' THEN 2
                WHEN lifecycle_stage = 'failed_authorized' OR status = 'authorized' THEN 1
                ELSE 0 END""")
    reached_counts = [
        expr(f"count_if(furthest >= {index})") for index in range(len(STAGES))
    ]
    stage_records = (
        build_struct(
            stage=stage,
            reached=reached_counts[index],
            failed_here=expr(f"count_if(is_failed AND furthest = {index})"),
            conversion=(
                try_divide(reached_counts[index], reached_counts[index - 1])
                if index
                else None
            ),
        )
        for index, stage in enumerate(STAGES)
    )
    transfers = facts.dropna(subset=list(LANE_COLUMNS)).withColumn(
        "furthest", furthest_stage
    )
    return transfers.groupBy(*LANE_COLUMNS).agg(explode_records(stage_records))


def compute_completion_times(facts: DataFrame) -> DataFrame:
    """Compute exact completion time statistics per lane. Negative durations are counted but otherwise excluded."""
    durations = facts.selectExpr(
        *LANE_COLUMNS, "time_to_completion_hours AS value"
    ).dropna()
    valid_duration = expr("if(value >= 0, value, NULL)")
    summary_stats = durations.groupBy(*LANE_COLUMNS).agg(
        expr("count_if(value < 0) AS negative_count"),
        count(valid_duration).alias("timed_count"),
        avg(valid_duration).alias("mean_hours"),
        F.max(valid_duration).alias("max_hours"),
    )
    percentile_levels = {"median_hours": 50, "p90_hours": 90, "p99_hours": 99}
    percentiles = exact_percentiles(
        durations.filter("value >= 0"), LANE_COLUMNS, percentile_levels
    )
    return summary_stats.join(percentiles, list(LANE_COLUMNS), "left").select(
        *LANE_COLUMNS,
        "negative_count",
        "timed_count",
        "mean_hours",
        *percentile_levels,
        "max_hours",
    )


def compute_dwell_times(facts: DataFrame) -> DataFrame:
    """Compute the mean and exact median duration per lane and lifecycle step."""
    step_records = (
        build_struct(step=step, value=hours_between(col(start), col(end)))
        for step, (start, end) in zip(
            LIFECYCLE_STEPS, pairwise(STAGE_TIME_COLUMNS), strict=True
        )
    )
    durations = (
        facts.filter("timestamps_consistent")
        .dropna(subset=list(LANE_COLUMNS))
        .select(*LANE_COLUMNS, explode_records(step_records))
        .filter("value >= 0")
    )
    keys = [*LANE_COLUMNS, "step"]
    means = durations.groupBy(*keys).agg(
        count("*").alias("transfers"), avg("value").alias("mean_hours")
    )
    return means.join(exact_percentiles(durations, keys, {"median_hours": 50}), keys)


def compute_sla_compliance(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each lane's completion times with its delivery SLA, including unused and unlisted lanes.

    Duplicate catalog entries for a lane are resolved by keeping the lowest ``lane_id``.
    """
    lane_slas = min_row_per_key(
        catalog.select(*LANE_COLUMNS, "lane_id", "promised_hours"),
        LANE_COLUMNS,
        ["lane_id"],
    )
    lane_counts = (
        facts.dropna(subset=list(LANE_COLUMNS))
        .selectExpr(
            *LANE_COLUMNS,
            "if(time_to_completion_hours >= 0, time_to_completion_hours, NULL) AS hours",
        )
        .join(lane_slas, list(LANE_COLUMNS), "left")
        .groupBy(*LANE_COLUMNS)
        .agg(
            count("*").alias("transactions"),
            count("hours").alias("timed_count"),
            expr("count_if(hours > promised_hours) AS late"),
        )
    )
    return (
        lane_counts.join(lane_slas, list(LANE_COLUMNS), "full")
        .fillna(0, subset=["transactions", "timed_count", "late"])
        .selectExpr(
            *LANE_COLUMNS,
            """CASE WHEN lane_id IS NULL THEN 'unlisted'
                    WHEN transactions = 0 THEN 'unused'
                    ELSE 'active' END AS coverage""",
            "promised_hours",
            "transactions",
            "timed_count",
            "if(promised_hours IS NULL, NULL, late) AS late_count",
        )
        .withColumn("late_share", try_divide("late_count", "timed_count"))
    )


def compute_daily_in_flight(facts: DataFrame) -> DataFrame:
    """Compute the count and value of paid transfers in flight at the end of each day with traffic.

    Each transfer is added to its corridor's running balance on its start date and subtracted on its completion
    date, so even one that spans decades needs two deltas instead of a row per day.
    """
    active_days = (
        facts.selectExpr("initiated_date AS day")
        .dropna()
        .distinct()
        .withColumn("month", month_of("day"))
    )
    months_spanned = sequence(
        month_of("since"), month_of("until"), expr("INTERVAL 1 MONTH")
    )
    return (
        _compute_in_flight_balances(facts)
        .withColumn("month", explode(months_spanned))
        .join(active_days, "month")
        .filter("day >= since AND day < until")
        .select("day", "corridor", "transfers", "in_flight_usd")
    )


def _compute_in_flight_balances(facts: DataFrame) -> DataFrame:
    """Compute each corridor's in-flight balance over the half-open date intervals ``[since, until)``."""
    intervals = (
        facts.filter(is_paid() & col("timestamps_consistent"))
        .groupBy(
            "corridor",
            day_of("initiated_at").alias("start"),
            day_of("completed_at").alias("end"),
        )
        # Cast to decimal so that even large amounts cancel out of the running balance with no rounding error.
        .agg(
            count("*").alias("transfers"),
            F.sum("amount_usd").cast("decimal(34,14)").alias("usd"),
        )
        .filter(col("start") < col("end"))
    )
    deltas = (
        build_struct(since=col("start"), transfers=col("transfers"), usd=col("usd")),
        build_struct(since=col("end"), transfers=-col("transfers"), usd=-col("usd")),
    )
    daily_deltas = sum_by_key(
        intervals.select("corridor", explode_records(deltas)),
        ["corridor", "since"],
        ["transfers", "usd"],
    )
    corridor_window = Window.partitionBy("corridor").orderBy("since")
    return daily_deltas.select(
        "corridor",
        "since",
        lead("since").over(corridor_window).alias("until"),
        F.sum("transfers").over(corridor_window).alias("transfers"),
        F.sum("usd").over(corridor_window).cast("double").alias("in_flight_usd"),
    ).filter("transfers > 0")
