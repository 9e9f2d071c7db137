"""Forecast each corridor's daily paid value one week ahead.

Small corridors have too few transfers to model individually, so the forecast is top-down. The daily total across
corridors is the expected transfer count for that weekday, times the typical amount, times the fraction expected to
complete by the end of the week. The total is then allocated to corridors by historical share.

All history is used, with weekly exponential decay. Amounts are not capped, but the estimates are robust to one-off
outliers: the typical amount is a median of daily means, and corridor shares are based on geometric means.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    expr,
    floor,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    try_divide,
    when,
)

from lanewise.functions.lifecycle import is_paid
from lanewise.functions.numbers import sum_where
from lanewise.functions.times import day_of
from lanewise.operators.totals import sum_by_key
from lanewise.sources.workspace import materialize

DAYS_PER_WEEK = 7
# Decay factors: each week's weight relative to the next. The overall level is estimated from many transfers and
# can adapt quickly; corridor shares, weekday seasonality and completion delays are noisy and need slower decay.
LEVEL_DECAY, PART_DECAY = 0.3, 0.8


def backtest_week(facts: DataFrame) -> DataFrame:
    """Forecast the latest week for each corridor from earlier weeks, and return forecasts alongside actuals."""
    daily_df = materialize(_aggregate_daily_transfers(facts))
    first_day = lit(
        daily_df.agg(date_sub(F.max("day"), DAYS_PER_WEEK - 1)).first()[0]
    ).cast("date")
    daily_df = daily_df.withColumn("offset", datediff("day", first_day))
    actuals = (
        daily_df.filter("offset >= 0")
        .groupBy("corridor", "offset")
        .agg(F.sum("usd").alias("actual_usd"))
    )
    return (
        _forecast_by_corridor(daily_df.filter("offset < 0"))
        .join(actuals, ["corridor", "offset"], "left")
        .select(
            "corridor",
            date_add(first_day, "offset").alias("day"),
            "actual_usd",
            "forecast_usd",
        )
        .fillna(0.0)
    )


def _aggregate_daily_transfers(facts: DataFrame) -> DataFrame:
    """Aggregate paid transfers by corridor, day and days to completion (capped at one week)."""
    days_taken = datediff(day_of("completed_at"), "initiated_date")
    return (
        facts.filter(is_paid() & col("initiated_date").isNotNull())
        .groupBy(
            "corridor",
            col("initiated_date").alias("day"),
            when(days_taken >= 0, least(days_taken, lit(DAYS_PER_WEEK))).alias(
                "days_taken"
            ),
        )
        .agg(
            count("*").alias("transfers"),
            F.sum("amount_usd").alias("usd"),
            expr("sum(ln(amount_usd)) AS logs"),
        )
    )


def _apply_weekly_decay(metric: str, decay: float) -> Column:
    return col(metric) * F.pow(lit(decay), floor((-1 - col("offset")) / DAYS_PER_WEEK))


def _forecast_by_corridor(history: DataFrame) -> DataFrame:
    """Return ``forecast_usd`` per corridor and ``offset`` (0 to 6), given daily aggregates with negative offsets."""
    transfers, log_amount_sum = (
        F.sum(_apply_weekly_decay(metric, PART_DECAY))
        for metric in ("transfers", "logs")
    )
    corridor_weights = history.groupBy("corridor").agg(
        (transfers * exp(try_divide(log_amount_sum, transfers))).alias("part")
    )
    daily_paid_usd = [
        usd * rate
        for usd, rate in zip(
            _forecast_daily_totals(history),
            _estimate_in_week_completion_rates(history),
            strict=True,
        )
    ]
    return (
        corridor_weights.withColumn(
            "share", try_divide("part", corridor_weights.agg(F.sum("part")).scalar())
        )
        .select("*", posexplode(lit(daily_paid_usd)).alias("offset", "overall_usd"))
        .withColumn("forecast_usd", expr("round(greatest(share * overall_usd, 0), 2)"))
    )


def _forecast_daily_totals(history: DataFrame) -> list[float]:
    """Forecast the total value initiated across all corridors on each day of the coming week."""
    weekday_sums = (
        sum_where(
            pmod("offset", DAYS_PER_WEEK) == day,
            _apply_weekly_decay("transfers", PART_DECAY),
        )
        for day in range(DAYS_PER_WEEK)
    )
    decayed_transfers = _apply_weekly_decay("transfers", LEVEL_DECAY)
    min_offset, weekday_counts, recent_transfers, median_usd = (
        sum_by_key(history, ["offset"], ["transfers", "usd"])
        .agg(
            F.min("offset"),
            array(*weekday_sums),
            F.sum(decayed_transfers),
            percentile(expr("usd / transfers"), 0.5, ceil(decayed_transfers * 1000)),
        )
        .first()
    )
    if not recent_transfers:
        return [0.0] * DAYS_PER_WEEK

    def sum_decay_weights(day: int, decay: float) -> float:
        """Sum the decay weights of every occurrence of this weekday in the history, including days with no transfers."""
        return (1 - decay ** ((day - min_offset) // DAYS_PER_WEEK)) / (1 - decay)

    weights = [sum_decay_weights(day, PART_DECAY) for day in range(DAYS_PER_WEEK)]
    weekday_means = [
        (
            weekday_counts[day] / weights[day]
            if weights[day]
            else sum(weekday_counts) / sum(weights)
        )
        for day in range(DAYS_PER_WEEK)
    ]
    level = recent_transfers / sum(
        weekday_means[day] * sum_decay_weights(day, LEVEL_DECAY)
        for day in range(DAYS_PER_WEEK)
    )
    return [level * transfers * median_usd for transfers in weekday_means]


def _estimate_in_week_completion_rates(history: DataFrame) -> list[float]:
    """Estimate the fraction of each forecast day's transfers that will complete by the end of the week."""
    days_taken = col("days_taken")
    transfers = _apply_weekly_decay("transfers", PART_DECAY)
    total_with_duration = sum_where(days_taken.isNotNull(), transfers)
    rates = (
        try_divide(
            sum_where(days_taken < DAYS_PER_WEEK - day, transfers), total_with_duration
        )
        for day in range(DAYS_PER_WEEK)
    )
    return list(history.agg(*(coalesce(rate, lit(1.0)) for rate in rates)).first())
