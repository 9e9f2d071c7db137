"""Anomaly detection for transfers that deviate from their lane or sender baseline.

Each transfer gets five signals, all on a z-score scale:

``lane_amount``    its amount relative to the lane's typical amount
``sender_amount``  its amount relative to the sender's other transfers, adjusted for their lanes
``duration``       its time to completion relative to the lane's typical time
``hour``           how rare its hour of initiation is in the lane
``lifecycle``      how rare its status and set of stage timestamps are in the lane
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    when,
)

from lanewise.functions.columns import build_struct
from lanewise.functions.numbers import round_half_even
from lanewise.operators.group_summary import with_group_summary
from lanewise.schema import ID_COLUMN, LANE_COLUMNS, STAGE_TIME_COLUMNS
from lanewise.sources.workspace import materialize

SIGNALS = ("lane_amount", "sender_amount", "duration", "hour", "lifecycle")
# Minimum sample sizes for a baseline: values per lane, and other transfers per sender.
MIN_LANE_VALUES, MIN_SENDER_TRANSFERS = 20, 3
# Floor on the log-scale spread, so that a lane of identical amounts does not flag every different amount.
MIN_LOG_SPREAD = 0.1

_IQR_PER_STDDEV = 1.349
_CONTEXT_COLUMNS = (
    ID_COLUMN,
    "sender_id",
    *LANE_COLUMNS,
    "status",
    "initiated_at",
    "amount_usd",
    "time_to_completion_hours",
)


def rank_by_anomaly_score(facts: DataFrame, min_score: float = 3.5) -> DataFrame:
    """Sort all transfers by descending anomaly score; ``is_unusual`` flags scores of at least ``min_score``."""
    return (
        compute_anomaly_scores(facts)
        .withColumn("is_unusual", col("score") >= min_score)
        .orderBy(desc("score"), ID_COLUMN)
    )


def compute_anomaly_scores(facts: DataFrame) -> DataFrame:
    """Compute each transfer's signals, their L2 norm (``score``) and the strongest signal's name (``reason``)."""
    transfers = _extract_features(facts)
    lane_baselines = materialize(
        transfers.groupBy("lane").agg(
            _robust_baseline("log_amount").alias("amounts"),
            _robust_baseline("log_hours").alias("hours"),
        )
    )
    rarity_scores = materialize(_compute_rarity_scores(transfers))
    lane_signals = (
        transfers.join(lane_baselines, "lane")
        .join(rarity_scores, ["lane", "hour_of_day", "pattern"])
        .select(
            *_CONTEXT_COLUMNS,
            expr("(log_amount - amounts.centre) / amounts.spread AS lane_amount"),
            expr("(log_hours - hours.centre) / hours.spread AS duration"),
            "hour",
            "lifecycle",
        )
    )
    magnitudes = {
        name: round_half_even(coalesce(F.abs(name), lit(0.0)), 3) for name in SIGNALS
    }
    strongest_signal = greatest(
        *(build_struct(strength=col(name), reason=name) for name in SIGNALS)
    )
    return (
        _with_sender_signal(lane_signals)
        .withColumns(magnitudes)
        .select(
            *_CONTEXT_COLUMNS,
            round_half_even(sqrt(sum(col(name) ** 2 for name in SIGNALS)), 3).alias(
                "score"
            ),
            strongest_signal["reason"].alias("reason"),
            *(col(name).alias(f"{name}_signal") for name in SIGNALS),
        )
    )


def _extract_features(facts: DataFrame) -> DataFrame:
    lifecycle_pattern = concat_ws(
        "/",
        "status",
        "timestamps_consistent",
        "amount_is_valid",
        col("time_to_completion_hours") < 0,
        *(col(name).isNotNull() for name in STAGE_TIME_COLUMNS),
    )
    return facts.select(
        *_CONTEXT_COLUMNS,
        concat_ws(" by ", *LANE_COLUMNS).alias("lane"),
        expr("if(amount_is_valid, ln(amount_usd), NULL) AS log_amount"),
        expr("ln(time_to_completion_hours) AS log_hours"),
        expr("coalesce(hour(initiated_at), -1) AS hour_of_day"),
        lifecycle_pattern.alias("pattern"),
    )


def _robust_baseline(column: str) -> Column:
    """Return the median and an IQR-based spread, both of which are robust to outliers."""
    quartiles = percentile_approx(column, [0.25, 0.5, 0.75])
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(MIN_LOG_SPREAD)
    )
    return when(
        count(column) >= MIN_LANE_VALUES,
        build_struct(centre=quartiles[1], spread=spread),
    )


def _compute_rarity_scores(transfers: DataFrame) -> DataFrame:
    """Score each lane's hours and patterns as the z-score whose density matches their frequency, relative to the mode."""
    scores = (
        transfers.groupBy("lane", "hour_of_day", "pattern").count().repartition("lane")
    )
    for signal, category in (("hour", "hour_of_day"), ("lifecycle", "pattern")):
        scores = scores.withColumn(
            signal, F.sum("count").over(Window.partitionBy("lane", category))
        )
        max_count = F.max(signal).over(Window.partitionBy("lane"))
        scores = scores.withColumn(signal, sqrt(2 * log(max_count / col(signal))))
    return scores.drop("count")


def _with_sender_signal(transfers: DataFrame) -> DataFrame:
    """Add ``sender_amount``, which compares each lane-adjusted amount with the sender's leave-one-out mean.

    Most senders have few transfers, so their variance is pooled with the lane's, which is 1 on this scale.
    """
    z_score = col("lane_amount")
    moments = {
        "n": z_score.isNotNull().cast("int"),
        "total": z_score,
        "squares": z_score * z_score,
    }
    with_moments = with_group_summary(
        transfers,
        "sender_id",
        spread_by=ID_COLUMN,
        summaries={name: (F.sum, value) for name, value in moments.items()},
    )
    other_count = when(col("n") > MIN_SENDER_TRANSFERS, col("n") - 1)
    mean = (col("total") - z_score) / other_count
    sum_squared_deviations = (
        col("squares") - z_score * z_score - other_count * mean * mean
    )
    variance = (sum_squared_deviations + MIN_SENDER_TRANSFERS) / (
        other_count - 1 + MIN_SENDER_TRANSFERS
    )
    return with_moments.withColumn(
        "sender_amount", (z_score - mean) / sqrt(variance * (1 + 1 / other_count))
    )
