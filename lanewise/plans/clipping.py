"""Sigma-clipped lane averages that are robust to a few very large but valid transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, sqrt, try_divide

from lanewise.functions.lifecycle import is_paid
from lanewise.schema import LANE_COLUMNS
from lanewise.sources.workspace import materialize


def compute_sigma_clipped_atv(
    facts: DataFrame, sigma: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each lane's ATV before and after iteratively removing amounts beyond ``sigma`` standard deviations.

    A lane's retained amounts always form a range, so the state between iterations is one row per lane.
    The facts are read once and reduced to a count per lane and amount; each iteration aggregates those
    counts for the lanes that still have outliers.
    """
    paid = facts.filter(is_paid()).dropna(subset=list(LANE_COLUMNS))
    amount_counts = materialize(
        paid.groupBy(*LANE_COLUMNS, "amount_usd").agg(F.count("*").alias("copies"))
    )
    unclipped_stats = amount_counts.groupBy(*LANE_COLUMNS).agg(
        F.sum("copies").alias("paid_count"),
        expr("sum(amount_usd * copies) / sum(copies) AS atv_usd"),
    )
    initial_bounds = unclipped_stats.selectExpr(
        "*",
        "0 AS rounds",
        "atv_usd AS centre",
        "double('-inf') AS low",
        "double('inf') AS high",
    )
    lane_stats = materialize(
        _compute_clipped_stats(amount_counts, materialize(initial_bounds))
    )

    mean = col("clipped_atv_usd")
    threshold = col("deviation") * sigma
    has_outliers = expr("least < most") & (
        greatest(mean - col("least"), col("most") - mean) > threshold
    )
    next_bounds = {
        "rounds": col("rounds") + 1,
        "centre": mean,
        "low": greatest("least", mean - threshold),
        "high": least("most", mean + threshold),
    }
    for _ in range(max_iterations):
        unconverged = lane_stats.filter(has_outliers)
        if unconverged.isEmpty():
            break
        clipped_stats = _compute_clipped_stats(
            amount_counts, unconverged.withColumns(next_bounds)
        )
        lane_stats = materialize(
            lane_stats.filter(~has_outliers).unionByName(clipped_stats)
        )
    return lane_stats.select(
        *LANE_COLUMNS,
        "paid_count",
        "atv_usd",
        "kept_count",
        "clipped_atv_usd",
        "rounds"
    )


def _compute_clipped_stats(amount_counts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each lane's amounts from ``low`` to ``high``.

    Amounts are shifted by ``centre``, a value near the mean, to avoid catastrophic cancellation in the variance.
    """
    count = F.sum("copies")
    shifted_sum = expr("sum((amount_usd - centre) * copies)")
    sum_squares = expr("sum((amount_usd - centre) * (amount_usd - centre) * copies)")
    variance = greatest(
        try_divide(sum_squares - shifted_sum * shifted_sum / count, count - 1), lit(0.0)
    )
    return (
        amount_counts.join(bounds, list(LANE_COLUMNS))
        .filter("amount_usd BETWEEN low AND high")
        .groupBy(*LANE_COLUMNS, "paid_count", "atv_usd", "rounds", "centre")
        .agg(
            count.alias("kept_count"),
            (col("centre") + shifted_sum / count).alias("clipped_atv_usd"),
            sqrt(variance).alias("deviation"),
            F.min("amount_usd").alias("least"),
            F.max("amount_usd").alias("most"),
        )
        .drop("centre")
    )
