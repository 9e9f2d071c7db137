"""Average transaction value (ATV) trends. Windows run over daily or monthly aggregates per corridor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from lanewise.functions.cells import is_valid_amount
from lanewise.functions.lifecycle import is_paid
from lanewise.functions.numbers import FLOAT_TOLERANCE, percent_change
from lanewise.functions.times import month_of
from lanewise.operators.totals import union_by_name
from lanewise.plans.tallies import PERIOD_DAYS, aggregate_outcome_measures


def compute_monthly_atv(*fact_tables: DataFrame) -> DataFrame:
    """Compute each corridor's monthly ATV and month-over-month change across the given fact tables.

    Amounts are revalidated against the valid range because legacy tables flag every amount as valid.
    """
    required_columns = ("corridor", "initiated_at", "is_completed", "amount_usd")
    monthly_df = (
        union_by_name(*(facts.select(*required_columns) for facts in fact_tables))
        .dropna()
        .filter(col("is_completed") & is_valid_amount(col("amount_usd")))
        .groupBy("corridor", month_of("initiated_at").alias("month"))
        .agg(count("*").alias("completed_count"), avg("amount_usd").alias("atv_usd"))
    )
    month_window = Window.partitionBy("corridor").orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    lagged_df = monthly_df.withColumn(
        "previous_atv_usd", when(is_consecutive, lag("atv_usd").over(month_window))
    )
    return lagged_df.withColumn(
        "atv_change_pct", percent_change(col("previous_atv_usd"), col("atv_usd"))
    )


def compute_rolling_atv(facts: DataFrame) -> DataFrame:
    """Compare rolling 30-day ATV with the prior 30 days for each corridor and date with a paid transfer."""
    date_window = Window.partitionBy("corridor").orderBy(unix_date("initiated_date"))
    last_window = date_window.rangeBetween(1 - PERIOD_DAYS, 0)
    prior_window = date_window.rangeBetween(1 - 2 * PERIOD_DAYS, -PERIOD_DAYS)
    rolling_df = _aggregate_daily_paid(facts).select(
        "corridor",
        "initiated_date",
        F.sum("paid_count").over(last_window).alias("count_last"),
        coalesce(F.sum("paid_count").over(prior_window), lit(0)).alias("count_prior"),
        (
            F.sum("paid_usd").over(last_window) / F.sum("paid_count").over(last_window)
        ).alias("atv_last_30d"),
        (
            F.sum("paid_usd").over(prior_window)
            / F.sum("paid_count").over(prior_window)
        ).alias("atv_prior_30d"),
    )
    return rolling_df.withColumn(
        "atv_change_pct", percent_change(col("atv_prior_30d"), col("atv_last_30d"))
    )


def detect_change_points(facts: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the change point in each corridor's paid amounts, with at least ``min_days`` of data on each side.

    Minimizing the within-segment sum of squares is equivalent to maximizing the difference in means weighted
    by segment size, so cumulative sums over daily totals are enough to find the best split.
    """
    date_window = Window.partitionBy("corridor").orderBy("initiated_date")
    segment_windows = {
        "before": date_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": date_window.orderBy(desc("initiated_date")).rowsBetween(
            Window.unboundedPreceding, 0
        ),
    }
    splits_df = _aggregate_daily_paid(facts)
    for segment, window in segment_windows.items():
        splits_df = splits_df.withColumns(
            {
                f"days_{segment}": count("*").over(window),
                f"count_{segment}": F.sum("paid_count").over(window),
                f"atv_{segment}_usd": F.sum("paid_usd").over(window)
                / F.sum("paid_count").over(window),
            }
        )
    split_score = expr("""abs(atv_after_usd - atv_before_usd)
           * sqrt(double(count_before) * count_after) / (count_before + count_after)""")
    score_gap = F.max(split_score).over(Window.partitionBy("corridor")) - split_score
    metric_columns = ("count_before", "count_after", "atv_before_usd", "atv_after_usd")
    return (
        splits_df.filter(least("days_before", "days_after") >= min_days)
        .withColumn("is_best", score_gap <= FLOAT_TOLERANCE * F.abs("atv_before_usd"))
        .filter("is_best")
        .groupBy("corridor")
        .agg(
            F.min(
                struct(col("initiated_date").alias("change_date"), *metric_columns)
            ).alias("earliest")
        )
        .select("corridor", "earliest.*")
    )


def _aggregate_daily_paid(facts: DataFrame) -> DataFrame:
    return aggregate_outcome_measures(
        facts.filter(is_paid()), ["corridor", "initiated_date"]
    )
