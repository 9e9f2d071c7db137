"""Attribution of the change in paid value between the last two 30-day periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    least,
    lit,
    row_number,
    try_divide,
)

from lanewise.functions.lifecycle import is_paid
from lanewise.functions.numbers import round_half_even
from lanewise.plans.tallies import (
    last_mean,
    lost_value,
    aggregate_period_measures,
    prior_mean,
)
from lanewise.schema import LANE_COLUMNS, UNKNOWN


def size_and_count_effects(facts: DataFrame) -> DataFrame:
    """Decompose each corridor's change in paid value into transfer size and transfer count effects."""
    prior_atv, last_atv = _comparable_means()
    return aggregate_period_measures(facts.filter(is_paid()), ["corridor"]).select(
        "corridor",
        "count_prior",
        "count_last",
        "value_prior_usd",
        "value_last_usd",
        ((last_atv - prior_atv) * col("count_last")).alias("size_effect_usd"),
        ((col("count_last") - col("count_prior")) * prior_atv).alias(
            "count_effect_usd"
        ),
    )


def decompose_atv_change(facts: DataFrame) -> DataFrame:
    """Decompose the change in overall ATV into within-lane effects and mix effects (shifts in lane share)."""
    lanes_df = aggregate_period_measures(
        facts.filter(is_paid()).fillna(UNKNOWN, subset=["payout_method"]), LANE_COLUMNS
    )
    global_window = Window.partitionBy()
    global_totals = {
        "all_prior": F.sum("count_prior").over(global_window),
        "all_last": F.sum("count_last").over(global_window),
        "all_prior_usd": F.sum("value_prior_usd").over(global_window),
    }
    prior_atv, last_atv = _comparable_means()
    share_prior = expr("count_prior / all_prior")
    share_last = expr("count_last / all_last")
    overall_prior_atv = expr("all_prior_usd / all_prior")
    return (
        lanes_df.withColumns(global_totals)
        .filter("all_prior > 0 AND all_last > 0")
        .select(
            *LANE_COLUMNS,
            share_prior.alias("share_prior"),
            share_last.alias("share_last"),
            (share_last * (last_atv - prior_atv)).alias("within_effect_usd"),
            ((share_last - share_prior) * (prior_atv - overall_prior_atv)).alias(
                "mix_effect_usd"
            ),
        )
    )


def compute_amount_distribution(
    facts: DataFrame, band_usd: int = 50, top_band_usd: int = 2500
) -> DataFrame:
    """Compute a histogram of paid amounts for each payout method in both periods."""
    band_start = floor(least("amount_usd", lit(top_band_usd)) / band_usd) * band_usd
    banded_df = facts.filter(is_paid()).withColumn(
        "band_from_usd", band_start.cast("int")
    )
    group_keys = ["payout_method", "band_from_usd"]
    method_window = Window.partitionBy("payout_method")
    return (
        aggregate_period_measures(banded_df, group_keys)
        .dropna(subset=group_keys)
        .select(
            *group_keys,
            "count_prior",
            "count_last",
            try_divide("count_prior", F.sum("count_prior").over(method_window)).alias(
                "share_prior"
            ),
            try_divide("count_last", F.sum("count_last").over(method_window)).alias(
                "share_last"
            ),
        )
    )


def rank_by_recoverable_amount(facts: DataFrame) -> DataFrame:
    """Rank lanes by the monthly amount recoverable at their prior ATV, with cumulative totals."""
    estimate_column = "est_recoverable_monthly_usd"
    lanes_df = (
        aggregate_period_measures(facts.filter(is_paid()), LANE_COLUMNS)
        .dropna(subset=list(LANE_COLUMNS))
        .withColumn(estimate_column, round_half_even(lost_value()))
        .filter(col(estimate_column) > 0)
    )
    rank_window = Window.orderBy(desc(estimate_column), *LANE_COLUMNS)
    running_total = F.sum(estimate_column).over(rank_window)
    return lanes_df.select(
        row_number().over(rank_window).alias("position"),
        *LANE_COLUMNS,
        estimate_column,
        running_total.alias("cumulative_usd"),
        (running_total / F.sum(estimate_column).over(Window.partitionBy())).alias(
            "cumulative_share"
        ),
    )


def _comparable_means() -> tuple[Column, Column]:
    """Return the prior and last ATV. An empty period falls back to the other's ATV, so its size effect is zero."""
    return coalesce(prior_mean(), last_mean()), coalesce(last_mean(), prior_mean())
