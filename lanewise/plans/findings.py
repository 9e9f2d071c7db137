"""Key metrics behind a report's written summary, computed so that the summary stays in sync with the data."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from lanewise.functions.columns import explode_records, build_struct
from lanewise.functions.numbers import percent_change, round_half_even
from lanewise.operators.totals import sum_by_key, union_by_name
from lanewise.plans import kpis, tallies
from lanewise.plans.failures import BANK_TRANSFER
from lanewise.plans.report import aggregate_by_dimensions
from lanewise.schema import LANE_COLUMNS
from lanewise.sources.workspace import materialize

# Number of corridors with the highest drop-off in which payout methods are compared with bank transfer.
NUM_WORST_CORRIDORS = 3


def compute_key_findings(facts: DataFrame, min_percent: int = 1) -> DataFrame:
    """Summarize transfer size trends, drop-off and failures as ``finding``, ``subject`` and ``value`` rows.

    A corridor or payout method is compared only if it has at least ``min_percent`` of all transfers, so that
    a rare misspelt label is never ranked worst. Findings with insufficient data, such as a trend with too
    little history, are omitted.
    """
    totals = materialize(aggregate_by_dimensions(kpis.add_measures(facts)))
    transfer_count = totals.agg(F.sum("transactions")).first()[0] or 0
    has_min_volume = f"100 * transactions >= {min_percent * transfer_count}"
    trend_view, dropoff_view, size_view = (
        replace(view, condition=f"({view.condition}) AND {has_min_volume}")
        for view in (kpis.TREND, kpis.DROPOFF, kpis.TRANSFER_SIZE)
    )
    min_max_rows = (
        _find_min_max_rows(view, totals)
        for view in (trend_view, dropoff_view, size_view)
    )
    worst_corridors = replace(dropoff_view, top=NUM_WORST_CORRIDORS).of_tallies(totals)
    eligible_methods = sum_by_key(totals, ["payout_method"], ["transactions"]).filter(
        has_min_volume
    )
    failure_ratios = _compute_failure_rate_ratios(
        totals.join(worst_corridors, "corridor", "semi"), eligible_methods
    )
    return union_by_name(
        _compute_overall_changes(totals),
        *min_max_rows,
        failure_ratios,
        _compute_recoverable_amounts(totals),
    ).dropna()


def _compute_failure_rate_ratios(totals: DataFrame, methods: DataFrame) -> DataFrame:
    """Compute the ratio of each method's failure rate to that of bank transfer in the same corridor."""
    lanes = sum_by_key(totals, LANE_COLUMNS, ["transactions", "failed"]).withColumn(
        "rate", expr("failed / transactions")
    )
    is_bank = col("payout_method") == BANK_TRANSFER
    bank_rate = F.max(when(is_bank, col("rate"))).over(Window.partitionBy("corridor"))
    return (
        lanes.withColumn("value", round_half_even(try_divide("rate", bank_rate), 1))
        .join(methods.filter(~is_bank), "payout_method", "semi")
        .select(
            lit("failure_times_bank").alias("finding"),
            concat_ws(" by ", *LANE_COLUMNS).alias("subject"),
            "value",
        )
    )


def _compute_recoverable_amounts(totals: DataFrame) -> DataFrame:
    """Return the estimated monthly recoverable amount for each of the highest-risk lanes, plus their total."""
    top_lanes = kpis.TOP_RISK.of_tallies(totals).withColumn(
        "lane", concat_ws(" by ", *LANE_COLUMNS)
    )
    return (
        top_lanes.rollup("lane")
        .agg(F.sum("est_recoverable_monthly_usd").alias("value"))
        .selectExpr(
            "'recoverable_monthly_usd' AS finding",
            "coalesce(lane, 'top lanes together') AS subject",
            "value",
        )
    )


def _compute_overall_changes(totals: DataFrame) -> DataFrame:
    """Compute the overall period-over-period percent change in paid value, paid count and ATV."""
    period_values = {
        "paid_value_change_pct": (col("value_prior_usd"), col("value_last_usd")),
        "paid_count_change_pct": (col("count_prior"), col("count_last")),
        "atv_change_pct": (tallies.prior_mean(), tallies.last_mean()),
    }
    findings = (
        build_struct(
            finding=name,
            subject="all",
            value=round_half_even(percent_change(prior, last), 1),
        )
        for name, (prior, last) in period_values.items()
    )
    return sum_by_key(totals, [], tallies.PERIOD_MEASURES).select(
        explode_records(findings)
    )


def _find_min_max_rows(view: kpis.KpiView, totals: DataFrame) -> DataFrame:
    """Return the rows of a single-dimension view with the min and max sort metric, breaking ties by lowest label."""
    value = col(view.sort_by)
    subject = col(*view.labels)
    findings = (
        min_by(
            build_struct(
                finding=f"{prefix}_{view.sort_by}", subject=subject, value=value
            ),
            struct(sort_key, subject),
        )
        for prefix, sort_key in (("lowest", value), ("highest", -value))
    )
    return view.of_tallies(totals).agg(explode_records(findings))
