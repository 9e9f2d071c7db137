"""Standard KPI views of a fact table: drop-off, transfer size, failures, speed, trend and problem lanes.

Each view is defined once, as a :class:`KpiView` over aggregated measures. The functions below compute one view;
:mod:`lanewise.plans.report` computes several in a single pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, lit, when

from lanewise.functions.columns import (
    deduplicate_column_names,
    alias_columns,
    explode_records,
    build_struct,
)
from lanewise.functions.numbers import percent, percent_change, round_half_even
from lanewise.operators.totals import sum_by_key
from lanewise.plans import tallies
from lanewise.schema import LANE_COLUMNS, UNKNOWN

HEATMAP_METHODS = ("bank_transfer", "cash_pickup", "mobile_wallet", UNKNOWN)
NUM_TOP_LANES = 3


@dataclass(frozen=True)
class KpiView:
    """Definition of a KPI table with one row per combination of non-null ``labels`` that meets ``condition``.

    ``figures`` derives the metric columns from each group's aggregated measures. Rows are sorted by the
    ``sort_by`` metric, then by their labels, and limited to ``top`` rows if set.
    """

    name: str
    labels: tuple[str, ...]
    figures: Callable[[], dict[str, Column]]
    sort_by: str
    descending: bool = False
    condition: str = "true"
    top: int | None = None

    def of(self, facts: DataFrame) -> DataFrame:
        """Compute the sorted view from a fact table."""
        return self.of_tallies(add_measures(facts))

    def of_tallies(self, measures: DataFrame) -> DataFrame:
        """Compute the sorted view from row-level or pre-aggregated measures."""
        totals = sum_by_key(
            measures.dropna(subset=list(self.labels)), self.labels, tallies.ALL_MEASURES
        )
        metrics = totals.filter(self.condition).select(
            *self.labels, *alias_columns(self.figures())
        )
        sorted_metrics = metrics.orderBy(
            (desc if self.descending else asc)(self.sort_by), *self.labels
        )
        return sorted_metrics if self.top is None else sorted_metrics.limit(self.top)


def add_measures(facts: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Add outcome and period measures. Periods end at ``anchor``, by default the latest paid row's timestamp."""
    anchor = tallies.latest_paid_time(facts) if anchor is None else anchor
    return tallies.add_period_measures(tallies.add_outcome_measures(facts), anchor)


def headline_figures() -> dict[str, Column]:
    """Return the summary metrics shown at the top of the dashboard."""
    return {
        "total_transactions": col("transactions"),
        "completed": col("completed"),
        "completed_pct": percent("completed", "transactions"),
        "failed": col("failed"),
        "failed_pct": _failure_rate(),
        "atv_usd": _atv(),
    }


def _failure_rate() -> Column:
    return percent("failed", "transactions")


def _atv() -> Column:
    return round_half_even(tallies.mean_amount(), 2)


def _atv_change() -> Column:
    return percent_change(tallies.prior_mean(), tallies.last_mean())


def _dropoff_metrics() -> dict[str, Column]:
    return {
        "total_transactions": col("transactions"),
        "dropped_off": col("dropped_off"),
        "dropoff_rate_pct": percent("dropped_off", "transactions"),
    }


def _transfer_size_metrics() -> dict[str, Column]:
    return {"completed_count": col("paid_count"), "atv_usd": _atv()}


def _failure_metrics() -> dict[str, Column]:
    return {
        "total": col("transactions"),
        "failed": col("failed"),
        "failure_rate_pct": _failure_rate(),
    }


def _speed_metrics() -> dict[str, Column]:
    return {
        "failure_rate_pct": _failure_rate(),
        "atv_usd": _atv(),
        "count": col("transactions"),
    }


def _trend_metrics() -> dict[str, Column]:
    return {
        "atv_prior_30d": round_half_even(tallies.prior_mean(), 2),
        "atv_last_30d": round_half_even(tallies.last_mean(), 2),
        "atv_change_pct": round_half_even(_atv_change(), 1),
    }


def _risk_metrics() -> dict[str, Column]:
    """Return risk metrics, weighting ATV decline by all initiated transfers so failures do not lower the weight."""
    atv_change = _atv_change()
    failure_rate = _failure_rate()
    zero = lit(0.0)
    return {
        "volume": col("count_last"),
        "atv_change_pct": round_half_even(atv_change, 1),
        "failure_rate_pct": failure_rate,
        "risk_score": round_half_even(
            greatest(-atv_change, zero) * col("total_last") * (1 + failure_rate / 100)
        ),
        "est_recoverable_monthly_usd": round_half_even(
            greatest(tallies.lost_value(), zero)
        ),
    }


_PAID_IN_BOTH_PERIODS = tallies.PAID_IN_BOTH_PERIODS

SUMMARY = KpiView("summary", (), headline_figures, "total_transactions")
DROPOFF = KpiView(
    "dropoff", ("corridor",), _dropoff_metrics, "dropoff_rate_pct", descending=True
)
TRANSFER_SIZE = KpiView(
    "atv",
    ("payout_method",),
    _transfer_size_metrics,
    "atv_usd",
    condition="paid_count > 0",
)
FAILURES = KpiView(
    "failure", LANE_COLUMNS, _failure_metrics, "failure_rate_pct", descending=True
)
SPEED = KpiView(
    "speed",
    ("delivery_speed_label",),
    _speed_metrics,
    "failure_rate_pct",
    descending=True,
)
TREND = KpiView(
    "trend",
    ("corridor",),
    _trend_metrics,
    "atv_change_pct",
    condition=_PAID_IN_BOTH_PERIODS,
)
RISK = KpiView(
    "problems",
    LANE_COLUMNS,
    _risk_metrics,
    "risk_score",
    descending=True,
    condition=_PAID_IN_BOTH_PERIODS,
)
TOP_RISK = replace(RISK, top=NUM_TOP_LANES)


def dropoff_by_corridor(facts: DataFrame) -> DataFrame:
    """Return the percentage of each corridor's transfers that never completed, highest first."""
    return DROPOFF.of(facts)


def atv_by_payout_method(facts: DataFrame) -> DataFrame:
    """Return the mean paid amount per payout method, lowest first."""
    return TRANSFER_SIZE.of(facts)


def failure_by_lane(facts: DataFrame) -> DataFrame:
    """Return the failure rate per lane, highest first."""
    return FAILURES.of(facts)


def speed_comparison(facts: DataFrame) -> DataFrame:
    """Return the failure rate and mean paid amount per delivery speed."""
    return SPEED.of(facts)


def atv_trend(facts: DataFrame) -> DataFrame:
    """Compare each corridor's mean paid amount in the last 30 days of data with the prior 30, largest drop first."""
    return TREND.of_tallies(
        tallies.add_outcome_measures(tallies.filter_to_periods(facts))
    )


def problem_areas(facts: DataFrame, top: int | None = None) -> DataFrame:
    """Rank lanes by revenue risk, with the monthly amount recoverable if ATV returned to its prior level."""
    return replace(RISK, top=top).of(facts)


def unpivot_trend_by_period(trend: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Unpivot :func:`atv_trend` to one row per ``scope``, corridor and period, for grouped bar charts."""
    periods = (
        build_struct(period="Prior 30 days", atv_usd=col("atv_prior_30d")),
        build_struct(period="Last 30 days", atv_usd=col("atv_last_30d")),
    )
    return trend.select(*scope, "corridor", explode_records(periods))


def pivot_failure_rates(
    failures: DataFrame, methods: Sequence[str] = HEATMAP_METHODS
) -> DataFrame:
    """Pivot :func:`failure_by_lane` to corridor rows and payout method columns; lanes without traffic are null.

    If method names differ only in case, the later columns are suffixed with their position.
    """
    rate = col("failure_rate_pct")
    method = col("payout_method")
    pivoted = failures.groupBy("corridor").agg(
        *(F.max(when(method == name, rate)) for name in methods)
    )
    return pivoted.toDF(
        *deduplicate_column_names(["corridor", *methods], exact=HEATMAP_METHODS)
    )


def build_kpi_cube(
    facts: DataFrame, dimensions: Sequence[str] = (*LANE_COLUMNS, "status")
) -> DataFrame:
    """Compute counts and ATV for every combination of the dimensions; a null dimension marks a subtotal.

    The facts are pre-aggregated at the finest grain, so only those few rows are expanded for each grouping set.
    """
    measure_columns = tallies.OUTCOME_MEASURES
    base_totals = tallies.aggregate_outcome_measures(
        facts.fillna(UNKNOWN, subset=list(dimensions)), dimensions
    )
    cube = base_totals.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in measure_columns)
    )
    return cube.withColumn("atv_usd", tallies.mean_amount()).drop("paid_usd")


def build_daily_lane_summary(facts: DataFrame) -> DataFrame:
    """Aggregate counts and paid value by initiation date and lane, for time-series charts."""
    return tallies.aggregate_outcome_measures(
        facts, ["initiated_date", *LANE_COLUMNS]
    ).drop("dropped_off")
