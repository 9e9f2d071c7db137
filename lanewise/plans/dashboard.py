"""Dashboard datasets: filter options, and metrics for every saved selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from lanewise.functions.columns import alias_columns, explode_records, build_struct
from lanewise.functions.lifecycle import is_paid
from lanewise.operators.totals import sum_by_key, union_by_name
from lanewise.plans import kpis, tallies
from lanewise.plans.report import build_long_report
from lanewise.plans.selections import join_matching_selections
from lanewise.schema import LANE_COLUMNS
from lanewise.sources.workspace import materialize

FACETS = ("corridor", "payout_method", "status")
# Fallback bounds of the amount slider, in US dollars, when the table has no valid amount.
DEFAULT_AMOUNT_RANGE = (0.0, 2500.0)
DASHBOARD_VIEWS = (
    kpis.SUMMARY,
    kpis.DROPOFF,
    kpis.TRANSFER_SIZE,
    kpis.FAILURES,
    kpis.SPEED,
    kpis.TREND,
    kpis.TOP_RISK,
)


def get_facet_values(facts: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Return the distinct non-null values of each facet, numbered in alphabetical order."""
    combinations = facts.select(*facets).distinct()
    values = (
        combinations.unpivot([], list(facets), "facet", "value").dropna().distinct()
    )
    return values.withColumn(
        "position", row_number().over(Window.partitionBy("facet").orderBy("value"))
    )


def get_facet_bounds(facts: DataFrame) -> DataFrame:
    """Return one row with the bounds of the date and amount filters."""
    min_amount, max_amount = _valid_amount_range()
    return facts.agg(
        F.min("initiated_at").cast("date").alias("min_date"),
        F.max("initiated_at").cast("date").alias("max_date"),
        min_amount.alias("min_amount_usd"),
        max_amount.alias("max_amount_usd"),
        greatest(max_amount, lit(1.0)).alias("slider_max_usd"),
    )


def compute_default_view_metrics(facts: DataFrame) -> DataFrame:
    """Compute headline metrics for the whole table (``all``) and for the dashboard's default filters (``default``).

    By default every label is selected and the slider spans the valid amounts, which silently excludes rows
    with a null label or an amount outside that range.
    """
    min_amount, max_amount = _valid_amount_range()
    default_filters = build_struct(
        least=min_amount,
        most=max_amount,
        methods=count("payout_method"),
        statuses=count("status"),
    )
    matches_defaults = expr(
        """(payout_method IS NOT NULL OR opening.methods = 0)
           AND (status IS NOT NULL OR opening.statuses = 0)
           AND (amount_usd IS NULL OR amount_usd BETWEEN opening.least AND opening.most)"""
    )
    measures = tallies.add_outcome_measures(facts).withColumn(
        "opening", facts.agg(default_filters).scalar()
    )

    def sum_measures(scope: str, condition: Column) -> Column:
        sums = {
            name: F.sum(when(condition, col(name))) for name in tallies.OUTCOME_MEASURES
        }
        return build_struct(scope=scope, **sums)

    scope_aggs = [
        sum_measures("all", lit(True)),
        sum_measures("default", col("passes")),
    ]
    totals = (
        measures.withColumn("passes", matches_defaults)
        .agg(explode_records(scope_aggs))
        .fillna(0)
    )
    return totals.select("scope", *alias_columns(kpis.headline_figures()))


def selection_headlines(facts: DataFrame, saved: DataFrame) -> DataFrame:
    """Compute headline metrics for every saved selection, including those that match no rows."""
    matched_totals = tallies.aggregate_outcome_measures(
        join_matching_selections(facts, saved), ["filter_id"]
    )
    totals = sum_by_key(
        union_by_name(matched_totals, saved.select("filter_id")),
        ["filter_id"],
        tallies.OUTCOME_MEASURES,
    )
    return totals.select("filter_id", *alias_columns(kpis.headline_figures()))


def selection_trends(facts: DataFrame, saved: DataFrame) -> DataFrame:
    """Compute the 30-day trend for every saved selection, with its end timestamp as ``anchor_at``."""
    return _build_view_per_selection(facts.filter(is_paid()), saved, kpis.TREND)


def selection_problem_areas(
    facts: DataFrame, saved: DataFrame, top: int = kpis.NUM_TOP_LANES
) -> DataFrame:
    """Return the ``top`` lanes by risk score for every saved selection."""
    lanes = _build_view_per_selection(facts, saved, kpis.RISK).drop("anchor_at")
    risk_window = Window.partitionBy("filter_id").orderBy(
        desc("risk_score"), *kpis.RISK.labels
    )
    ranked = lanes.select(
        "filter_id",
        row_number().over(risk_window).alias("position"),
        *lanes.columns[1:]
    )
    return ranked.filter(col("position") <= top)


def selection_reports(facts: DataFrame, saved: DataFrame) -> DataFrame:
    """Compute all dashboard metrics for every saved selection in two scans of the fact table."""
    return build_long_report(
        _add_measures_per_selection(facts, saved), DASHBOARD_VIEWS, scope=["filter_id"]
    )


def aggregate_lanes_by_selection(facts: DataFrame, saved: DataFrame) -> DataFrame:
    """Sum the measures per lane for every saved selection that matches at least one row."""
    return sum_by_key(
        _add_measures_per_selection(facts, saved),
        ["filter_id", *LANE_COLUMNS],
        tallies.ALL_MEASURES,
    )


def build_selection_trend_bars(lane_totals: DataFrame) -> DataFrame:
    """Compute each selection's ATV per corridor and period from :func:`aggregate_lanes_by_selection` output."""
    return kpis.unpivot_trend_by_period(
        _aggregate_view(lane_totals, kpis.TREND, ["filter_id"]), scope=["filter_id"]
    )


def build_selection_heatmaps(lane_totals: DataFrame) -> DataFrame:
    """Build each selection's dense grid of failure rates from :func:`aggregate_lanes_by_selection` output.

    The grid crosses every corridor with every payout method in the selection's rows; a pair with no rows is null.
    """
    lanes = _aggregate_view(lane_totals, kpis.FAILURES, ["filter_id"])
    rates_by_method = map_from_entries(
        collect_list(struct("payout_method", "failure_rate_pct"))
    )
    methods = lanes.groupBy("filter_id").agg(
        collect_set("payout_method").alias("methods")
    )
    return (
        lanes.groupBy("filter_id", "corridor")
        .agg(rates_by_method.alias("rates"))
        .join(methods, "filter_id")
        .withColumn("payout_method", explode("methods"))
        .select(
            "filter_id",
            *LANE_COLUMNS,
            try_element_at("rates", "payout_method").alias("failure_rate_pct")
        )
    )


def _valid_amount_range() -> tuple[Column, Column]:
    valid_amount = when(col("amount_is_valid"), col("amount_usd"))
    default_min, default_max = map(lit, DEFAULT_AMOUNT_RANGE)
    return coalesce(F.min(valid_amount), default_min), coalesce(
        F.max(valid_amount), default_max
    )


def _add_measures_per_selection(facts: DataFrame, saved: DataFrame) -> DataFrame:
    """Add measures to each selection's matching rows; its periods end at its latest matching paid row."""
    paid = join_matching_selections(facts.filter(is_paid()), saved)
    anchors = paid.groupBy("filter_id").agg(F.max("initiated_at").alias("anchor_at"))
    anchored_selections = materialize(saved.join(anchors, "filter_id", "left"))
    return kpis.add_measures(
        join_matching_selections(facts, anchored_selections), col("anchor_at")
    )


def _build_view_per_selection(
    facts: DataFrame, saved: DataFrame, view: kpis.KpiView
) -> DataFrame:
    return _aggregate_view(
        _add_measures_per_selection(facts, saved), view, ["filter_id", "anchor_at"]
    )


def _aggregate_view(
    measures: DataFrame, view: kpis.KpiView, scope: Sequence[str]
) -> DataFrame:
    keys = [*scope, *view.labels]
    totals = sum_by_key(measures.dropna(subset=keys), keys, tallies.ALL_MEASURES)
    return totals.filter(view.condition).select(*keys, *alias_columns(view.figures()))
