"""Named analytical queries over a data directory; see :mod:`lanewise.sources.tables` for its layout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise.plans import (
    arrivals,
    cleaning,
    clipping,
    confidence,
    dashboard,
    delivery,
    drilldown,
    duplicates,
    estimates,
    failures,
    findings,
    kpis,
    quality,
    recovery,
    senders,
    spellings,
    uploads,
    value_history,
    value_shift,
)
from lanewise.plans.selections import Selection, drill_through
from lanewise.sources.inputs import read_facts, restore_fact_types
from lanewise.sources.tables import (
    CATALOG,
    EVENTS,
    FACTS,
    LEGACY_FACTS,
    SELECTIONS,
    UPLOADS,
    read_table,
    table_path,
)

MID_SIZED_INSTANT_PAYOUTS = Selection(
    payout_methods=("cash_pickup", "mobile_wallet"),
    statuses=("completed", "failed"),
    start_date=date(2026, 1, 1),
    end_date=date(2026, 2, 15),
    min_amount=50.0,
    max_amount=500.0,
)


# Event log


def type_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw event into typed columns and add an amount validity flag."""
    return cleaning.parse_columns(read_table(spark, data_dir, EVENTS))


def etl_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows read, dropped, merged, flagged and written when loading the event log."""
    return quality.build_quality_report(read_table(spark, data_dir, EVENTS))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, malformed and distinct values in each required column."""
    return quality.profile_columns(read_table(spark, data_dir, EVENTS))


def out_of_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order stage timestamps, including across a missing stage."""
    return quality.find_out_of_order_timestamps(read_table(spark, data_dir, EVENTS))


def superseded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event dropped by deduplication, the event that superseded it, and the reason."""
    return duplicates.find_superseded_events(read_table(spark, data_dir, EVENTS))


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each duplicate ID for redeliveries, copies, status updates and conflicts."""
    return duplicates.audit_duplicate_ids(read_table(spark, data_dir, EVENTS))


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that differ only in case or surrounding whitespace and so double-count a transfer."""
    return spellings.find_id_variants(read_table(spark, data_dir, EVENTS))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each transfer's best known status."""
    return arrivals.build_status_periods(read_table(spark, data_dir, EVENTS))


def late_report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how far out of order events arrive."""
    return arrivals.lateness_profile(read_table(spark, data_dir, EVENTS))


def dropoff_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each day's drop-off count converges as late events arrive."""
    return arrivals.compute_dropoff_convergence(read_table(spark, data_dir, EVENTS))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transfers and senders per day and over the trailing 30 days."""
    return estimates.estimate_distinct_activity(read_table(spark, data_dir, EVENTS))


def approx_log_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent transfers and senders in the event log."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, EVENTS))


# Uploaded and stored files


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each uploaded CSV file."""
    return uploads.get_validation_results(
        uploads.inspect_uploads(read_table(spark, data_dir, UPLOADS))
    )


def read_csv_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of accepted uploads into string columns."""
    return uploads.parse_accepted_records(
        uploads.inspect_uploads(read_table(spark, data_dir, UPLOADS))
    )


def load_legacy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a legacy fact file, restoring its column types and adding the amount validity flag."""
    return read_facts(spark, table_path(data_dir, LEGACY_FACTS))


def fact_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between each derived column of the stored fact table and its source columns."""
    return quality.audit_derived_columns(read_table(spark, data_dir, FACTS))


# Standard views


def dropoff_by_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of transfers that never completed, per corridor."""
    return kpis.dropoff_by_corridor(read_table(spark, data_dir, FACTS))


def atv_by_payout_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean paid amount per payout method, in ascending order."""
    return kpis.atv_by_payout_method(read_table(spark, data_dir, FACTS))


def failure_by_corridor_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate per lane."""
    return kpis.failure_by_lane(read_table(spark, data_dir, FACTS))


def speed_failure_atv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate and mean paid amount per delivery speed."""
    return kpis.speed_comparison(read_table(spark, data_dir, FACTS))


def atv_trend_30v30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each corridor's ATV in the last 30 days of data with the prior 30 days."""
    return kpis.atv_trend(read_table(spark, data_dir, FACTS))


def problem_area_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue risk and recoverable amount per lane."""
    return kpis.problem_areas(read_table(spark, data_dir, FACTS))


def top_problem_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lanes with the highest revenue risk."""
    return kpis.problem_areas(
        read_table(spark, data_dir, FACTS), top=kpis.NUM_TOP_LANES
    )


def problem_area_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each lane's revenue risk confidence interval and probability of ranking in the top three."""
    return confidence.bootstrap_ranking_confidence(read_table(spark, data_dir, FACTS))


def atv_trend_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the 30-day trend to one row per corridor and period."""
    return kpis.unpivot_trend_by_period(atv_trend_30v30(spark, data_dir))


def failure_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot failure rates into a matrix of corridors by payout methods."""
    return kpis.pivot_failure_rates(failure_by_corridor_method(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and ATV by corridor, payout method and status, with all subtotals."""
    return kpis.build_kpi_cube(read_table(spark, data_dir, FACTS))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics for the written summary: overall change, best and worst cases, recoverable value."""
    return findings.compute_key_findings(read_table(spark, data_dir, FACTS))


# Dashboard


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the corridor, payout method and status filters."""
    return dashboard.get_facet_values(read_table(spark, data_dir, FACTS))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or whitespace variants of a more frequent label, which split a corridor or lane."""
    return spellings.find_label_variants(read_table(spark, data_dir, FACTS))


def facet_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the date and amount filters."""
    return dashboard.get_facet_bounds(read_table(spark, data_dir, FACTS))


def dashboard_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for the default dashboard view alongside those for the full table."""
    return dashboard.compute_default_view_metrics(read_table(spark, data_dir, FACTS))


def filter_transactions(
    spark: SparkSession, data_dir: str, selection: Selection = MID_SIZED_INSTANT_PAYOUTS
) -> DataFrame:
    """Return the transfers matching a selection, for drill-through or download."""
    return drill_through(read_table(spark, data_dir, FACTS), selection)


def filtered_kpi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for each saved selection."""
    return dashboard.selection_headlines(*_read_facts_and_selections(spark, data_dir))


def filtered_atv_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day trend for each saved selection."""
    return dashboard.selection_trends(*_read_facts_and_selections(spark, data_dir))


def filtered_problem_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-risk lanes for each saved selection."""
    return dashboard.selection_problem_areas(
        *_read_facts_and_selections(spark, data_dir)
    )


# Transfer size


def monthly_atv_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month ATV per corridor across the legacy and current fact tables."""
    legacy = restore_fact_types(read_table(spark, data_dir, LEGACY_FACTS).distinct())
    return value_history.compute_monthly_atv(legacy, read_table(spark, data_dir, FACTS))


def rolling_atv_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trailing 30-day ATV with the prior 30 days, as of each day."""
    return value_history.compute_rolling_atv(read_table(spark, data_dir, FACTS))


def atv_change_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date on which each corridor's transfer size shifted."""
    return value_history.detect_change_points(read_table(spark, data_dir, FACTS))


def value_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each corridor's change in value into transfer count and size effects."""
    return value_shift.size_and_count_effects(read_table(spark, data_dir, FACTS))


def atv_change_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in overall ATV into within-lane and mix effects."""
    return value_shift.decompose_atv_change(read_table(spark, data_dir, FACTS))


def amount_band_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of transfer sizes in both periods, per payout method."""
    return value_shift.compute_amount_distribution(read_table(spark, data_dir, FACTS))


def recoverable_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lanes by recoverable monthly amount, with running totals."""
    return value_shift.rank_by_recoverable_amount(read_table(spark, data_dir, FACTS))


def atv_loss_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments that explain most of the value lost to smaller transfers."""
    return drilldown.compute_loss_drilldown(read_table(spark, data_dir, FACTS))


def clipped_atv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's ATV after removing outliers by sigma clipping."""
    return clipping.compute_sigma_clipped_atv(read_table(spark, data_dir, FACTS))


# Senders


def first_time_vs_repeat_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ATV and failures of first-time and repeat transfers, by month and corridor."""
    return senders.compare_first_and_repeat_transfers(
        read_table(spark, data_dir, FACTS)
    )


def sender_retention_30v30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retention cohorts to show whether value fell because senders churned or sent less."""
    return senders.compute_retention(read_table(spark, data_dir, FACTS))


def split_transfer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which a sender appears to split one transfer into several."""
    return senders.detect_bursts(read_table(spark, data_dir, FACTS))


def next_transfer_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sender behavior after failed and completed transfers."""
    return senders.compute_behavior_after_outcome(read_table(spark, data_dir, FACTS))


def failed_value_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the value lost to failures and recovered by retries, per lane."""
    return recovery.summarize_retry_chains(read_table(spark, data_dir, FACTS))


# Failures


def failure_trend_30v30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's change in failure rate between the two periods."""
    return failures.compute_failure_trend(read_table(spark, data_dir, FACTS))


def method_failure_vs_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payout method's failure rate with that of bank transfer."""
    return failures.compare_methods_to_bank(read_table(spark, data_dir, FACTS))


def speed_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how delivery speed correlates with failures and amounts."""
    return failures.compute_speed_correlations(read_table(spark, data_dir, FACTS))


def daily_corridor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each corridor's daily metrics with a rolling baseline to detect anomalies."""
    return failures.detect_daily_anomalies(read_table(spark, data_dir, FACTS))


def failure_corridor_method_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose failures into corridor and payout method effects."""
    return failures.fit_corridor_method_effects(read_table(spark, data_dir, FACTS))


# Delivery


def lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's drop-off by lifecycle stage."""
    return delivery.compute_funnel(read_table(spark, data_dir, FACTS))


def completion_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact time-to-completion statistics per lane."""
    return delivery.compute_completion_times(read_table(spark, data_dir, FACTS))


def stage_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in each lifecycle stage, per lane."""
    return delivery.compute_dwell_times(read_table(spark, data_dir, FACTS))


def delivery_promise_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each lane's SLA compliance against its advertised delivery time."""
    return delivery.compute_sla_compliance(
        read_table(spark, data_dir, FACTS), read_table(spark, data_dir, CATALOG)
    )


def money_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of in-flight transfers at the end of each day."""
    return delivery.compute_daily_in_flight(read_table(spark, data_dir, FACTS))


def approx_weekly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of amount and completion time per payout method."""
    return estimates.estimate_weekly_percentiles(read_table(spark, data_dir, FACTS))


def _read_facts_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, FACTS), read_table(spark, data_dir, SELECTIONS)
