"""Batch jobs exposed as named queries over a data directory; each run writes to its own new directory."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs import (
    daily_load,
    daily_summary,
    exports,
    loading,
    merging,
    reporting,
)
from lanewise.plans.kpis import HEATMAP_METHODS
from lanewise.sources.tables import (
    EVENTS,
    FACTS,
    SELECTIONS,
    UPDATES,
    UPLOADS,
    table_path,
)
from lanewise.sources.workspace import new_scratch_path


def etl_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the event log: one cleaned, flagged and enriched row per transfer."""
    return loading.load_event_log(
        spark, table_path(data_dir, EVENTS), new_scratch_path(spark, "facts")
    ).facts


def etl_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table from the uploaded CSV files that pass validation."""
    return loading.load_uploads(
        spark, table_path(data_dir, UPLOADS), new_scratch_path(spark, "uploads")
    ).facts


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid cell in the event log, with its raw value and the failure reason."""
    return loading.quarantine_cells(
        spark, table_path(data_dir, EVENTS), new_scratch_path(spark, "quarantine")
    )


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six standard KPI views as one long-format table."""
    return reporting.write_report(spark, table_path(data_dir, FACTS))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard metrics for each saved filter selection."""
    facts_path = table_path(data_dir, FACTS)
    selections_path = table_path(data_dir, SELECTIONS)
    return reporting.refresh_dashboard(
        spark, facts_path, selections_path, new_scratch_path(spark, "dashboard")
    )


def raw_log_to_problem_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table from the raw event log and return the three highest-risk lanes."""
    return reporting.rank_problem_lanes(
        spark, new_scratch_path(spark, "facts"), table_path(data_dir, EVENTS)
    )


def chart_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six datasets behind the published charts and return the manifest."""
    facts_path = table_path(data_dir, FACTS)
    output = new_scratch_path(spark, "charts")
    return exports.export_chart_tables(
        spark, facts_path, output, heatmap_methods=HEATMAP_METHODS
    )


def dashboard_chart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trend chart and failure heatmap for each saved filter selection and return their cells."""
    facts_path = table_path(data_dir, FACTS)
    filters_path = table_path(data_dir, SELECTIONS)
    return exports.export_dashboard_charts(
        spark, facts_path, filters_path, new_scratch_path(spark, "dashboard-charts")
    )


def fact_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table to CSV, read it back and return its control totals."""
    return exports.export_facts_csv(
        spark, table_path(data_dir, FACTS), new_scratch_path(spark, "facts-csv")
    )


def sampled_corridor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified sample and estimate drop-off and failure rates from it."""
    return exports.export_sample(
        spark, table_path(data_dir, FACTS), new_scratch_path(spark, "sample")
    )


def merge_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with late-arriving status updates and new transfers upserted."""
    facts_path = table_path(data_dir, FACTS)
    updates_path = table_path(data_dir, UPDATES)
    return merging.merge_into_facts(
        spark, facts_path, updates_path, new_scratch_path(spark, "merged")
    ).facts


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the update log into the fact table one day at a time and return the load ledger."""
    facts_path = table_path(data_dir, FACTS)
    updates_path = table_path(data_dir, UPDATES)
    return daily_load.load_days(
        spark, facts_path, updates_path, new_scratch_path(spark, "daily-load")
    )


def daily_lane_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily summary per lane to reflect late-arriving updates."""
    facts_path = table_path(data_dir, FACTS)
    updates_path = table_path(data_dir, UPDATES)
    return daily_summary.refresh_daily_summary(
        spark, facts_path, updates_path, new_scratch_path(spark, "daily-summary")
    )
