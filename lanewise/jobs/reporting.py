"""Jobs for the standard KPI report, dashboard metrics and problem lane ranking."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import collect_set

from lanewise.errors import InputError
from lanewise.jobs.loading import load_event_log
from lanewise.plans import dashboard, kpis, report
from lanewise.plans.kpis import KpiView
from lanewise.plans.selections import Selection
from lanewise.sources.files import Location
from lanewise.sources.inputs import FILTER_REQUIRED_COLUMNS, read_facts, read_selections
from lanewise.sources.outputs import require_no_path_overlap, write_parquet
from lanewise.sources.versioned import VersionedTable
from lanewise.sources.workspace import materialize

logger = logging.getLogger(__name__)

SECTION_TITLES = {
    "summary": "Headline figures",
    "dropoff": "Transfers that never completed, by corridor",
    "atv": "Mean transfer size by payout method",
    "failure": "Lanes by failure rate",
    "speed": "Failures and transfer size by delivery speed",
    "trend": "Mean transfer size: the last 30 days against the 30 before",
    "problems": "Lanes with the highest revenue risk",
}
EMPTY_SECTION_NOTES = {
    "trend": "History is too short for a trend: no corridor has paid transfers in both 30-day periods.",
    "problems": "History is too short for a ranking: no lane has paid transfers in both 30-day periods.",
}


def write_report(
    spark: SparkSession, facts_path: str, output: str | None = None
) -> DataFrame:
    """Write the six standard KPI views as one report to ``output``, or to a scratch table if it is omitted."""
    if output:
        require_no_path_overlap(spark, output, facts_path)
    report_df = report.build_kpi_report(read_facts(spark, facts_path))
    written_df = write_parquet(report_df, output) if output else materialize(report_df)
    sections = written_df.agg(collect_set("section")).first()[0]
    for section, note in EMPTY_SECTION_NOTES.items():
        if section not in sections:
            logger.warning(note)
    return written_df


def report_text(spark: SparkSession, facts_path: str, output: str | None = None) -> str:
    """Render the standard KPI report for a fact table as text."""
    return _format_report(
        write_report(spark, facts_path, output).collect(), report.REPORT_VIEWS
    )


def selection_text(spark: SparkSession, facts_path: str, selection: Selection) -> str:
    """Render all dashboard metrics for one filter selection as text."""
    filtered_df = selection.of(
        read_facts(spark, facts_path, required=FILTER_REQUIRED_COLUMNS)
    )
    records = report.build_kpi_report(filtered_df, dashboard.DASHBOARD_VIEWS).collect()
    return (
        _format_report(records, dashboard.DASHBOARD_VIEWS)
        if records
        else "No transfer passes these filters."
    )


def refresh_dashboard(
    spark: SparkSession, facts_path: str, selections_path: str, output: str
) -> DataFrame:
    """Write all dashboard metrics for each saved filter selection, warning about any that match no rows."""
    require_no_path_overlap(spark, output, facts_path, selections_path)
    facts_df = read_facts(spark, facts_path, required=FILTER_REQUIRED_COLUMNS)
    selections_df = read_selections(spark, selections_path)
    metrics_df = write_parquet(
        dashboard.selection_reports(facts_df, selections_df), output
    )
    warn_unmatched_filters(selections_df, metrics_df)
    return metrics_df


def warn_unmatched_filters(selections_df: DataFrame, matched_df: DataFrame) -> None:
    """Log a warning for each saved filter selection whose ``filter_id`` is not in ``matched_df``."""
    for unmatched in (
        selections_df.select("filter_id")
        .join(matched_df, "filter_id", "anti")
        .toLocalIterator()
    ):
        logger.warning("No transfer matches the saved filter %d", unmatched.filter_id)


def rank_problem_lanes(
    spark: SparkSession,
    facts_path: str,
    log_path: str | None = None,
    top: int = kpis.NUM_TOP_LANES,
) -> DataFrame:
    """Rank the fact table's lanes by risk, first loading the event log into it if ``log_path`` is given."""
    if log_path:
        load_event_log(spark, log_path, facts_path)
    table = Location(spark, facts_path)
    if not table.is_complete() and VersionedTable(spark, facts_path).version() is None:
        state = "is incomplete" if table.exists() else "does not exist"
        raise InputError(
            f"the fact table '{facts_path}' {state}; run again with the event log"
        )
    return kpis.problem_areas(read_facts(spark, facts_path), top)


def _format_report(records: Sequence[Row], views: Sequence[KpiView]) -> str:
    """Render a long-format report as one titled table per view, with an explanatory note for empty views."""
    rows: dict[str, dict[int, dict[str, str]]] = {view.name: {} for view in views}
    for record in records:
        row = rows[record.section].setdefault(record.position, record.asDict())
        row[record.metric] = "n/a" if record.value is None else f"{record.value:,.15g}"
    return "\n\n".join(
        f"{SECTION_TITLES[view.name]}\n{_format_table(view, rows[view.name])}"
        for view in views
    )


def _format_table(view: KpiView, rows: dict[int, dict[str, str]]) -> str:
    if not rows:
        return EMPTY_SECTION_NOTES.get(view.name, "No transfer belongs in this view.")
    header = [*view.labels, *view.figures()]
    lines = [
        header,
        *([rows[position][name] for name in header] for position in sorted(rows)),
    ]
    widths = [
        max(map(len, column_values)) for column_values in zip(*lines, strict=True)
    ]
    return "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)
