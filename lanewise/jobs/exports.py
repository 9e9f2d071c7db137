"""Exports for use outside the cluster: chart tables, a CSV copy of the fact table, samples and filtered extracts."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lit,
    xxhash64,
)

from lanewise.errors import OutputError
from lanewise.functions.columns import column
from lanewise.functions.numbers import sum_where
from lanewise.jobs.reporting import warn_unmatched_filters
from lanewise.operators.totals import union_by_name
from lanewise.plans import dashboard, kpis, report, sampling
from lanewise.plans.selections import DRILL_THROUGH_COLUMNS, Selection, drill_through
from lanewise.schema import ID_COLUMN, UNKNOWN
from lanewise.sources.inputs import (
    FILTER_REQUIRED_COLUMNS,
    REPORTING_COLUMNS,
    read_facts,
    read_selections,
)
from lanewise.sources.outputs import (
    WRITERS,
    require_no_path_overlap,
    write_csv,
    write_parquet,
)
from lanewise.sources.workspace import materialize


def export_chart_tables(
    spark: SparkSession,
    facts_path: str,
    output: str,
    file_format: str = "parquet",
    selection: Selection = Selection(),
    heatmap_methods: Sequence[str] = (),
) -> DataFrame:
    """Export the six datasets for the published charts and return a manifest of the output.

    Transfers are filtered by ``selection``. The heatmap has one column per entry in ``heatmap_methods``, which
    defaults to all payout methods in the filtered data. The facts are aggregated once, then the six small writes
    run concurrently. Row counts and control totals are computed from the written files.
    """
    require_no_path_overlap(spark, output, facts_path)
    required_columns = (
        FILTER_REQUIRED_COLUMNS if selection.statuses else REPORTING_COLUMNS
    )
    facts = selection.of(
        read_facts(spark, facts_path, required=required_columns, allow_empty=True)
    )
    totals = materialize(report.aggregate_by_dimensions(kpis.add_measures(facts)))
    methods = (
        heatmap_methods
        or sorted(totals.agg(collect_set("payout_method")).first()[0])
        or [UNKNOWN]
    )
    heatmap = kpis.pivot_failure_rates(kpis.FAILURES.of_tallies(totals), methods)
    charts = {
        "dropoff_by_corridor": (kpis.DROPOFF.of_tallies(totals), ["dropoff_rate_pct"]),
        "atv_by_payout_method": (kpis.TRANSFER_SIZE.of_tallies(totals), ["atv_usd"]),
        "atv_trend_long": (
            kpis.unpivot_trend_by_period(kpis.TREND.of_tallies(totals)),
            ["atv_usd"],
        ),
        "failure_heatmap": (heatmap, heatmap.columns[1:]),
        "speed_failure_atv": (kpis.SPEED.of_tallies(totals), ["failure_rate_pct"]),
        "top_problem_areas": (kpis.TOP_RISK.of_tallies(totals), ["risk_score"]),
    }

    def export_chart(name: str) -> DataFrame:
        df, metric_columns = charts[name]
        control_total = sum(
            coalesce(F.sum(column(metric)), lit(0.0)) for metric in metric_columns
        )
        return WRITERS[file_format](df, f"{output}/{name}").agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            F.round(control_total, 2).alias("control_total"),
        )

    with ThreadPoolExecutor(len(charts)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(export_chart), name)
            for name in charts
        ]
    return union_by_name(*(future.result() for future in futures))


def export_dashboard_charts(
    spark: SparkSession,
    facts_path: str,
    selections_path: str,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the ``trend`` and ``heatmap`` tables for all saved selections and return their union.

    Logs a warning for selections that match no rows. Each table has one row per selection, corridor and series.
    """
    require_no_path_overlap(spark, output, facts_path, selections_path)
    facts = read_facts(
        spark, facts_path, required=FILTER_REQUIRED_COLUMNS, allow_empty=True
    )
    selections = read_selections(spark, selections_path)
    totals = materialize(dashboard.aggregate_lanes_by_selection(facts, selections))
    warn_unmatched_filters(selections, totals)

    def export_chart(name: str, df: DataFrame) -> DataFrame:
        written = WRITERS[file_format](df, f"{output}/{name}").toDF(
            "filter_id", "corridor", "series", "value"
        )
        return written.select(
            "filter_id", lit(name).alias("chart"), *written.columns[1:]
        )

    trend = dashboard.build_selection_trend_bars(totals)
    heatmap = dashboard.build_selection_heatmaps(totals)
    return union_by_name(export_chart("trend", trend), export_chart("heatmap", heatmap))


def export_facts_csv(spark: SparkSession, facts_path: str, output: str) -> DataFrame:
    """Export a fact table as CSV, verify that it round-trips, and return control totals per corridor."""
    require_no_path_overlap(spark, output, facts_path)
    facts = read_facts(
        spark,
        facts_path,
        required=(*REPORTING_COLUMNS, "completed_at"),
        allow_empty=True,
    )
    totals = materialize(_compute_control_totals(write_csv(facts, output)))
    check_columns = ["corridor", "row_count", "checksum"]
    combined_totals = union_by_name(
        totals.select(check_columns),
        _compute_control_totals(facts).select(check_columns),
    )
    if not combined_totals.groupBy(check_columns).count().filter("count = 1").isEmpty():
        raise OutputError(
            f"'{output}' does not read back as the rows of '{facts_path}'"
        )
    return totals.drop("checksum")


def export_sample(
    spark: SparkSession, facts_path: str, output: str, percent: int = 10
) -> DataFrame:
    """Export a sample of transfers stratified by corridor and return the rates computed from it."""
    require_no_path_overlap(spark, output, facts_path)
    facts = read_facts(
        spark, facts_path, required=(*REPORTING_COLUMNS, ID_COLUMN), allow_empty=True
    )
    return sampling.compute_sample_rates(
        write_parquet(sampling.stratified_sample(facts, percent), output)
    )


def export_selection(
    spark: SparkSession,
    facts_path: str,
    output: str,
    selection: Selection,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the transfers that match a dashboard filter selection."""
    require_no_path_overlap(spark, output, facts_path)
    facts = read_facts(
        spark, facts_path, required=DRILL_THROUGH_COLUMNS, allow_empty=True
    )
    return WRITERS[file_format](drill_through(facts, selection), output)


def _compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute per-corridor totals and a checksum of all columns, treating null and empty strings alike as CSV does."""
    checksum_columns = (
        coalesce(column(name), lit("")) if dtype == "string" else column(name)
        for name, dtype in facts.dtypes
    )
    memo_length = length("memo") if "memo" in facts.columns else lit(0)
    return facts.groupBy("corridor").agg(
        count("*").alias("row_count"),
        count_if("is_completed").alias("completed_count"),
        sum_where(col("amount_is_valid"), col("amount_usd")).alias("valid_amount_usd"),
        coalesce(F.sum(memo_length), lit(0)).alias("memo_chars"),
        F.max("completed_at").alias("latest_completed_at"),
        F.sum(xxhash64(*checksum_columns).cast("decimal(20)")).alias("checksum"),
    )
