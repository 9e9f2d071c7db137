"""Streaming jobs as named queries: each processes a data directory's available events and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs.modelling import train_model
from lanewise.sources.tables import EVENTS, FACTS, UPDATES, table_path
from lanewise.sources.workspace import new_scratch_path
from lanewise.streaming import (
    alerts,
    fact_table,
    landing,
    lane_kpis,
    payouts,
    quality,
    scores,
    stuck,
)


def stream_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by upserting from the event stream."""
    return fact_table.maintain_facts(
        spark, table_path(data_dir, EVENTS), new_scratch_path(spark, "live-facts")
    )


def stream_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event stream into a typed, deduplicated table."""
    return landing.land_reports(
        spark, table_path(data_dir, EVENTS), new_scratch_path(spark, "landing")
    )


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality defects in the event stream per hour."""
    return quality.watch_quality(
        spark, table_path(data_dir, EVENTS), new_scratch_path(spark, "live-quality")
    )


def stream_lane_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-lane KPIs after applying the update stream."""
    facts_path = table_path(data_dir, FACTS)
    updates_path = table_path(data_dir, UPDATES)
    return lane_kpis.track_lanes(
        spark, facts_path, updates_path, new_scratch_path(spark, "live-lanes")
    )


def stream_daily_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payouts per corridor and day, with late events aggregated separately."""
    return payouts.total_payouts(
        spark, table_path(data_dir, EVENTS), new_scratch_path(spark, "live-payouts")
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per corridor and 24-hour sliding window, flagging high failure rates."""
    return alerts.watch_failures(
        spark, table_path(data_dir, EVENTS), new_scratch_path(spark, "live-alerts")
    )


def stream_stuck_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers with no final status three days after their first event."""
    return stuck.watch_stuck_transfers(
        spark, table_path(data_dir, EVENTS), new_scratch_path(spark, "live-stuck")
    )


def stream_failure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict the failure probability of each new transfer in the update stream."""
    facts_path = table_path(data_dir, FACTS)
    updates_path = table_path(data_dir, UPDATES)
    model_path = new_scratch_path(spark, "model")
    train_model(spark, "failure-risk", facts_path, model_path)
    return scores.score_new_transfers(
        spark,
        model_path,
        facts_path,
        updates_path,
        new_scratch_path(spark, "live-scores"),
    )
