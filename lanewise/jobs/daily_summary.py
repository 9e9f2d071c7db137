"""Daily lane summary table, partitioned by date and refreshed incrementally for late-arriving updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list

from lanewise.functions.times import day_of
from lanewise.operators.totals import union_by_name
from lanewise.plans.cleaning import parse_reports
from lanewise.plans.kpis import build_daily_lane_summary
from lanewise.plans.merging import compute_upserts
from lanewise.schema import ID_COLUMN, LANE_COLUMNS
from lanewise.session import get_shuffle_partitions
from lanewise.sources.date_partitions import PARTITION_COLUMN, PREVIOUS_PARTITION_COLUMN
from lanewise.sources.files import Location
from lanewise.sources.inputs import REPORTING_COLUMNS, read_event_log, read_facts
from lanewise.sources.outputs import (
    overwrite_partitions,
    require_no_path_overlap,
    write_parquet,
)
from lanewise.sources.workspace import materialize

_REQUIRED_COLUMNS = (ID_COLUMN, PARTITION_COLUMN, "status", *REPORTING_COLUMNS)


def refresh_daily_summary(
    spark: SparkSession, facts_path: str, updates_path: str, output: str
) -> DataFrame:
    """Refresh the daily summary with updates that have not yet been merged into the fact table.

    The first run aggregates the full table. Later runs overwrite only the date partitions that a transfer moves
    into, through or out of, so the log may grow between runs. Partitions are recomputed from the inputs, never
    from the summary itself, so the refresh is idempotent and safe to rerun after an interruption.
    """
    require_no_path_overlap(spark, output, facts_path, updates_path)
    facts = read_facts(
        spark, facts_path, required=_REQUIRED_COLUMNS, allow_empty=True
    ).select(*_REQUIRED_COLUMNS, "amount_is_valid")
    updates = read_event_log(spark, updates_path)
    summary = build_daily_lane_summary(facts)
    if not Location(spark, output).is_complete():
        write_parquet(
            _repartition_by_day(summary), output, partition_by=[PARTITION_COLUMN]
        )

    overwrite_partitions(
        _repartition_by_day(_recompute_affected_days(facts, updates)),
        output,
        partition_by=[PARTITION_COLUMN],
    )
    written = spark.read.schema(summary.schema).parquet(output)
    return written.filter("transactions > 0").select(*summary.columns)


def _recompute_affected_days(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute the summary for affected days. A now-empty day gets a row of zeros so its partition is overwritten."""
    upserts = materialize(compute_upserts(facts, updates))
    # An earlier refresh may have counted a transfer under a date from an update that has since been superseded.
    reported_days = (
        parse_reports(updates, ["initiated_at"])
        .select(ID_COLUMN, day_of("initiated_at").alias(PARTITION_COLUMN))
        .distinct()
    )
    update_days = reported_days.join(upserts, ID_COLUMN, "semi").select(
        PARTITION_COLUMN
    )
    affected_days = (
        update_days.union(upserts.select(PREVIOUS_PARTITION_COLUMN)).dropna().distinct()
    )
    # Collect the affected dates as literals to enable partition pruning and file skipping on the fact table.
    dates = affected_days.agg(collect_list(PARTITION_COLUMN)).first()[0]
    unchanged = facts.filter(col(PARTITION_COLUMN).isin(dates)).join(
        upserts, ID_COLUMN, "anti"
    )
    recomputed = build_daily_lane_summary(union_by_name(unchanged, upserts))
    metric_columns = [
        name
        for name in recomputed.columns
        if name not in (PARTITION_COLUMN, *LANE_COLUMNS)
    ]
    return affected_days.join(recomputed, PARTITION_COLUMN, "left").fillna(
        0, subset=metric_columns
    )


def _repartition_by_day(summary: DataFrame) -> DataFrame:
    return summary.repartition(
        get_shuffle_partitions(summary.sparkSession), PARTITION_COLUMN
    )
