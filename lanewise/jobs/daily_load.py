"""Incremental daily load of an update log, with a ledger for resuming interrupted runs.

The output directory contains ``facts``, a versioned table with one version per day that had changes, and
``ledger``, a Parquet table with one partition per committed day. Only changed rows are written for each day.
"""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from lanewise.functions.times import day_of
from lanewise.plans.merging import summarize_daily_merges, compute_daily_merge_outcomes
from lanewise.schema import ID_COLUMN, REQUIRED_COLUMNS
from lanewise.session import get_shuffle_partitions
from lanewise.sources.date_partitions import PARTITION_COLUMN
from lanewise.sources.files import Location
from lanewise.sources.inputs import read_event_log, read_facts
from lanewise.sources.outputs import require_no_path_overlap, write_parquet
from lanewise.sources.versioned import VersionedTable
from lanewise.sources.workspace import create_small_dataframe

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = (
    "load_date date, rows_read bigint, rows_without_id bigint, "
    "inserted bigint, updated bigint, stale bigint, table_rows bigint"
)


def load_days(
    spark: SparkSession,
    facts_path: str,
    updates_path: str,
    output: str,
    through: date | None = None,
) -> DataFrame:
    """Merge each pending day of updates into the table at ``output`` and return the ledger.

    The first run initializes the table from ``facts_path``. Updates are grouped by ``received_at`` date. Committed
    days are never reapplied, so set ``through`` if the log's last day is still being written. The updates only
    need to cover pending days. A warning is logged if a committed day's row count has changed since it was loaded.
    """
    require_no_path_overlap(spark, output, facts_path, updates_path)
    updates = read_event_log(spark, updates_path, also_required=["received_at"])
    table = VersionedTable(spark, f"{output}/facts", [ID_COLUMN])
    if table.version() is None:
        table.replace(
            0,
            read_facts(
                spark,
                facts_path,
                required=(*REQUIRED_COLUMNS, PARTITION_COLUMN),
                allow_empty=True,
            ),
        )

    ledger_dir = Location(spark, f"{output}/ledger")
    if _list_ledger_dates(ledger_dir):
        last_entry = read_ledger(spark, output).orderBy(desc("load_date")).first()
        version = get_table_version(last_entry.load_date)
        table_rows = last_entry.table_rows
        _warn_skipped_days(
            updates.filter(day_of("received_at") <= last_entry.load_date),
            read_ledger(spark, output),
        )
        updates = updates.filter(day_of("received_at") > last_entry.load_date)
    else:
        version, table_rows = 0, table.read(0).count()
    if through:
        updates = updates.filter(day_of("received_at") <= through)

    table.compact(version)
    staging_dir = Location(spark, f"{output}/staging-{uuid.uuid4().hex}")
    try:
        _stage_days(table.read(version), table_rows, updates, staging_dir)
        for day in _list_ledger_dates(staging_dir / "ledger"):
            commit_day(day, staging_dir, table, ledger_dir)
    finally:
        staging_dir.remove_own()
    return read_ledger(spark, output)


def commit_day(
    day: date, staging_dir: Location, table: VersionedTable, ledger_dir: Location
) -> None:
    """Upsert a staged day's changes, then publish the ledger entry that marks the day as committed.

    If the job fails between the two steps, the next run restages the day from the preceding table version.
    """
    changes_dir = staging_dir / "outcomes" / f"applied_on={day}"
    partition_name = f"load_date={day}"
    if changes_dir.exists():
        table.upsert_folder(get_table_version(day), changes_dir)
    (staging_dir / "ledger" / partition_name).move_to(ledger_dir / partition_name)
    logger.info("Finished %s", day)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the ledger under ``output``, with one row per committed day."""
    empty_df = create_small_dataframe(spark, [], LEDGER_SCHEMA)
    ledger_dir = Location(spark, f"{output}/ledger")
    if not _list_ledger_dates(ledger_dir):
        return empty_df
    return (
        spark.read.schema(LEDGER_SCHEMA)
        .parquet(ledger_dir.path)
        .select(*empty_df.columns)
    )


def get_table_version(day: date) -> int:
    """Return the fact table version for a load date, e.g. 20260301."""
    return int(day.strftime("%Y%m%d"))


def _warn_skipped_days(skipped: DataFrame, ledger: DataFrame) -> None:
    """Log a warning for each skipped day whose row count in the update log differs from the ledger."""
    daily_counts = (
        skipped.groupBy(day_of("received_at").alias("load_date"))
        .count()
        .join(ledger, "load_date", "left")
    )
    mismatches = (
        daily_counts.fillna(0, subset="rows_read")
        .filter("count != rows_read")
        .orderBy("load_date")
    )
    for day, count, loaded in mismatches.select(
        "load_date", "count", "rows_read"
    ).collect():
        logger.warning(
            "%s is finished and not applied again: the log has %d rows, %d were loaded",
            day,
            count,
            loaded,
        )


def _stage_days(
    facts: DataFrame, table_rows: int, updates: DataFrame, staging_dir: Location
) -> None:
    """Stage the changes and ledger entries for all pending days in a single scan of the fact table."""
    applied_on = expr("if(load_outcome = 'stale', NULL, load_date)")
    outcomes = (
        compute_daily_merge_outcomes(facts, updates)
        .withColumn("applied_on", applied_on)
        .hint("rebalance", "applied_on")
    )
    staged = write_parquet(
        outcomes, (staging_dir / "outcomes").path, partition_by=["applied_on"]
    )
    entries = summarize_daily_merges(updates, staged, table_rows).repartition(
        get_shuffle_partitions(staging_dir.spark), "load_date"
    )
    write_parquet(entries, (staging_dir / "ledger").path, partition_by=["load_date"])


def _list_ledger_dates(ledger_dir: Location) -> list[date]:
    partitions = (name for name in ledger_dir.names() if name.startswith("load_date="))
    return sorted(
        date.fromisoformat(name.removeprefix("load_date=")) for name in partitions
    )
