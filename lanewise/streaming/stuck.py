"""Detect transfers that have no final status three days after their first event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lanewise.functions.times import hours
from lanewise.operators.totals import union_by_name
from lanewise.plans.cleaning import parse_columns
from lanewise.schema import FINAL_STATUSES, ID_COLUMN
from lanewise.sources.versioned import VersionedTable
from lanewise.streaming.runner import CATCH_UP_TRIGGER, LogStream, TriggerConfig
from lanewise.streaming.state import write_snapshot, upsert_batch

DEADLINE_HOURS = 72


def watch_stuck_transfers(
    spark: SparkSession,
    log_path: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the ``deadlines`` and ``clock`` tables and return the transfers that missed their deadline.

    The clock tracks event time: the latest ``received_at`` so far. Each batch writes only the transfers it contains.
    Other deadlines expire as the clock advances, without rewriting any rows; see :func:`read_stuck_transfers`.
    """
    stream = LogStream(spark, log_path, output, pace)
    deadlines_table = stream.table("deadlines", [ID_COLUMN])
    clock_table = stream.table("clock")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        event_times = upsert_batch(deadlines_table, version, batch_df).selectExpr(
            "last_received_at AS now"
        )
        if version > 1:
            event_times = union_by_name(event_times, clock_table.read(version - 1))
        write_snapshot(clock_table, version, event_times.agg(F.max("now").alias("now")))

    stream.run(_build_timelines(stream.rows), process_batch)
    return read_stuck_transfers(spark, output)


def read_stuck_transfers(spark: SparkSession, output: str) -> DataFrame:
    """Return the stuck transfers as of the last completed batch of the stream at ``output``."""
    clock_table = VersionedTable(spark, f"{output}/clock")
    version = clock_table.version()
    transfers = VersionedTable(spark, f"{output}/deadlines", [ID_COLUMN]).read(version)
    return (
        transfers.filter(col("deadline_at") < clock_table.read(version).scalar())
        .filter(
            f"{ID_COLUMN} IS NOT NULL AND (resolved_at IS NULL OR resolved_at > deadline_at)"
        )
        .select(ID_COLUMN, "first_received_at", "deadline_at", "resolved_at")
    )


def _build_timelines(events: DataFrame) -> DataFrame:
    """Aggregate to one row per transfer, plus one for events without an ID, which only advance the clock."""
    received_at = col("received_at")
    return (
        parse_columns(events, [ID_COLUMN, "status"])
        .groupBy(ID_COLUMN)
        .agg(
            F.min(received_at).alias("first_received_at"),
            F.max(received_at).alias("last_received_at"),
            F.min(when(col("status").isin(*FINAL_STATUSES), received_at)).alias(
                "resolved_at"
            ),
        )
        .withColumn("deadline_at", col("first_received_at") + hours(DEADLINE_HOURS))
    )
