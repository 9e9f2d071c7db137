"""Exactly-once ingestion of the event stream into a typed, append-only landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewise.functions import cells
from lanewise.plans.cleaning import drop_missing_ids, parse_columns
from lanewise.schema import ID_COLUMN
from lanewise.sources.outputs import write_parquet
from lanewise.streaming.runner import CATCH_UP_TRIGGER, LogStream, TriggerConfig

_BATCH_COLUMN = "landing_batch"


def land_reports(
    spark: SparkSession,
    log_path: str,
    output: str,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Parse new events and append them to ``reports``; append events without an ID to ``quarantine`` unchanged.

    Both are plain Parquet tables partitioned by batch. Returns the ``reports`` table.
    """
    stream = LogStream(spark, log_path, output, pace)
    reports_path = f"{output}/reports"
    quarantine_path = f"{output}/quarantine"

    def process_batch(batch_df: DataFrame, version: int) -> None:
        seq_range = (
            batch_df.agg(F.min("event_seq"), F.max("event_seq")).first()
            if version > 1
            else None
        )
        _append_new_rows(
            parse_columns(drop_missing_ids(batch_df).distinct()),
            reports_path,
            version,
            seq_range,
        )
        _append_new_rows(
            batch_df.filter(cells.is_missing(ID_COLUMN)).distinct(),
            quarantine_path,
            version,
            seq_range,
        )

    stream.run(stream.rows, process_batch)
    return read_landed(spark, reports_path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``reports`` or ``quarantine`` table without its batch partition column."""
    return spark.read.parquet(path).drop(_BATCH_COLUMN)


def _append_new_rows(
    df: DataFrame, path: str, version: int, seq_range: tuple[int, int] | None
) -> None:
    """Append the rows that no earlier batch has written.

    Deduplicates against the target table, so duplicates may arrive any time apart. Only ``event_seq`` is
    read, and Parquet statistics skip the files outside the batch's ``seq_range``. The first batch
    needs no range.
    """
    if seq_range:
        previous_batches = df.sparkSession.read.parquet(path).filter(
            col(_BATCH_COLUMN) < version
        )
        existing_keys = previous_batches.filter(
            col("event_seq").between(*seq_range)
        ).select("event_seq")
        df = df.join(existing_keys, "event_seq", "anti")
    write_parquet(df, f"{path}/{_BATCH_COLUMN}={version}")
