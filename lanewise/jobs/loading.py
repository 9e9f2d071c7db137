"""Jobs that load an event log or a batch of uploaded files into a new fact table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewise.errors import InputError, OutputError, explained_as
from lanewise.plans import cleaning, quality, uploads
from lanewise.sources.date_partitions import PARTITION_COLUMN
from lanewise.sources.inputs import read_event_log, read_uploads
from lanewise.sources.outputs import WRITERS, require_no_path_overlap, write_parquet
from lanewise.sources.workspace import materialize

logger = logging.getLogger(__name__)


class LogLoadResult(NamedTuple):
    """The written fact table and the metrics defined by :func:`quality.build_quality_report`."""

    facts: DataFrame
    counts: dict[str, int]


class UploadLoadResult(NamedTuple):
    """The written fact table and the validation results for rejected files."""

    facts: DataFrame
    rejected: DataFrame


def load_event_log(
    spark: SparkSession,
    log_path: str,
    output: str,
    file_format: str = "parquet",
    by_date: bool = False,
) -> LogLoadResult:
    """Clean a Parquet or CSV event log and write it as a fact table, overwriting any existing one.

    A log with no usable rows is rejected before anything is written. Quality metrics are collected during the write.
    Partitioning by date adds a second shuffle but enables partition pruning for queries on recent weeks.
    """
    if by_date and file_format != "parquet":
        raise OutputError("only a Parquet table can be partitioned by date")
    require_no_path_overlap(spark, output, log_path)
    events = read_event_log(spark, log_path)
    with explained_as(InputError, f"'{log_path}' cannot be read"):
        if cleaning.drop_missing_ids(events).isEmpty():
            if events.isEmpty():
                raise InputError(f"'{log_path}' has a header but no rows")
            raise InputError(
                f"no row of '{log_path}' remains after cleaning: none has a transaction_id"
            )

    observation = Observation()
    if by_date:
        facts = write_parquet(
            quality.build_observed_facts(
                events, observation, grouped_by=PARTITION_COLUMN
            ),
            output,
            partition_by=[PARTITION_COLUMN],
        )
    else:
        facts = WRITERS[file_format](
            quality.build_observed_facts(events, observation), output
        )
    counts = observation.get
    logger.info(
        "Wrote %s: %s",
        output,
        ", ".join(f"{metric}={count}" for metric, count in counts.items()),
    )
    return LogLoadResult(facts, counts)


def load_uploads(
    spark: SparkSession, uploads_path: str, output: str
) -> UploadLoadResult:
    """Load valid uploaded files into a single fact table and reject the invalid ones.

    The output directory contains ``facts`` and ``rejected_files``, which records the reason for each rejection.
    The uploads are read and split into records only once.
    """
    require_no_path_overlap(spark, output, uploads_path)
    files = materialize(uploads.inspect_uploads(read_uploads(spark, uploads_path)))
    rejected_path = f"{output}/rejected_files"
    rejected = write_parquet(
        uploads.get_validation_results(files).filter(
            col("verdict") != uploads.ACCEPTED
        ),
        rejected_path,
    )
    for reason, count, example_file in (
        rejected.groupBy("verdict").agg(F.count("*"), F.min("file_name")).collect()
    ):
        logger.warning(
            "%d files rejected as %s, such as %s; see %s",
            count,
            reason,
            example_file,
            rejected_path,
        )

    if not uploads.has_any_transaction_id(files):
        raise InputError(
            f"no row of '{uploads_path}' remains after cleaning; see {rejected_path}"
        )
    facts = uploads.build_upload_facts(uploads.parse_accepted_records(files))
    return UploadLoadResult(write_parquet(facts, f"{output}/facts"), rejected)


def quarantine_cells(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Write all invalid cells in an event log to a quarantine table, overwriting any existing one."""
    require_no_path_overlap(spark, output, log_path)
    events = read_event_log(spark, log_path, also_required=["event_seq"])
    return write_parquet(quality.find_invalid_cells(events), output)
