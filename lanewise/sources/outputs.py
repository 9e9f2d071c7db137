"""Write job outputs, with guards against overwriting anything other than a previous output."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lanewise.errors import OutputError, explained_as
from lanewise.sources.files import Location

# These options round-trip every value, except that empty strings are read back as null.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Limit file size because multiline CSV is not splittable: each file is read by a single task.
_CSV_ROWS_PER_FILE = 1_000_000
# Entries Spark creates in a table directory: data files, checksums, markers, staging and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"\.?part-|\.?_|\.spark-staging-|\w+=")


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise :class:`OutputError` if ``output_path`` overlaps any of ``input_paths``."""
    target = Location(spark, output_path)
    for path in input_paths:
        source = Location(spark, path)
        if target.contains(source) or source.contains(target):
            raise OutputError(f"the output '{output_path}' overlaps the input '{path}'")


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    with explained_as(OutputError, f"'{path}' cannot be written"):
        _build_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV directory at ``path`` and read it back with the same schema."""
    with explained_as(OutputError, f"'{path}' cannot be written"):
        _build_overwrite_writer(rows, path).options(
            **_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
        ).csv(path)
    return rows.sparkSession.read.schema(rows.schema).options(**_CSV_OPTIONS).csv(path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions of the table at ``path`` that are present in ``rows``."""
    with explained_as(OutputError, f"'{path}' cannot be written"):
        writer = _build_overwrite_writer(rows, path).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_by).parquet(path)


WRITERS = {"parquet": write_parquet, "csv": write_csv}


def _build_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    target = Location(rows.sparkSession, path)
    if target.is_file() or not all(
        _TABLE_ENTRY_PATTERN.match(name) for name in target.names()
    ):
        raise OutputError(
            f"'{path}' holds something other than an earlier output; choose another path"
        )
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
