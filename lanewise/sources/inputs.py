"""Read and validate job inputs. Failures raise an :class:`InputError` that includes the path."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from lanewise.errors import InputError, explained_as
from lanewise.functions import cells
from lanewise.schema import (
    FACT_TYPES,
    FILE_POSITION,
    ID_COLUMN,
    LOG_TYPES,
    REQUIRED_COLUMNS,
    require_columns,
)
from lanewise.sources.csv_files import read_csv_cells
from lanewise.sources.date_partitions import add_partition_metadata
from lanewise.sources.files import Location
from lanewise.sources.tables import SELECTIONS, TABLE_TYPES, UPLOADS
from lanewise.sources.versioned import VersionedTable
from lanewise.sources.workspace import materialize, create_small_dataframe

# Fact table columns required by the standard views.
REPORTING_COLUMNS = (
    "corridor",
    "payout_method",
    "delivery_speed_label",
    "amount_usd",
    "initiated_at",
    "is_completed",
    "is_failed",
    "is_dropped_off",
)
# The reporting columns plus those required by the dashboard filters.
FILTER_REQUIRED_COLUMNS = (*REPORTING_COLUMNS, "status")

_CELL_PARSERS = {
    "string": cells.text,
    "double": cells.number,
    "timestamp_ntz": cells.timestamp,
    "date": cells.date,
    "boolean": cells.flag,
}
_METADATA_PARSERS = {"event_seq": cells.whole_number, "received_at": cells.timestamp}


def read_parquet(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet table and validate that it has the ``required`` columns."""
    with explained_as(InputError, f"'{path}' cannot be read"):
        df = spark.read.parquet(path)
    require_columns(df, required, f"'{path}'")
    return df


def read_event_log(
    spark: SparkSession, path: str, also_required: Iterable[str] = ()
) -> DataFrame:
    """Read a raw event log from Parquet or CSV, preserving extra columns.

    Each row's file position is added to break ties in favor of later rows, except for Parquet logs that have
    ``event_seq``. In CSV, ``event_seq`` and ``received_at`` remain strings unless all their values can be parsed;
    this is an error only if the column is in ``also_required``.
    """
    if Location(spark, path).holds_parquet():
        events_df = read_parquet(spark, path)
        if "event_seq" not in events_df.columns:
            events_df = events_df.withColumn(
                FILE_POSITION, struct("_metadata.file_path", "_metadata.row_index")
            )
    else:
        events_df = _cast_if_lossless(_read_csv(spark, path), _METADATA_PARSERS)
        for name in also_required:
            if name in _METADATA_PARSERS and (name, "string") in events_df.dtypes:
                raise InputError(
                    f"'{path}' has cells in {name} that cannot be read as {LOG_TYPES[name]}"
                )
    require_columns(events_df, (*REQUIRED_COLUMNS, *also_required), f"'{path}'")
    return events_df


def read_facts(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = REPORTING_COLUMNS,
    allow_empty: bool = False,
) -> DataFrame:
    """Read a typed fact table from Parquet, CSV or a versioned table maintained by the incremental jobs."""
    location = Location(spark, path)
    versioned_table = VersionedTable(spark, path, [ID_COLUMN])
    if versioned_table.is_started():
        source_df = versioned_table.read()
    elif (location / "_temporary").exists() and not location.is_complete():
        raise InputError(
            f"'{path}' is incomplete: the job that writes it has not finished"
        )
    elif location.holds_parquet():
        source_df = add_partition_metadata(read_parquet(spark, path), location)
    else:
        source_df = _read_csv(spark, path).drop(FILE_POSITION)
    require_columns(source_df, required, f"'{path}'")
    with explained_as(InputError, f"'{path}' cannot be read"):
        if not allow_empty and source_df.isEmpty():
            raise InputError(f"'{path}' has no rows")
    return restore_fact_types(source_df)


def restore_fact_types(source_df: DataFrame) -> DataFrame:
    """Cast an all-string fact table to its declared types and add ``amount_is_valid`` if it is missing.

    Labels are left as stored, as are sender IDs unless all are numeric. For legacy tables without the flag, every
    non-null amount is treated as valid.
    """
    facts = source_df
    if all(dtype == "string" for _, dtype in source_df.dtypes):
        parsers = {
            name: _CELL_PARSERS.get(FACT_TYPES.get(name)) for name in source_df.columns
        }
        facts = source_df.withColumns(
            {name: parse(name) for name, parse in parsers.items() if parse}
        )
        facts = _cast_if_lossless(facts, {"sender_id": cells.whole_number})
    if "amount_is_valid" in facts.columns:
        return facts
    return facts.withColumn("amount_is_valid", col("amount_usd").isNotNull())


def read_selections(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved dashboard filter selections."""
    return read_parquet(spark, path, TABLE_TYPES[SELECTIONS])


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch of small CSV files as ``file_id``, ``file_name`` and ``content``.

    ``path`` is a Parquet table with those columns or a directory of raw files. For a directory, IDs increase
    with modification time, empty files sort last, and ``content`` is null if a file cannot be read as UTF-8.
    """
    location = Location(spark, path)
    first_file = next(location.data_files(), None)
    if first_file is None:
        raise InputError(f"'{path}' is empty")
    if first_file.path.endswith(".parquet"):
        return read_parquet(spark, path, TABLE_TYPES[UPLOADS])

    def normalize_uri(column: str) -> Column:
        return regexp_replace(column, r"^(\w+):///", "$1:/").alias("uri")

    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, ignoreCorruptFiles=True)
        .load(path)
    )
    # Scans skip empty files, and content scans also skip unreadable ones; only the file listing is complete.
    listing_df = create_small_dataframe(
        spark, [{"uri": uri} for uri in files_df.inputFiles()], "uri string"
    ).select(normalize_uri("uri"))
    mtimes_df = files_df.select(
        normalize_uri("_metadata.file_path"), "modificationTime"
    )
    sorted_df = listing_df.join(mtimes_df, "uri", "left").orderBy(
        asc_nulls_last("modificationTime"), "uri"
    )
    return (
        materialize(sorted_df.withColumn("file_id", monotonically_increasing_id() + 1))
        .join(
            files_df.select(normalize_uri("_metadata.file_path"), "content"),
            "uri",
            "left",
        )
        .selectExpr(
            "file_id",
            "url_decode(replace(uri, '+', '%2B')) AS file_name",
            "if(modificationTime IS NULL, '', try_validate_utf8(CAST(content AS STRING))) AS content",
        )
    )


def _cast_if_lossless(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Cast each optional string column only if all its non-missing values can be parsed."""
    casts = {name: parse(name) for name, parse in parsers.items() if name in df.columns}
    if not casts:
        return df
    failure_counts = df.agg(
        *(count_if(casts[name].isNull() & ~cells.is_missing(name)) for name in casts)
    ).first()
    return df.withColumns(
        {
            name: casts[name]
            for name, count in zip(casts, failure_counts, strict=True)
            if not count
        }
    )


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    with explained_as(InputError, f"'{path}' cannot be read"):
        return read_csv_cells(spark, path, exact_names=LOG_TYPES | FACT_TYPES)
