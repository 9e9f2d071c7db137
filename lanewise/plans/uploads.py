"""Validate and parse CSV uploads from payout desks, file by file so that a bad file never affects another.

``uploads`` has one row per file: ``file_id`` (increasing in upload order), ``file_name`` and ``content``. Only
:func:`inspect_uploads` reads the content; the other functions consume its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from lanewise.functions import cells, csv_text
from lanewise.functions.columns import with_pushdown_barrier, quoted
from lanewise.plans.cleaning import build_facts
from lanewise.schema import ID_COLUMN, REQUIRED_COLUMNS

ACCEPTED = "ok"
EXTRA_COLUMNS = ("sender_id", "memo")


def inspect_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's validation result, its ``header`` and, if it is accepted, its records in ``body``."""
    max_field_count = array_max(transform("records", csv_text.field_count))
    has_unclosed_quote = csv_text.has_unclosed_quote(try_element_at("records", lit(-1)))
    format_error = (
        when(col("content").isNull(), "unreadable")
        .when(size("records") == 0, "empty")
        .when(has_unclosed_quote | (max_field_count > size("header")), "unparseable")
    )
    validation_status = coalesce(
        "form_defect",
        when(size("records") == 1, "header_only"),
        when(size("lacking") > 0, "missing_columns"),
        lit(ACCEPTED),
    )
    is_parseable = col("form_defect").isNull()
    return (
        uploads.withColumn(
            "records", with_pushdown_barrier(csv_text.split_records(col("content")))
        )
        .withColumn("header", csv_text.parse_fields(get("records", 0)))
        .withColumn("form_defect", format_error)
        .withColumn("lacking", array_except(lit(sorted(REQUIRED_COLUMNS)), "header"))
        .withColumn("verdict", validation_status)
        .select(
            "file_id",
            "file_name",
            "verdict",
            when(is_parseable, size("records") - 1).alias("record_count"),
            when(is_parseable, array_join("lacking", ",")).alias("missing_columns"),
            "header",
            when(
                col("verdict") == ACCEPTED, F.slice("records", 2, size("records"))
            ).alias("body"),
        )
    )


def get_validation_results(inspected: DataFrame) -> DataFrame:
    """Return whether each file can be loaded and, if not, its first validation error."""
    return inspected.drop("header", "body")


def parse_accepted_records(
    inspected: DataFrame, extra_columns: Sequence[str] = EXTRA_COLUMNS
) -> DataFrame:
    """Parse the records of all accepted files into string columns, using each file's own header.

    Records are repartitioned before parsing so that one large upload cannot create a straggler task.
    """
    columns = [*REQUIRED_COLUMNS, *extra_columns]
    return _parse_cells(
        _explode_records(inspected, columns).repartition("file_id", "index"), columns
    )


def has_any_transaction_id(inspected: DataFrame) -> bool:
    """Return whether any accepted record has a transaction ID, stopping at the first match."""
    return (
        not _parse_cells(_explode_records(inspected, [ID_COLUMN]), [ID_COLUMN])
        .dropna(subset=ID_COLUMN)
        .isEmpty()
    )


def build_upload_facts(records: DataFrame) -> DataFrame:
    """Build a fact table from :func:`parse_accepted_records`, breaking ties by latest upload, then latest record."""
    return build_facts(records, order=["file_id", "record_no"])


def _explode_records(inspected: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode accepted files to one row per ``record``, with the header indices of ``columns`` in ``places``."""
    header_indices = transform(
        lit(columns), lambda name: array_position("header", name).cast("int") - 1
    )
    files = inspected.withColumn("places", header_indices)
    return files.select(
        "file_id", "places", posexplode("body").alias("index", "record")
    )


def _parse_cells(raw_records: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_exprs = (
        f"get(cells, {index}) AS {quoted(name)}" for index, name in enumerate(columns)
    )
    return (
        raw_records.withColumn("fields", csv_text.parse_fields(col("record")))
        .withColumn("cells", with_pushdown_barrier(transform("places", _cell_at)))
        .selectExpr("file_id", "index + 1 AS record_no", *column_exprs)
    )


def _cell_at(place: Column) -> Column:
    field = get("fields", place)
    return when(~field.isin(*cells.MISSING_TOKENS), field)
