"""Strict CSV reader for files of any size.

A first pass over the lines validates the layout of each file. Files in which every line is a well-formed record are
parsed by Spark's CSV reader. With quoted line breaks, however, that reader would process the file in a single task
and treat everything after an unclosed quote as one field. Only those files are read as splittable text, with
multiline records reassembled afterwards, so a single large log is still processed in parallel across the cluster.
"""

from collections.abc import Container
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lanewise.errors import InputError
from lanewise.functions import csv_text
from lanewise.functions.columns import (
    with_pushdown_barrier,
    deduplicate_column_names,
    quoted,
)
from lanewise.schema import FILE_POSITION
from lanewise.sources.workspace import materialize

# Maximum lines per block. Multiline records are resolved within each block, then across block boundaries.
LINES_PER_BLOCK = 32_768
# A larger record would not fit in a row and indicates two stray quotes far apart.
MAX_RECORD_BYTES = 512 * 2**20

_BLOCK_KEY = ("file", "block")


def read_csv_cells(
    spark: SparkSession, path: str, exact_names: Container[str] = ()
) -> DataFrame:
    """Read the CSV files at ``path`` as string columns, along with each record's file position.

    All files must have the same header. For duplicate column names the first occurrence is used, and
    ``exact_names`` take precedence over other spellings of the same name. Empty cells and missing trailing fields
    are null. An unclosed quote or a record with more fields than the header raises :class:`InputError`.
    """
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    file_layouts = _infer_file_layouts(
        _drop_blank_records(_add_line_numbers(raw_lines))
    )
    # These paths are safe to collect: Spark's file listing already holds them on the driver.
    multiline_paths = collect_list(when(~col("is_ordinary"), col("file"))).alias(
        "other_files"
    )
    layout = file_layouts.agg(
        *_layout_aggregates("is_ordinary"), multiline_paths
    ).first()
    if not layout.header and not layout.other_files:
        raise InputError(f"'{path}' is empty")
    is_multiline = col("_metadata.file_path").isin(layout.other_files)

    dfs = []
    if layout.header:
        schema = StructType(
            [
                StructField(name, StringType())
                for name in _resolve_column_names(layout, path, exact_names)
            ]
        )
        cells = spark.read.csv(
            path, schema, header=True, escape='"', recursiveFileLookup=True
        ).filter(~is_multiline)
        position = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        dfs.append(cells.withColumn(FILE_POSITION, position))
    if layout.other_files:
        dfs.append(
            _parse_multiline_cells(
                _add_line_numbers(raw_lines.filter(is_multiline)), path, exact_names
            )
        )
    if dfs[0].columns != dfs[-1].columns:
        raise _header_mismatch_error(path)
    return reduce(DataFrame.union, dfs)


def _add_line_numbers(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.withColumn("line", monotonically_increasing_id()).select(
        col("_metadata.file_path").alias("file"),
        struct(
            "_metadata.file_block_start", expr(f"line div {LINES_PER_BLOCK} AS part")
        ).alias("block"),
        "line",
        col("value").alias("text"),
    )


def _drop_blank_records(records: DataFrame) -> DataFrame:
    """Return the file, position and text of each non-blank record, stripping a trailing carriage return."""
    return records.filter(~col("text").rlike(r"^[ \t]*+\r?\z")).select(
        "file",
        struct(*_BLOCK_KEY, "line").alias(FILE_POSITION),
        expr(
            "if(endswith(text, char(13)), left(text, length(text) - 1), text) AS text"
        ),
    )


def _infer_file_layouts(records: DataFrame) -> DataFrame:
    text = col("text")
    return records.groupBy("file").agg(
        F.min(FILE_POSITION).alias("header_position"),
        csv_text.parse_fields(min_by(text, FILE_POSITION)).alias("header"),
        F.max(csv_text.field_count(text)).alias("widest"),
        bool_and(csv_text.is_well_formed_record(text)).alias("is_ordinary"),
    )


def _layout_aggregates(condition: str = "true") -> list[Column]:
    """Build aggregate expressions over the layouts of the files matching the SQL predicate ``condition``."""
    header = expr(f"if({condition}, header, NULL)")
    return [
        F.min(header).alias("header"),
        (F.min(header) != F.max(header)).alias("headers_differ"),
        expr(
            f"min(file) FILTER (WHERE {condition} AND widest > size(header)) AS too_wide"
        ),
    ]


def _resolve_column_names(
    form: Row, path: str, exact_names: Container[str]
) -> list[str]:
    if form.too_wide:
        raise InputError(
            f"'{form.too_wide}' cannot be parsed: a record has more fields than the header"
        )
    if form.headers_differ:
        raise _header_mismatch_error(path)
    return deduplicate_column_names(form.header, exact_names)


def _header_mismatch_error(path: str) -> InputError:
    return InputError(
        f"the files in '{path}' have different headers; load them as uploads instead"
    )


def _parse_multiline_cells(
    lines: DataFrame, path: str, exact_names: Container[str]
) -> DataFrame:
    text = col("text")
    quote_flags = {
        "opens": csv_text.has_unclosed_quote(text),
        "keeps_open": csv_text.keeps_quote_open(text),
    }
    # Line numbers depend on how a scan splits the files, so materialize them to keep them stable.
    records = materialize(
        _drop_blank_records(
            _merge_multiline_records(materialize(lines.withColumns(quote_flags)))
        )
    )
    file_layouts = materialize(_infer_file_layouts(records))
    column_names = _resolve_column_names(
        file_layouts.agg(*_layout_aggregates()).first(), path, exact_names
    )
    cell_exprs = (
        f"nullif(get(fields, {index}), '') AS {quoted(name)}"
        for index, name in enumerate(column_names)
    )
    return (
        records.join(file_layouts, "file")
        .filter(col(FILE_POSITION) != col("header_position"))
        .withColumn("fields", with_pushdown_barrier(csv_text.parse_fields(text)))
        .withColumn(
            FILE_POSITION,
            struct(
                "file",
                f"{FILE_POSITION}.block.file_block_start",
                f"{FILE_POSITION}.line",
            ),
        )
        .selectExpr(*cell_exprs, FILE_POSITION)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records containing quoted line breaks, including those that span blocks."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line")
    line_states = _accumulate_quote_state(lines, block_window)
    ends_record = ~expr("if(starts_open, keeps_open, opens)")
    prior_end_count = count_if(ends_record).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_record = coalesce(lag(ends_record).over(block_window), ~col("starts_open"))
    numbered_lines = line_states.join(
        _compute_block_start_states(line_states), list(_BLOCK_KEY)
    ).withColumns(
        {
            "record": col("records_before") + prior_end_count,
            "is_whole": starts_record & ends_record,
        }
    )
    multiline_records = (
        numbered_lines.filter("NOT is_whole")
        .groupBy("file", "record")
        .agg(sort_array(collect_list(struct("block", "line", "text"))).alias("parts"))
        .selectExpr(
            "file",
            "parts[0].block",
            "parts[0].line",
            "array_join(parts.text, char(10))",
        )
    )
    return (
        numbered_lines.filter("is_whole")
        .select(*_BLOCK_KEY, "line", "text")
        .union(multiline_records)
    )


def _compute_block_start_states(line_states: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes and how many records end before it."""
    blocks = line_states.groupBy(*_BLOCK_KEY).agg(
        max_by("opens", "line").alias("opens"),
        max_by("keeps_open", "line").alias("keeps_open"),
        count_if(~col("opens")).alias("ends_from_outside"),
        count_if(~col("keeps_open")).alias("ends_from_inside"),
        F.sum(octet_length("text")).alias("bytes"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    record_end_count = expr("if(starts_open, ends_from_inside, ends_from_outside)")
    start_states = materialize(
        _accumulate_quote_state(blocks, file_window)
        .withColumn("starts_open", lag("opens", default=False).over(file_window))
        .select(
            *_BLOCK_KEY,
            "starts_open",
            (F.sum(record_end_count).over(file_window) - record_end_count).alias(
                "records_before"
            ),
            (col("opens") & lead("block").over(file_window).isNull()).alias(
                "never_closes"
            ),
            when(record_end_count == 0, col("bytes")).alias("bytes_in_one_record"),
        )
    )
    record_spans = start_states.groupBy("file", "records_before").agg(
        bool_or("never_closes").alias("never_closes"),
        F.sum("bytes_in_one_record").alias("bytes"),
    )
    if invalid_span := record_spans.filter(
        col("never_closes") | (col("bytes") > MAX_RECORD_BYTES)
    ).first():
        reason = (
            "is never closed"
            if invalid_span.never_closes
            else f"stays open for over {MAX_RECORD_BYTES} bytes"
        )
        raise InputError(f"'{invalid_span.file}' cannot be parsed: a quote {reason}")
    return start_states


def _accumulate_quote_state(segments: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Convert ``opens`` and ``keeps_open`` from per-segment flags to cumulative quote states.

    Each segment (a line or block) preserves the incoming state, toggles it, or resets it to a fixed value.
    The state after a segment is therefore the most recent fixed value, inverted once per subsequent toggle.
    """
    is_flipped = count_if(expr("opens AND NOT keeps_open")).over(in_order) % 2 == 1
    last_fixed_state = last(
        expr("if(opens = keeps_open, opens != flipped, NULL)"), ignorenulls=True
    )
    return (
        segments.withColumn("flipped", is_flipped)
        .withColumn("fixed", last_fixed_state.over(in_order))
        .withColumn("opens", expr("coalesce(fixed, false) != flipped"))
        .withColumn("keeps_open", expr("coalesce(fixed, true) != flipped"))
        .drop("flipped", "fixed")
    )
