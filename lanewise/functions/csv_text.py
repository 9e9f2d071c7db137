"""Column expressions for parsing and validating CSV text.

Validation needs to distinguish an unclosed quote from a long field and to check files individually, and Spark's
CSV reader can do neither. In the dialect used here, a field that starts with a double quote may contain commas,
line breaks and doubled quotes; quotes in any other field are literal; and records end with LF or CRLF. The regexes
use possessive quantifiers, so they run in linear time and constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_MORE_FIELDS = rf"(?:,{_FIELD})*+"
_LINE_END = r"(?:\r?\n|\z)"
_BLANK_LINES = rf"(?:[ \t]*+{_LINE_END})*+"


def split_records(content: Column) -> Column:
    """Split file content into records, skipping the byte-order mark and blank lines.

    If a quote is unclosed, the rest of the file becomes the last record.
    """
    pattern = rf"\G(?:^\uFEFF)?+{_BLANK_LINES}(?!\z)({_FIELD}{_MORE_FIELDS}(?={_LINE_END})|(?s:.++))"
    return regexp_extract_all(content, lit(pattern), 1)


def parse_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    return when(
        record.contains('"'), transform(_extract_raw_fields(record), _unquote)
    ).otherwise(split(record, ","))


def field_count(record: Column) -> Column:
    """Count the fields in a record without unquoting them."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_extract_raw_fields(record))).otherwise(
        comma_count + 1
    )


def is_well_formed_record(line: Column) -> Column:
    """Check that the line is a complete record whose quotes only enclose fields, so all CSV readers agree on it."""
    field_pattern = rf'(?:"{_QUOTED_CONTENT}"|[^,"]*+)'
    return ~line.contains("\r") & (
        ~line.contains('"') | line.rlike(rf"^{field_pattern}(?:,{field_pattern})*+\z")
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(rf"^{_FIELD}{_MORE_FIELDS}\z")


def keeps_quote_open(text: Column) -> Column:
    """Check whether text that starts inside a quoted field ends inside the same or a later quoted field."""
    return ~(
        text.contains('"')
        & text.rlike(rf'^{_QUOTED_CONTENT}"{_UNQUOTED_CONTENT}{_MORE_FIELDS}\z')
    )


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'^"({_QUOTED_CONTENT})"'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, quoted_pattern, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
