"""Typing of text cells. A cell that cannot be read becomes null or ``unknown``; nothing here raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, expr, lit, lower, regexp_substr, when

from lanewise.functions.columns import column, quoted
from lanewise.schema import STATUS_ORDER, UNKNOWN, VALID_AMOUNT_RANGE

# Null markers written by spreadsheets and DataFrame libraries. Matched without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Labels treated as missing after trimming.
BLANK_LABELS = ("", "nan", "NaN", "None")
# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts accept values that are invalid in a log ("12f", "2026-3"), so validate the format first.
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_OF_DAY = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def _as_string(name: str) -> Column:
    return column(name).cast("string")


def is_missing(name: str) -> Column:
    """Check whether the value is null, empty or a missing-value token."""
    return expr(
        f"coalesce(CAST({quoted(name)} AS STRING), '') IN ({_MISSING_TOKENS_SQL})"
    )


def text(name: str) -> Column:
    """Return the raw string value, or null if it is missing."""
    return when(~is_missing(name), _as_string(name))


def label(name: str) -> Column:
    """Trim surrounding whitespace and map missing or blank labels to ``unknown``."""
    raw = _as_string(name)
    whitespace = lit(WHITESPACE)
    # Checking the first and last characters costs half as much as trimming, and few values are padded.
    is_padded = whitespace.contains(raw.substr(1, 1)) | whitespace.contains(
        raw.substr(-1, 1)
    )
    trimmed = (
        when(is_missing(name), None)
        .when(is_padded, btrim(raw, whitespace))
        .otherwise(raw)
    )
    # The condition references `trimmed` twice, so subexpression elimination evaluates it once, in a separate method.
    return when(trimmed.isNull() | trimmed.isin(*BLANK_LABELS), UNKNOWN).otherwise(
        trimmed
    )


def status(name: str) -> Column:
    """Normalize a status to a lowercase label. Most values are already a known status and skip cleaning."""
    raw = _as_string(name)
    return when(raw.isin(*STATUS_ORDER), raw).otherwise(lower(label(name)))


def number(name: str) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding whitespace."""
    raw = _as_string(name)
    parsed = raw.try_cast("double")
    return when(raw.rlike(_NUMBER), when(F.abs(parsed) < float("inf"), parsed))


def whole_number(name: str) -> Column:
    """Parse a 64-bit integer."""
    return _as_string(name).try_cast("bigint")


def timestamp(name: str) -> Column:
    """Parse an ISO date with an optional time. Time zone suffixes are ignored because logs use wall-clock time."""
    raw = _as_string(name)
    has_no_zone = raw.rlike(rf"^{_DATE}(?:{_TIME_OF_DAY})?+\z")
    zone_stripped = regexp_substr(raw, lit(rf"^{_DATE}{_TIME_OF_DAY}(?={_ZONE}\z)"))
    return when(has_no_zone, raw).otherwise(zone_stripped).try_cast("timestamp_ntz")


def date(name: str) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    raw = _as_string(name)
    return when(raw.rlike(rf"^{_DATE}\z"), raw.try_cast("date"))


def flag(name: str) -> Column:
    """Check whether the value equals ``true``, ignoring case. Never returns null."""
    return lower(_as_string(name)).eqNullSafe("true")


def is_valid_amount(amount: Column) -> Column:
    """Check whether the amount is non-null and within the valid range. Never returns null."""
    return coalesce(amount.between(*VALID_AMOUNT_RANGE), lit(False))
