"""Parse and deduplicate the raw event log (one row per status report) into the fact table (one row per transfer)."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lanewise.functions import cells, lifecycle
from lanewise.functions.columns import quoted
from lanewise.functions.times import day_of, hours_between
from lanewise.operators.best_row import max_row_per_key
from lanewise.schema import (
    FILE_POSITION,
    ID_COLUMN,
    LABEL_COLUMNS,
    REQUIRED_COLUMNS,
    STAGE_TIME_COLUMNS,
)

COLUMN_PARSERS = {
    ID_COLUMN: cells.text,
    **dict.fromkeys(LABEL_COLUMNS, cells.label),
    "status": cells.status,
    "amount_usd": cells.number,
    **dict.fromkeys(STAGE_TIME_COLUMNS, cells.timestamp),
}
# Columns used to rank a transfer's reports during deduplication.
RANKING_COLUMNS = ("status", "initiated_at")


def parse_columns(
    log: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Parse the given string columns without dropping rows; parsing the amount also adds ``amount_is_valid``."""
    parse_exprs = {name: COLUMN_PARSERS[name](name) for name in columns}
    parsed = log.withColumns(parse_exprs)
    if "amount_usd" in parse_exprs:
        return parsed.withColumn(
            "amount_is_valid", cells.is_valid_amount(col("amount_usd"))
        )
    return parsed


def drop_missing_ids(log: DataFrame) -> DataFrame:
    """Drop reports that have no transfer ID."""
    return log.filter(col(ID_COLUMN).isNotNull() & ~cells.is_missing(ID_COLUMN))


def parse_reports(
    log: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ID, the parsed ``columns`` and the unchanged ``keep`` columns of every report that has an ID."""
    return parse_columns(
        drop_missing_ids(log).select(ID_COLUMN, *columns, *keep), columns
    )


def get_log_order_columns(log: DataFrame) -> list[str]:
    """Return the columns that define the log's row order; a string-typed ``event_seq`` is not a reliable sort key."""
    order = [name for name in ("event_seq", FILE_POSITION) if name in log.columns]
    return order[-1:] if ("event_seq", "string") in log.dtypes else order


def deduplicate_by_progress(
    reports: DataFrame, order: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Keep the most advanced parsed report for each ID and ``per`` columns; ties go to the last by ``order``."""
    return max_row_per_key(
        reports, [ID_COLUMN, *per], [lifecycle.progress_sort_key(), *order]
    )


def enrich(reports: DataFrame) -> DataFrame:
    """Add the :func:`derived_columns` to parsed reports."""
    return reports.withColumns(derived_columns())


def derived_columns() -> dict[str, Column]:
    """Return expressions for the flags, duration, stage and date that the analyses use."""
    is_completed = col("status") == "completed"
    is_consistent = ~lifecycle.has_out_of_order_timestamps()
    duration = hours_between(col("initiated_at"), col("completed_at"))
    return {
        "timestamps_consistent": is_consistent,
        "corridor": lifecycle.corridor(),
        "is_completed": is_completed,
        "is_failed": col("status") == "failed",
        "is_dropped_off": ~is_completed,
        "time_to_completion_hours": when(is_completed & is_consistent, duration),
        "lifecycle_stage": lifecycle.lifecycle_stage(),
        "initiated_date": day_of("initiated_at"),
    }


def build_facts(
    log: DataFrame, order: Sequence[str] | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Build the fact table from a raw log in one shuffle, passing extra columns through.

    Only the ranking columns are parsed before the shuffle and the rest after it, so discarded duplicates
    are never fully parsed. ``order`` breaks ties and defaults to the log's own order.
    """
    order = get_log_order_columns(log) if order is None else order
    return finalize_facts(
        deduplicate_by_progress(
            parse_columns(drop_missing_ids(log), RANKING_COLUMNS), order, per
        ),
        order,
    )


def finalize_facts(deduplicated: DataFrame, order: Sequence[str]) -> DataFrame:
    """Convert deduplicated reports, with only their ranking columns parsed so far, into fact rows."""
    unparsed_columns = [
        name for name in REQUIRED_COLUMNS if name not in (ID_COLUMN, *RANKING_COLUMNS)
    ]
    return enrich(
        parse_columns(
            _reorder_fact_columns(deduplicated.drop(FILE_POSITION), order),
            unparsed_columns,
        )
    )


def _reorder_fact_columns(reports: DataFrame, order: Sequence[str]) -> DataFrame:
    """Put the required columns first, then extra columns, then the log-ordering columns."""
    order_columns = [
        name
        for name in dict.fromkeys((*order, "received_at"))
        if name in reports.columns
    ]
    extra_columns = [
        name
        for name in reports.columns
        if name not in (*REQUIRED_COLUMNS, *order_columns)
    ]
    return reports.selectExpr(
        *map(quoted, (*REQUIRED_COLUMNS, *extra_columns, *order_columns))
    )
