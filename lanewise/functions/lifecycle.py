"""Column expressions that derive transfer attributes from parsed status reports."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit

from lanewise.functions.columns import any_of, build_struct
from lanewise.schema import STAGE_TIME_COLUMNS, STATUS_ORDER


def status_rank() -> Column:
    """Rank the status from 1 (``initiated``) to 5 (``completed``). Unrecognized and null statuses rank 0."""
    when_clauses = " ".join(
        f"WHEN '{status}' THEN {rank}"
        for rank, status in enumerate(STATUS_ORDER, start=1)
    )
    return expr(f"CASE status {when_clauses} ELSE 0 END")


def progress_sort_key() -> Column:
    """Build the sort key for a transfer's reports: status rank, then ``initiated_at`` with nulls last."""
    initiated_at = col("initiated_at")
    return build_struct(
        rank=status_rank(), undated=initiated_at.isNull(), initiated_at=initiated_at
    )


def corridor() -> Column:
    """Build the corridor label from the sending and receiving countries."""
    return concat("send_country", lit(" -> "), "receive_country")


def has_out_of_order_timestamps() -> Column:
    """Check whether any two consecutive stage timestamps are non-null and out of order. Never returns null."""
    out_of_order = any_of(
        col(later) < col(earlier) for earlier, later in pairwise(STAGE_TIME_COLUMNS)
    )
    return out_of_order.eqNullSafe(True)


def lifecycle_stage() -> Column:
    """Derive the transfer's final stage. A non-null ``completed_at`` counts as completed regardless of status."""
    return expr(
        """CASE WHEN status = 'completed' OR completed_at IS NOT NULL THEN 'completed'
                WHEN status IS DISTINCT FROM 'failed' THEN 'unknown'
                WHEN in_transit_at IS NOT NULL THEN 'failed_in_transit'
                WHEN authorized_at IS NOT NULL THEN 'failed_authorized'
                ELSE 'failed_initiated' END"""
    )


def has_valid_amount() -> Column:
    """Check whether the fact row has a valid, non-null amount that can be aggregated."""
    return expr("amount_is_valid AND amount_usd IS NOT NULL")


def is_paid() -> Column:
    """Check whether the fact row is a completed transfer with a valid amount."""
    return col("is_completed") & has_valid_amount()
