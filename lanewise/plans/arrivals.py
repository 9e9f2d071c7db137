"""Point-in-time and late-arriving data analyses, based on the arrival order of the log's reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    struct,
    when,
)

from lanewise.functions import lifecycle
from lanewise.functions.times import day_of, hours
from lanewise.operators.group_summary import with_group_summary
from lanewise.plans.cleaning import RANKING_COLUMNS, parse_reports
from lanewise.schema import ID_COLUMN, STAGE_TIME_COLUMNS, STATUS_ORDER

_RANKS = range(len(STATUS_ORDER) + 1)


def build_status_periods(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each transfer's most advanced known status, for point-in-time reporting.

    Only the first report of each status rank can start a period, so one aggregation with a column per rank
    avoids sorting all of the transfer's reports.
    """
    status_rank = lifecycle.status_rank()
    report = struct("received_at", "event_seq", "status")
    first_reports = (
        parse_reports(log, ["status"], keep=["received_at", "event_seq"])
        .groupBy(ID_COLUMN)
        .agg(
            *(
                F.min(when(status_rank == rank, report)).alias(f"first_{rank}")
                for rank in _RANKS
            )
        )
    )
    period_starts = (
        when(~_is_superseded(rank, col(f"first_{rank}")), col(f"first_{rank}"))
        for rank in _RANKS
    )
    return (
        first_reports.select(
            ID_COLUMN, array_compact(array(*period_starts)).alias("openers")
        )
        .select(
            ID_COLUMN, "openers", posexplode_outer("openers").alias("index", "opener")
        )
        .selectExpr(
            ID_COLUMN,
            "index + 1 AS version",
            "opener.status",
            "opener.event_seq",
            "opener.received_at AS valid_from",
            "get(openers, index + 1).received_at AS valid_to",
        )
    )


def lateness_profile(log: DataFrame) -> DataFrame:
    """Count the reports that arrived late or after a more advanced status, per received date and status."""
    reports = (
        parse_reports(
            log, ["status", *STAGE_TIME_COLUMNS], keep=["event_seq", "received_at"]
        )
        .select(
            ID_COLUMN,
            "event_seq",
            "status",
            day_of("received_at").alias("received_date"),
            (col("received_at") - greatest(*STAGE_TIME_COLUMNS)).alias("delay"),
        )
        .distinct()
    )
    status_rank = lifecycle.status_rank()
    event_seq = col("event_seq")
    delay = col("delay")
    first_seq_aggs = {
        f"first_{rank}": (F.min, when(status_rank == rank, event_seq))
        for rank in _RANKS[1:]
    }
    is_out_of_order = coalesce(
        *(when(status_rank == rank, _is_superseded(rank, event_seq)) for rank in _RANKS)
    )
    return (
        with_group_summary(
            reports, ID_COLUMN, spread_by="event_seq", summaries=first_seq_aggs
        )
        .groupBy("received_date", "status")
        .agg(
            count("*").alias("reports"),
            count_if(delay.isNull()).alias("untimed"),
            count_if(delay > hours(1)).alias("over_1h"),
            count_if(delay > hours(24)).alias("over_24h"),
            count_if(is_out_of_order).alias("overtaken"),
        )
    )


def compute_dropoff_convergence(
    log: DataFrame, days_after: Sequence[int] = (0, 1, 3, 7)
) -> DataFrame:
    """Compare each daily cohort's drop-off count as of each ``days_after`` offset with its final count.

    In-progress transfers count as dropped, so drop-off is overstated for recent days.
    """
    received_date = day_of("received_at")
    transfers = (
        parse_reports(log, RANKING_COLUMNS, keep=["received_at"])
        .groupBy(ID_COLUMN)
        .agg(
            F.max(lifecycle.progress_sort_key())["initiated_at"]
            .cast("date")
            .alias("initiated_date"),
            F.min(received_date).alias("first_heard"),
            F.min(when(col("status") == "completed", received_date)).alias(
                "completion_heard"
            ),
        )
        .filter("initiated_date IS NOT NULL")
    )
    is_known = "datediff(first_heard, initiated_date) <= days_after"
    is_incomplete = (
        "coalesce(datediff(completion_heard, initiated_date) > days_after, true)"
    )
    return (
        transfers.withColumn("days_after", explode(lit(list(days_after))))
        .groupBy("initiated_date", "days_after")
        .agg(
            count("*").alias("transactions"),
            expr(f"count_if({is_known}) AS known"),
            expr(f"count_if({is_known} AND {is_incomplete}) AS dropped_then"),
            expr("count_if(completion_heard IS NULL) AS dropped_finally"),
        )
    )


def _is_superseded(rank: int, position: Column) -> Column:
    """Return whether any higher-ranked ``first_<rank>`` column precedes ``position``; never null."""
    higher_rank_columns = [
        f"first_{other_rank}" for other_rank in _RANKS if other_rank > rank
    ]
    return (
        (least(position, *higher_rank_columns) < position).eqNullSafe(True)
        if higher_rank_columns
        else lit(False)
    )
