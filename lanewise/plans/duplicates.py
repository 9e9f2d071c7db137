"""Audits of duplicate transfer events and how deduplication resolves them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, when

from lanewise.functions import lifecycle
from lanewise.operators.group_summary import with_group_summary
from lanewise.plans.cleaning import RANKING_COLUMNS, parse_reports
from lanewise.schema import ID_COLUMN, REQUIRED_COLUMNS


def find_superseded_events(log: DataFrame) -> DataFrame:
    """Return each event dropped by deduplication, with the event that supersedes it and the reason."""
    events = (
        parse_reports(log, RANKING_COLUMNS, keep=["event_seq"])
        .distinct()
        .withColumn("progress", lifecycle.progress_sort_key())
    )
    winner_agg = (F.max, struct("progress", "event_seq", "status"))
    return (
        with_group_summary(
            events, ID_COLUMN, spread_by="event_seq", summaries={"winner": winner_agg}
        )
        .filter("event_seq != winner.event_seq")
        .selectExpr(
            "event_seq",
            ID_COLUMN,
            "status",
            "winner.event_seq AS winner_seq",
            "winner.status AS winner_status",
            """CASE WHEN winner.progress.rank > progress.rank THEN 'status'
                    WHEN winner.progress > progress THEN 'initiated_at'
                    ELSE 'arrival' END AS reason""",
        )
    )


def audit_duplicate_ids(log: DataFrame) -> DataFrame:
    """Count the distinct versions, copies and redeliveries of each duplicated id.

    A redelivery repeats an ``event_seq``; a copy repeats the parsed content under a new one. Rows are
    aggregated by version and then by id, with map-side partial aggregation at each level, so a retry loop
    with millions of rows does not skew a single task.
    """
    content_columns = [name for name in REQUIRED_COLUMNS if name != ID_COLUMN]
    versions = (
        parse_reports(log, content_columns, keep=["event_seq"])
        .groupBy(*REQUIRED_COLUMNS, "amount_is_valid")
        .agg(
            count("*").alias("deliveries"), count_distinct("event_seq").alias("reports")
        )
    )
    lane = struct("send_country", "receive_country", "payout_method")
    valid_amount = when(col("amount_is_valid"), col("amount_usd"))
    return (
        versions.groupBy(ID_COLUMN)
        .agg(
            F.sum("deliveries").alias("row_count"),
            count("*").alias("versions"),
            expr("sum(deliveries - reports) AS redelivered"),
            expr("sum(reports - 1) AS copies"),
            count_distinct("status").alias("statuses"),
            F.min(valid_amount).alias("min_amount_usd"),
            F.max(valid_amount).alias("max_amount_usd"),
            (F.min(lane) != F.max(lane)).alias("lane_conflict"),
        )
        .filter("row_count > 1")
    )
