"""Sender behavior analysis. Bulk accounts can skew the data, so their rows are never sorted in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lag, lit, when

from lanewise.functions.lifecycle import is_paid
from lanewise.functions.times import days, minutes, month_of, floor_to_interval
from lanewise.operators.best_row import min_row_per_key
from lanewise.operators.next_row import with_next_row
from lanewise.operators.totals import sum_by_key, negate_metrics, union_by_name
from lanewise.plans import tallies
from lanewise.schema import ID_COLUMN

# Means that differ by no more than this many US dollars count as equal.
AMOUNT_TOLERANCE_USD = 0.001

_ORDER_COLUMNS = ("initiated_at", ID_COLUMN)


def compare_first_and_repeat_transfers(facts: DataFrame) -> DataFrame:
    """Compare ATV and failures of first-time and repeat transfers, by month and corridor.

    Every transfer with a sender is initially counted as a repeat; each sender's earliest is then subtracted
    and added to ``first_time``. This takes two aggregations and avoids a join back to the transfers.
    """
    measures = ("transactions", "failed", "paid_count", "paid_usd")
    keys = ("month", "corridor", "segment")
    transfers = tallies.add_outcome_measures(
        facts.filter("initiated_at IS NOT NULL")
    ).select(
        "sender_id",
        *_ORDER_COLUMNS,
        month_of("initiated_at").alias("month"),
        "corridor",
        expr("if(sender_id IS NULL, 'unidentified', 'repeat') AS segment"),
        *measures,
    )
    first_transfers = min_row_per_key(
        transfers.filter("sender_id IS NOT NULL"), ["sender_id"], _ORDER_COLUMNS
    )
    first_totals = sum_by_key(first_transfers, keys, measures)
    adjustments = union_by_name(
        negate_metrics(first_totals, measures),
        first_totals.withColumn("segment", lit("first_time")),
    )
    return (
        sum_by_key(union_by_name(transfers, adjustments), keys, measures)
        .filter("transactions > 0")
        .select(*keys, "transactions", "failed", tallies.mean_amount().alias("atv_usd"))
    )


def compute_retention(facts: DataFrame) -> DataFrame:
    """Count retained, lapsed and new senders per corridor, with the value they sent in each period."""
    senders = tallies.aggregate_period_measures(
        facts.filter(is_paid()), ["corridor", "sender_id"]
    )
    cohort = "CASE WHEN count_last = 0 THEN 'lapsed' WHEN count_prior = 0 THEN 'new' ELSE 'retained' END"
    return (
        senders.filter("sender_id IS NOT NULL")
        .groupBy("corridor", expr(cohort).alias("cohort"))
        .agg(
            count("*").alias("senders"),
            F.sum("value_prior_usd").alias("value_prior_usd"),
            F.sum("value_last_usd").alias("value_last_usd"),
            count_if(
                tallies.prior_mean() - tallies.last_mean() > AMOUNT_TOLERANCE_USD
            ).alias("sending_less"),
        )
    )


def detect_bursts(facts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize by sender and corridor into bursts of two or more transfers, each within ``gap_minutes`` of the previous.

    Transfers in the same time bucket of that length always share a burst, so they are pre-aggregated per bucket.
    The window then processes at most one row per bucket, regardless of the sender's volume.
    """
    keys = ("sender_id", "corridor")
    aggregations = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("transfers").alias("transfers"),
        F.sum("failed").alias("failed"),
        F.sum("total_usd").alias("total_usd"),
        F.max("largest_usd").alias("largest_usd"),
    )
    transfers = _filter_attributable_transfers(facts).selectExpr(
        *keys,
        "initiated_at AS started_at",
        "initiated_at AS ended_at",
        "1 AS transfers",
        "int(is_failed) AS failed",
        "valid_usd AS total_usd",
        "valid_usd AS largest_usd",
    )
    buckets = transfers.groupBy(
        *keys, floor_to_interval("started_at", gap_minutes).alias("slot")
    ).agg(*aggregations)
    bucket_window = Window.partitionBy(*keys).orderBy("slot")
    exceeds_gap = col("started_at") > lag("ended_at").over(bucket_window) + minutes(
        gap_minutes
    )
    return (
        buckets.withColumn("after_pause", exceeds_gap)
        .withColumn("burst", count_if("after_pause").over(bucket_window))
        .groupBy(*keys, "burst")
        .agg(*aggregations)
        .filter("transfers > 1")
        .drop("burst")
    )


def compute_behavior_after_outcome(facts: DataFrame, within_days: int = 7) -> DataFrame:
    """Measure how often senders return, switch payout method or send less after a failed or completed transfer."""
    transfers = _filter_attributable_transfers(facts).selectExpr(
        "sender_id",
        *_ORDER_COLUMNS,
        "corridor",
        "payout_method",
        "valid_usd",
        "CASE WHEN is_failed THEN 'failed' WHEN is_completed THEN 'completed' END AS outcome",
    )
    linked = with_next_row(
        transfers, "sender_id", _ORDER_COLUMNS, carry=["payout_method", "valid_usd"]
    )
    has_returned = col("next.initiated_at") <= col("initiated_at") + days(within_days)
    amount_change = when(has_returned, expr("next.valid_usd - valid_usd"))
    return (
        linked.filter("outcome IS NOT NULL")
        .groupBy("corridor", "outcome")
        .agg(
            count("*").alias("transfers"),
            count_if(has_returned).alias("returned"),
            count_if(has_returned & expr("next.payout_method != payout_method")).alias(
                "switched_method"
            ),
            count(amount_change).alias("compared"),
            count_if(amount_change < 0).alias("sent_less"),
            avg(amount_change).alias("mean_change_usd"),
        )
    )


def _filter_attributable_transfers(facts: DataFrame) -> DataFrame:
    """Keep transfers with a sender and a timestamp, and add ``valid_usd`` (null for invalid amounts)."""
    attributable = facts.filter("sender_id IS NOT NULL AND initiated_at IS NOT NULL")
    return attributable.withColumn(
        "valid_usd", expr("if(amount_is_valid, amount_usd, NULL)")
    )
