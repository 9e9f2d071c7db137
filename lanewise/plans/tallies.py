"""Row-level measures for the counts and sums from which every rate and mean is derived.

The measures are additive, so they support map-side aggregation, rollups and retraction. The optimizer
prunes any that a query does not use, along with their source columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from lanewise.functions.lifecycle import is_paid
from lanewise.functions.times import days
from lanewise.operators.totals import sum_by_key
from lanewise.sources.date_partitions import prune_date_partitions

PERIOD_DAYS = 30

_OUTCOME_MEASURE_EXPRS = {
    "transactions": "1",
    "completed": "int(is_completed)",
    "failed": "int(is_failed)",
    "dropped_off": "int(is_dropped_off)",
    "paid_count": "int(is_paid)",
    "paid_usd": "if(is_paid, amount_usd, 0)",
}
_PERIOD_MEASURE_EXPRS = {
    "total_prior": "int(in_prior)",
    "total_last": "int(in_last)",
    "failed_prior": "int(in_prior AND is_failed)",
    "failed_last": "int(in_last AND is_failed)",
    "count_prior": "int(in_prior AND is_paid)",
    "count_last": "int(in_last AND is_paid)",
    "value_prior_usd": "if(in_prior AND is_paid, amount_usd, 0)",
    "value_last_usd": "if(in_last AND is_paid, amount_usd, 0)",
}
OUTCOME_MEASURES = tuple(_OUTCOME_MEASURE_EXPRS)
PERIOD_MEASURES = tuple(_PERIOD_MEASURE_EXPRS)
ALL_MEASURES = (*OUTCOME_MEASURES, *PERIOD_MEASURES)

PAID_IN_BOTH_PERIODS = "count_prior > 0 AND count_last > 0"


def latest_paid_time(facts: DataFrame) -> Column:
    """Return the period anchor as a scalar subquery: the latest paid ``initiated_at``, independent of today's date."""
    return facts.filter(is_paid()).agg(F.max("initiated_at")).scalar()


def filter_to_periods(facts: DataFrame) -> DataFrame:
    """Filter to the two periods, pruning older date partitions, and add the ``PERIOD_MEASURES``."""
    anchor = latest_paid_time(facts)
    start = anchor - days(2 * PERIOD_DAYS)
    return add_period_measures(
        prune_date_partitions(facts, start.cast("date")).filter(
            col("initiated_at") >= start
        ),
        anchor,
    )


def add_outcome_measures(facts: DataFrame) -> DataFrame:
    """Add the ``OUTCOME_MEASURES`` to each row."""
    return _add_measure_columns(facts, _OUTCOME_MEASURE_EXPRS)


def add_period_measures(facts: DataFrame, anchor: Column) -> DataFrame:
    """Add the ``PERIOD_MEASURES`` to each row.

    The last period starts 30 days before ``anchor`` and is open-ended; the prior period is the preceding 30 days.
    ``total_*`` and ``failed_*`` consider all rows; ``count_*`` and ``value_*`` consider only paid rows.
    """
    age = anchor - col("initiated_at")
    flags = {
        "in_last": age <= days(PERIOD_DAYS),
        "in_prior": (age > days(PERIOD_DAYS)) & (age <= days(2 * PERIOD_DAYS)),
    }
    return _add_measure_columns(facts.withColumns(flags), _PERIOD_MEASURE_EXPRS)


def aggregate_outcome_measures(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``OUTCOME_MEASURES`` per key, excluding rows with a null key."""
    return sum_by_key(
        add_outcome_measures(facts.dropna(subset=list(keys))), keys, OUTCOME_MEASURES
    )


def aggregate_period_measures(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``PERIOD_MEASURES`` for each key present in either period, including null keys."""
    return sum_by_key(filter_to_periods(facts), keys, PERIOD_MEASURES)


def mean_amount() -> Column:
    """Return the ATV from aggregated measures, or null if there are no paid rows."""
    return try_divide("paid_usd", "paid_count")


def prior_mean() -> Column:
    """Return the prior period's ATV, or null if it has no paid rows."""
    return try_divide("value_prior_usd", "count_prior")


def last_mean() -> Column:
    """Return the last period's ATV, or null if it has no paid rows."""
    return try_divide("value_last_usd", "count_last")


def lost_value() -> Column:
    """Return the last period's total paid shortfall relative to the prior ATV; negative if ATV increased."""
    return (prior_mean() - last_mean()) * col("count_last")


def _add_measure_columns(facts: DataFrame, measure_exprs: dict[str, str]) -> DataFrame:
    flagged = facts.withColumn("is_paid", is_paid())
    return flagged.withColumns(
        {name: F.expr(expr) for name, expr in measure_exprs.items()}
    )
