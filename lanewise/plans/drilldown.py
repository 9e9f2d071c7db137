"""Drill-down into the traffic segments that account for most of the value lost to smaller transfer sizes."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc

from lanewise.functions.columns import all_of, explode_records, build_struct
from lanewise.functions.lifecycle import is_paid
from lanewise.functions.numbers import round_half_even
from lanewise.operators.totals import sum_by_key
from lanewise.plans.tallies import lost_value, aggregate_period_measures
from lanewise.sources.workspace import materialize, create_small_dataframe

DIMENSIONS = ("send_country", "receive_country", "payout_method")

_MEASURE_COLUMNS = ("count_prior", "count_last", "value_prior_usd", "value_last_usd")
_RESULT_SCHEMA = (
    "step int, send_country string, receive_country string, payout_method string, "
    "count_prior bigint, count_last bigint, loss_usd double"
)


def compute_loss_drilldown(facts: DataFrame, max_steps: int = 10) -> DataFrame:
    """Greedily select the segment with the largest loss, then exclude its transfers to avoid double counting.

    A segment fixes two of the three ``DIMENSIONS``. The facts are pre-aggregated once by all three;
    each step runs a small job over those aggregates and collects a single row.
    """
    remaining = materialize(
        aggregate_period_measures(facts.filter(is_paid()), DIMENSIONS).select(
            *DIMENSIONS, *_MEASURE_COLUMNS
        )
    )
    segment_keys = explode_records(
        _segment_key(wildcard_dimension) for wildcard_dimension in DIMENSIONS
    )
    loss = round_half_even(lost_value(), 2).alias("loss_usd")
    result_rows = []
    for step in range(1, max_steps + 1):
        segment_rows = remaining.select(segment_keys, *_MEASURE_COLUMNS).dropna(
            thresh=2, subset=list(DIMENSIONS)
        )
        worst_segment = (
            sum_by_key(segment_rows, DIMENSIONS, _MEASURE_COLUMNS)
            .select(*DIMENSIONS, "count_prior", "count_last", loss)
            .filter("loss_usd > 0")
            .orderBy(desc("loss_usd"), *DIMENSIONS)
            .first()
        )
        if worst_segment is None:
            break
        result_rows.append({"step": step, **worst_segment.asDict()})
        remaining = remaining.filter(~_matches_segment(worst_segment))
    return create_small_dataframe(facts.sparkSession, result_rows, _RESULT_SCHEMA)


def _segment_key(wildcard_dimension: str) -> Column:
    return build_struct(
        **{
            name: None if name == wildcard_dimension else col(name)
            for name in DIMENSIONS
        }
    )


def _matches_segment(segment: Row) -> Column:
    return all_of(
        col(name).eqNullSafe(segment[name])
        for name in DIMENSIONS
        if segment[name] is not None
    )
