"""Upsert late-arriving status events into a stored fact table without regressing a transfer's progress.

An update replaces the target row if its progress is equal or greater; see :func:`lifecycle.progress_sort_key`.
Updates are first deduplicated by id and materialized. The lookup of matching target rows reads only the columns
needed for the comparison, and avoids a shuffle as long as the ids are few enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from lanewise.functions import cells, lifecycle
from lanewise.functions.columns import column, quoted
from lanewise.functions.times import day_of
from lanewise.operators.totals import sum_by_key, union_by_name
from lanewise.plans.cleaning import build_facts
from lanewise.schema import ID_COLUMN
from lanewise.sources.date_partitions import (
    PARTITION_COLUMN,
    PREVIOUS_PARTITION_COLUMN,
    drop_replaced_rows,
)
from lanewise.sources.workspace import materialize

_MERGE_OUTCOMES = ("inserted", "updated", "stale")


def merge_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the full merged table, with ``change`` set to ``inserted``, ``updated`` or ``kept``."""
    return apply_upserts(target, materialize(compute_upserts(target, updates)))


def compute_upserts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return only the rows to insert or update, with their ``change`` and the replaced row's ``previous_date``."""
    candidates = _join_stored_progress(
        _deduplicate_updates(target.drop("change"), updates), target
    )
    return (
        candidates.withColumn("change", _merge_outcome())
        .filter("change != 'stale'")
        .drop("held")
    )


def apply_upserts(target: DataFrame, upserts: DataFrame) -> DataFrame:
    """Apply the result of :func:`compute_upserts` to the target table, marking unchanged rows as ``kept``."""
    unchanged = drop_replaced_rows(
        target.drop("change"), upserts, [ID_COLUMN]
    ).withColumn("change", lit("kept"))
    return unchanged.unionByName(upserts.drop(PREVIOUS_PARTITION_COLUMN))


def compute_daily_merge_outcomes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the most advanced update per id and day, with its ``load_outcome`` when merged in date order.

    Each update is compared with the maximum progress of the target row and earlier days' updates, so any
    number of days is evaluated in one table scan. The window runs over one row per id and day.
    """
    candidates = _deduplicate_updates(
        target,
        updates.withColumn("load_date", day_of("received_at")),
        per=["load_date"],
    )
    prior_days_window = (
        Window.partitionBy(ID_COLUMN)
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _join_stored_progress(candidates, target)
        .withColumn(
            "held",
            greatest(
                "held", F.max(lifecycle.progress_sort_key()).over(prior_days_window)
            ),
        )
        .withColumn("load_outcome", _merge_outcome())
        .drop("held")
    )


def summarize_daily_merges(
    updates: DataFrame, outcomes: DataFrame, initial_row_count: int
) -> DataFrame:
    """Summarize :func:`compute_daily_merge_outcomes` by day: rows read, outcome counts and table row count."""
    input_counts = updates.groupBy(day_of("received_at").alias("load_date")).agg(
        count("*").alias("rows_read"),
        count_if(cells.is_missing(ID_COLUMN)).alias("rows_without_id"),
    )
    outcome_counts = outcomes.groupBy("load_date").agg(
        *(
            count_if(col("load_outcome") == outcome).alias(outcome)
            for outcome in _MERGE_OUTCOMES
        )
    )
    daily_counts = sum_by_key(
        union_by_name(input_counts, outcome_counts),
        ["load_date"],
        ["rows_read", "rows_without_id", *_MERGE_OUTCOMES],
    )
    return daily_counts.withColumn(
        "table_rows",
        initial_row_count + F.sum("inserted").over(Window.orderBy("load_date")),
    )


def _deduplicate_updates(
    target: DataFrame, updates: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the most advanced update per id and ``per``, cast to the target schema with missing columns as null."""
    facts = build_facts(updates, per=per)
    source_dtypes = dict(facts.dtypes)

    def cast_to_target_type(name: str, dtype: str) -> Column | str:
        if source_dtypes.get(name) == dtype:
            return quoted(name)
        return (
            (column(name) if name in source_dtypes else lit(None))
            .try_cast(dtype)
            .alias(name)
        )

    return materialize(
        facts.select(
            *(cast_to_target_type(name, dtype) for name, dtype in target.dtypes), *per
        )
    )


def _join_stored_progress(candidates: DataFrame, target: DataFrame) -> DataFrame:
    """Left join the target row's progress (``held``) and partition date by id; both are null if unmatched."""
    matched = target.join(candidates.select(ID_COLUMN), ID_COLUMN, "semi")
    stored_progress = matched.select(
        ID_COLUMN,
        lifecycle.progress_sort_key().alias("held"),
        col(PARTITION_COLUMN).alias(PREVIOUS_PARTITION_COLUMN),
    )
    return candidates.join(stored_progress, ID_COLUMN, "left")


def _merge_outcome() -> Column:
    stored_progress = col("held")
    return (
        when(stored_progress.isNull(), "inserted")
        .when(lifecycle.progress_sort_key() >= stored_progress, "updated")
        .otherwise("stale")
    )
