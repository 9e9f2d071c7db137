"""Partition pruning for fact tables partitioned by ``initiated_date``.

Spark cannot use Parquet statistics for ``timestamp_ntz`` columns, so a filter on ``initiated_at`` alone scans
every file. The filter can also be applied to the date column, but only if that is known to be derived from
``initiated_at``, as in the partitioned tables written by the load job. Other tables are not pruned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from lanewise.sources.files import Location

PARTITION_COLUMN = "initiated_date"
# In a change set, the partition date of the row being replaced.
PREVIOUS_PARTITION_COLUMN = "previous_date"
_PARTITION_METADATA = {"partitions_by_date_of": "initiated_at"}


def add_partition_metadata(facts: DataFrame, table_dir: Location) -> DataFrame:
    """Add partition metadata to the date column if ``table_dir`` is partitioned by it."""
    is_partitioned = any(
        name.startswith(f"{PARTITION_COLUMN}=") for name in table_dir.names()
    )
    return (
        facts.withMetadata(PARTITION_COLUMN, _PARTITION_METADATA)
        if is_partitioned
        else facts
    )


def is_partitioned_by_date(facts: DataFrame) -> bool:
    """Return whether the date column has the metadata set by :func:`add_partition_metadata`."""
    return (
        PARTITION_COLUMN in facts.columns
        and facts.schema[PARTITION_COLUMN].metadata == _PARTITION_METADATA
    )


def prune_date_partitions(
    facts: DataFrame, start_date: Column, end_date: Column | None = None
) -> DataFrame:
    """Prune partitions before ``start_date`` and after ``end_date`` if the table is partitioned by date.

    This only reduces I/O: the caller must still apply its own filter on ``initiated_at``.
    """
    if not is_partitioned_by_date(facts):
        return facts
    date = col(PARTITION_COLUMN)
    return facts.filter(
        date.isNull()
        | (
            date >= start_date
            if end_date is None
            else date.between(start_date, end_date)
        )
    )


def drop_replaced_rows(
    base_df: DataFrame, changes_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``base_df`` whose key is not in ``changes_df``.

    If the changes have ``PREVIOUS_PARTITION_COLUMN``, only affected dates are anti-joined, to avoid shuffling the rest.
    """
    if PREVIOUS_PARTITION_COLUMN not in changes_df.columns:
        return base_df.join(changes_df.select(*join_keys), list(join_keys), "anti")
    # Collect the dates as literals (at most one per calendar day) so Spark can prune partitions and row groups.
    is_affected = col(PARTITION_COLUMN).isNull() | col(PARTITION_COLUMN).isin(
        changes_df.agg(collect_set(PREVIOUS_PARTITION_COLUMN)).first()[0]
    )
    return base_df.filter(~is_affected).unionByName(
        base_df.filter(is_affected).join(changes_df, list(join_keys), "anti")
    )
