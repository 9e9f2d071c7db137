"""A skew-resistant ``lead``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lead,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from lanewise.functions.numbers import deterministic_uniform
from lanewise.session import get_shuffle_partitions

RANGE_ID = "_piece"
MAX_RANGE_BOUNDARIES = 65_535
_BOUNDARIES_PER_PARTITION = 15


def with_next_row(
    df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of the ``order`` and ``carry`` columns of the key's next row (null for its last row).

    ``key`` must not be null and ``order`` must be unique within a key. A fixed-size random sample of rows
    provides boundaries that split large keys into ranges of similar size, and the window runs per range.
    Each boundary is the first row of its range, so it also follows the last row of the previous range.
    Sampling affects only partition balance, never the result, and the rows are shuffled once.
    """
    return with_next_row_and_range_id(df, key, order, carry).drop(RANGE_ID)


def with_next_row_and_range_id(
    df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Like :func:`with_next_row`, but keep ``RANGE_ID`` so that further windows per range need no shuffle."""
    num_boundaries = min(
        MAX_RANGE_BOUNDARIES,
        _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    row_struct = struct(*order, *carry)
    with_boundaries = df.join(
        broadcast(_sample_range_boundaries(df, key, row_struct, num_boundaries)),
        key,
        "left",
    )

    # Count the boundaries at or before each row with a binary search unrolled into projections.
    range_id = col(RANGE_ID)
    with_range_id = with_boundaries.withColumn(RANGE_ID, lit(0))
    for step in (2**bit for bit in reversed(range(num_boundaries.bit_length()))):
        reaches_boundary = get("_fences", range_id + (step - 1)) <= row_struct
        with_range_id = with_range_id.withColumn(
            RANGE_ID, when(reaches_boundary, range_id + step).otherwise(range_id)
        )

    range_window = Window.partitionBy(key, RANGE_ID).orderBy(*order)
    return (
        with_range_id.withColumn("_next_fence", get("_fences", range_id))
        .drop("_fences")
        .withColumn(
            "next", coalesce(lead(row_struct).over(range_window), "_next_fence")
        )
        .drop("_next_fence")
    )


def _sample_range_boundaries(
    df: DataFrame, key: str, row_struct: Column, max_boundaries: int
) -> DataFrame:
    """Sample a sorted boundary array per key; capping the total at ``max_boundaries`` makes it safe to broadcast."""
    fraction = df.agg(try_divide(lit(2.0 * max_boundaries), count("*"))).scalar()
    return (
        df.select(
            key,
            row_struct.alias("fence"),
            deterministic_uniform(key, row_struct).alias("draw"),
        )
        .filter(col("draw") < fraction)
        .orderBy("draw")
        .limit(max_boundaries)
        .groupBy(key)
        .agg(sort_array(collect_list("fence")).alias("_fences"))
    )
