"""Add group-level aggregates to every row, using salting to avoid shuffling a whole group to one task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from lanewise.session import get_shuffle_partitions

AggregateSpec = tuple[Callable[[Column | str], Column], Column]

_SALTS_PER_PARTITION = 4


def with_group_summary(
    df: DataFrame, key: str, spread_by: str, summaries: Mapping[str, AggregateSpec]
) -> DataFrame:
    """Add a column for each ``name: (aggregate, value)``, aggregated over all rows with the same key.

    Equivalent to ``aggregate(value).over(Window.partitionBy(key))``, except that rows with a null key get
    nulls. The aggregate must be able to merge its own partial results, as ``min``, ``max`` and ``sum``
    do. Rows are salted by ``spread_by``, a column that varies within a group. The final aggregation
    reads only one partial result per salt, and is joined back on key and salt.
    """
    salt_bits = (
        _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    salted = df.withColumn(
        "_salt", shiftrightunsigned(xxhash64(spread_by), 64 - salt_bits)
    )
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(
            aggregate(value).alias(name)
            for name, (aggregate, value) in summaries.items()
        )
    )
    key_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: aggregate(name).over(key_window)
            for name, (aggregate, _) in summaries.items()
        }
    )
    # There are about as many aggregate rows as input rows, so a low size estimate must not trigger a broadcast.
    return salted.join(final_aggs.hint("merge"), [key, "_salt"], "left").drop("_salt")
