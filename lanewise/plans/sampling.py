"""Stratified sampling with a minimum sample size so that small corridors are represented."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
)

from lanewise.functions.columns import quoted
from lanewise.functions.numbers import deterministic_uniform
from lanewise.operators.order_statistics import bracket_ranks
from lanewise.schema import ID_COLUMN


def stratified_sample(
    facts: DataFrame, percent: int = 10, min_rows: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``percent`` of each corridor, rounded up, but at least ``min_rows`` (or all rows if fewer).

    ``corridor_transactions`` holds the corridor's row count, for weighting. The sample takes the rows with
    the smallest pseudorandom values, which depend only on ID and seed. A histogram locates the narrow range
    containing each corridor's cutoff, so only the rows in that range are sorted.
    """

    def sample_size(group_size: Column) -> Column:
        return least(
            group_size, greatest(ceil(group_size * percent / 100), lit(min_rows))
        )

    random_value = deterministic_uniform(ID_COLUMN, lit(seed))
    brackets = bracket_ranks(
        facts.select("corridor", random_value.alias("value")),
        ["corridor"],
        {"quota": sample_size},
    )
    cutoffs = brackets.select(
        "corridor", struct("low", "high", "rank", "group_size").alias("_cut")
    )
    candidates = facts.withColumn("_draw", random_value).join(cutoffs, "corridor")
    boundary_sample = (
        candidates.filter("_draw BETWEEN _cut.low AND _cut.high")
        .withColumn(
            "_rank",
            row_number().over(
                Window.partitionBy("corridor").orderBy("_draw", ID_COLUMN)
            ),
        )
        .filter("_rank <= _cut.rank")
        .drop("_rank")
    )
    sample = candidates.filter("_draw < _cut.low").unionByName(boundary_sample)
    return sample.selectExpr(
        *map(quoted, facts.columns), "_cut.group_size AS corridor_transactions"
    )


def compute_sample_rates(sample: DataFrame) -> DataFrame:
    """Estimate each corridor's drop-off and failure rates from a :func:`stratified_sample`."""
    return sample.groupBy("corridor").agg(
        F.max("corridor_transactions").alias("transactions"),
        count("*").alias("sample_rows"),
        expr("avg(int(is_dropped_off)) AS dropoff_rate"),
        expr("avg(int(is_failed)) AS failure_rate"),
    )
