"""Additive metrics, which can be rolled up to any level and retracted by adding their negation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def sum_by_key(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Sum ``metrics`` per key, keeping the column names so that the result can be re-aggregated."""
    return df.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics)
    )


def negate_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Negate ``metrics`` to produce retraction rows that cancel ``df`` when summed with it."""
    return df.withColumns({name: -col(name) for name in metrics})


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
