"""Exact percentiles and other order statistics for groups of any size.

Spark's exact percentiles hold all of a group's distinct values in one task. Here a histogram first finds
the narrow value range (bracket) that contains each target rank, finer histograms refine brackets that still
have too many rows, and only the rows in the final brackets are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    when,
)

from lanewise.functions.columns import explode_records, build_struct
from lanewise.sources.workspace import materialize

RankRule = Callable[[Column], Column]

MAX_SORTED_ROWS = 200_000
_BINS_PER_LOG_UNIT = 16
_BINS_PER_REFINEMENT = 4096


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """For each group and ``name: percent``, return the smallest ``value`` with that percentage of rows at or below it.

    Keys and values must not be null.
    """
    rank_rules = {
        name: _make_percentile_rank_rule(percent)
        for name, percent in percentiles.items()
    }
    brackets = bracket_ranks(df, keys, rank_rules, max_sorted_rows)
    candidates = (
        _filter_to_brackets(df, brackets, keys)
        .groupBy(*keys, "target", "rank", "value")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "target").orderBy("value")
    )
    return (
        candidates.withColumn("seen", cumulative_count)
        .filter("seen >= rank")
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("target") == name, col("value"))).alias(name)
                for name in percentiles
            )
        )
    )


def bracket_ranks(
    df: DataFrame,
    keys: Sequence[str],
    rank_rules: Mapping[str, RankRule],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Find a narrow ``value`` range around each target rank; a rule maps a group's size to a 1-based rank.

    Returns one row per group and ``target`` (the rule's name) with ``group_size``, the inclusive range
    ``low`` to ``high``, and the ``rank`` of the target row among the ``size`` rows in that range. A range
    contains at most ``max_sorted_rows`` rows or a single distinct value.
    """
    value = col("value")
    log_bin = floor(signum(value) * log1p(F.abs(value) * 1024) * _BINS_PER_LOG_UNIT)
    targets = (
        build_struct(target=name, rank=rule(col("group_size")))
        for name, rule in rank_rules.items()
    )
    coarse_histogram = (
        _build_histogram(df, keys, log_bin)
        .withColumn("group_size", F.sum("size").over(Window.partitionBy(*keys)))
        .select("*", explode_records(targets))
    )
    brackets = materialize(_find_bins_containing_rank(coarse_histogram, keys))

    needs_refinement = (col("size") > max_sorted_rows) & (col("low") < col("high"))
    linear_bin = expr(f"floor((value - low) / (high - low) * {_BINS_PER_REFINEMENT})")
    while not brackets.filter(needs_refinement).isEmpty():
        candidates = _filter_to_brackets(df, brackets.filter(needs_refinement), keys)
        fine_histogram = _build_histogram(
            candidates, [*keys, "group_size", "target", "rank"], linear_bin
        )
        brackets = materialize(
            brackets.filter(~needs_refinement).unionByName(
                _find_bins_containing_rank(fine_histogram, keys)
            )
        )
    return brackets


def _make_percentile_rank_rule(percent: int) -> RankRule:
    return lambda group_size: greatest(ceil(group_size * percent / 100), lit(1))


def _build_histogram(
    df: DataFrame, keys: Sequence[str], bin_number: Column
) -> DataFrame:
    return (
        df.groupBy(*keys, bin_number.alias("bin"))
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .drop("bin")
    )


def _find_bins_containing_rank(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys, "target").orderBy("low")
    ) - col("size")
    return histogram.withColumn("rank", col("rank") - preceding_count).filter(
        "rank BETWEEN 1 AND size"
    )


def _filter_to_brackets(
    df: DataFrame, brackets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        df.select(*keys, "value")
        .join(brackets, list(keys))
        .filter("value BETWEEN low AND high")
    )
