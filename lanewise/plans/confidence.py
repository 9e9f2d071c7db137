"""Estimate confidence in the lane risk ranking with a Poisson bootstrap.

In each resample, every row gets a Poisson(1) weight. Rows with the same lane and measures are interchangeable,
and n of them have a combined Poisson(n) weight. The table is therefore pre-aggregated into such groups, whose
number is bounded by the lanes and the amounts in cents, and only the groups are resampled.
"""

import json
import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    element_at,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    rint,
    row_number,
    sequence,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from lanewise.operators.totals import sum_by_key
from lanewise.plans import kpis
from lanewise.plans.tallies import ALL_MEASURES
from lanewise.schema import LANE_COLUMNS

RESAMPLES = 200

_QUANTILES = (np.arange(1024) + 0.5) / 1024
# Above this mean, the Cornish-Fisher expansion approximates the Poisson quantiles as well as the lookup table would.
_TABULATED_MEANS = 16


def bootstrap_ranking_confidence(
    facts: DataFrame, num_resamples: int = RESAMPLES
) -> DataFrame:
    """Return each lane's ``risk_score``, its 90% bootstrap interval, and how often it ranks among the top lanes.

    Period boundaries come from the original table. A lane with no paid rows in a period of a resample scores 0
    and is not ranked in that resample. Weights are derived from hashes of the groups, so the result is deterministic.
    """
    # Fill null measures with 0, because the hash skips nulls.
    measures = (
        kpis.add_measures(facts)
        .dropna(subset=list(LANE_COLUMNS))
        .fillna(0, subset=list(ALL_MEASURES))
    )
    group_counts = measures.groupBy(*LANE_COLUMNS, *ALL_MEASURES).count()
    replicated = group_counts.withColumn(
        "resample", explode(sequence(lit(0), lit(num_resamples)))
    )
    is_original = col("resample") == 0
    row_count = col("count")
    weight = when(is_original, row_count).otherwise(
        _sample_poisson(row_count, xxhash64(*LANE_COLUMNS, *ALL_MEASURES, "resample"))
    )
    weighted = replicated.withColumn("times", weight).withColumns(
        {name: expr(f"{name} * times") for name in ALL_MEASURES}
    )

    scored = sum_by_key(weighted, ["resample", *LANE_COLUMNS], ALL_MEASURES).withColumn(
        "score", when(expr(kpis.RISK.condition), kpis.RISK.figures()["risk_score"])
    )
    rank = row_number().over(
        Window.partitionBy("resample").orderBy(desc_nulls_last("score"), *LANE_COLUMNS)
    )
    resampled_score = when(~is_original, coalesce("score", lit(0.0)))
    return (
        scored.withColumn(
            "is_top",
            ~is_original & col("score").isNotNull() & (rank <= kpis.NUM_TOP_LANES),
        )
        .groupBy(*LANE_COLUMNS)
        .agg(
            F.max(when(is_original, col("score"))).alias("risk_score"),
            sort_array(collect_list(resampled_score)).alias("scores"),
            (count_if("is_top") / num_resamples).alias("top3_share"),
        )
        .filter("risk_score IS NOT NULL")
        .select(
            *LANE_COLUMNS,
            "risk_score",
            element_at("scores", num_resamples // 20 + 1).alias("risk_low"),
            element_at("scores", -(num_resamples // 20) - 1).alias("risk_high"),
            "top3_share",
        )
    )


def _sample_poisson(mean: Column, hash_value: Column) -> Column:
    """Sample a Poisson variate by inverse transform of ``hash_value``; ``mean`` must be an integer of at least 1."""

    def compute_quantiles(rate: int) -> list[int]:
        pmf = [
            math.exp(-rate) * rate**count / math.factorial(count)
            for count in range(4 * rate + 9)
        ]
        return np.searchsorted(np.cumsum(pmf), _QUANTILES).tolist()

    quantile_index = pmod(hash_value, lit(len(_QUANTILES))).cast("int")
    lookup_table = _array_literal(
        [compute_quantiles(rate) for rate in range(1, _TABULATED_MEANS + 1)],
        "array<array<int>>",
    )
    z_score = get(
        _array_literal([NormalDist().inv_cdf(p) for p in _QUANTILES], "array<double>"),
        quantile_index,
    )
    expansion = rint(mean + sqrt(mean) * z_score + (z_score * z_score - 1) / 6).cast(
        "bigint"
    )
    return when(
        mean <= _TABULATED_MEANS,
        get(get(lookup_table, mean.cast("int") - 1), quantile_index),
    ).otherwise(expansion)


def _array_literal(values: list, data_type: str) -> Column:
    """Build a large array literal from JSON, which takes one JVM call instead of one per element."""
    return from_json(lit(json.dumps(values)), data_type)
