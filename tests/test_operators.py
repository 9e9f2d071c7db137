"""Tests that the skew-resistant operators match their naive, single-task equivalents."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lead, spark_partition_id

from lanewise.operators.best_row import max_row_per_key, min_row_per_key
from lanewise.operators.group_summary import with_group_summary
from lanewise.operators.next_row import with_next_row
from lanewise.operators.order_statistics import bracket_ranks, exact_percentiles
from tests.support import assert_same_rows, to_tuples

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key, and half of those share one time value."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "if(id % 2 = 0, -1, id % 301) AS key",
        "if(id % 4 = 0, 0, hash(id) % 50) AS time",
        "nullif(id % 7, 3) AS v",
    )


def max_partition_size(df):
    return max(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


def test_min_and_max_row_per_key_preserve_full_rows_and_special_column_names(spark):
    df = spark.createDataFrame(
        pa.table(
            {"a.b`c": ["x", None, "z"], "key": [1, 1, 2], "order": [None, 5, None]}
        )
    )
    assert_same_rows(
        max_row_per_key(df, ["key"], ["order"]), [(None, 1, 5), ("z", 2, None)]
    )
    assert_same_rows(
        min_row_per_key(df, ["key"], ["order"]), [("x", 1, None), ("z", 2, None)]
    )


def test_group_summary_matches_window_aggregate_and_avoids_partition_skew(
    skewed, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual_df = with_group_summary(
        skewed, "key", "id", {"total": (F.sum, col("v")), "last": (F.max, col("id"))}
    )
    window = Window.partitionBy("key")
    expected_df = skewed.select("id", F.sum("v").over(window), F.max("id").over(window))
    assert_same_rows(actual_df.select("id", "total", "last"), expected_df)
    assert max_partition_size(actual_df) < NUM_ROWS / 4


def test_next_row_matches_lead_and_avoids_partition_skew(skewed, settings):
    settings("spark.sql.adaptive.enabled", "false")
    actual_df = with_next_row(skewed, "key", ["time", "id"], ["v"])
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.select("id", lead("id").over(window), lead("v").over(window))
    assert_same_rows(
        actual_df.selectExpr("id", "next.id AS next_id", "next.v"), expected_df
    )
    assert max_partition_size(actual_df) < NUM_ROWS / 4


@pytest.mark.parametrize("max_sorted_rows", [100_000, 5])
def test_percentiles_are_exact_for_skewed_and_tied_values(spark, max_sorted_rows):
    rng = random.Random(1)
    groups = defaultdict(
        list,
        single=[4.0],
        pair=[2.0, 1.0],
        equal=[0.0] * 50,
        hundred=list(map(float, range(100))),
    )
    for _ in range(2000):
        groups["narrow"].append(24 + rng.random() ** 4 * 1e-7)
        groups["wide"].append(rng.choice((-1, 1)) * rng.lognormvariate(0, 8))
        groups["tied"].append(rng.choice((1.0, 1.0, 1.0, 1.001, rng.random())))
    rows = [
        {"group": group, "value": value}
        for group, values in groups.items()
        for value in values
    ]
    percents = {"least": 0, "median": 50, "p99": 99, "most": 100}

    actual_df = exact_percentiles(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        ["group"],
        percents,
        max_sorted_rows,
    )

    assert set(to_tuples(actual_df)) == {
        (
            group,
            *(
                sorted(values)[max(1, -(-percent * len(values) // 100)) - 1]
                for percent in percents.values()
            ),
        )
        for group, values in groups.items()
    }


def test_rank_brackets_narrow_to_max_sorted_rows(spark):
    values_df = spark.range(50_000).selectExpr("1 AS key", "24 + id * 1e-9 AS value")
    bracket = bracket_ranks(
        values_df, ["key"], {"middle": lambda size: floor(size / 2)}, 100
    ).first()
    assert bracket.size <= 100
    assert bracket.low + (bracket.rank - 1) * 1e-9 == pytest.approx(
        24 + 24_999e-9, abs=1e-12
    )
