"""Tests that sketch and sample estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from lanewise.functions.cells import MISSING_TOKENS
from lanewise.jobs.exports import export_sample
from lanewise.plans import estimates, queries, sampling
from lanewise.sources.tables import EVENTS, FACTS, read_table, table_path
from tests.support import make_log_df, read_table_rows, to_tuples


def iter_log_values(data_dir):
    for row in read_table_rows(data_dir, EVENTS):
        transaction_id = (
            None if row["transaction_id"] in MISSING_TOKENS else row["transaction_id"]
        )
        yield row["received_at"].date(), transaction_id, row["sender_id"]


def test_weekly_percentiles_have_rank_error_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, FACTS):
        day = row["initiated_date"]
        hours = row["time_to_completion_hours"]
        if day and row["payout_method"] is not None:
            group = (day - timedelta(days=day.weekday()), row["payout_method"])
            if (
                row["is_completed"]
                and row["amount_is_valid"]
                and row["amount_usd"] is not None
            ):
                groups[(*group, "amount_usd")].append(row["amount_usd"])
            if hours is not None and hours >= 0:
                groups[(*group, "hours")].append(hours)

    actual = to_tuples(queries.approx_weekly_percentiles(spark, data_dir))

    assert {row[:3]: row[3] for row in actual} == {
        group: len(values) for group, values in groups.items()
    }
    for row in actual:
        values = sorted(groups[row[:3]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) / len(values) <= quantile + 0.01
            assert bisect_right(values, estimate) / len(values) >= quantile - 0.01


def test_distinct_activity_is_exact_at_low_cardinality(spark, data_dir):
    rows = list(iter_log_values(data_dir))

    def count_distinct(day, window_days):
        window_rows = [row for row in rows if 0 <= (day - row[0]).days < window_days]
        return [len({row[column] for row in window_rows} - {None}) for column in (1, 2)]

    daily_counts = Counter(row[0] for row in rows)
    expected = {
        (day, count, *count_distinct(day, 1), *count_distinct(day, 30))
        for day, count in daily_counts.items()
    }
    assert set(to_tuples(queries.approx_distinct_activity(spark, data_dir))) == expected


def test_distinct_activity_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    log_df = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2026-03-01' + make_dt_interval(int(id % 2)) AS received_at",
        "concat('T', id) AS transaction_id",
        "bigint(NULL) AS sender_id",
    )
    actual = sorted(to_tuples(estimates.estimate_distinct_activity(log_df)))
    assert actual[1][2:] == pytest.approx((100_000, 0, 200_000, 0), rel=0.05)
    with_duplicates = sorted(
        to_tuples(
            estimates.estimate_distinct_activity(log_df.union(log_df).repartition(3))
        )
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in actual]


def assert_heavy_hitters(actual, exact_counts, total_rows):
    estimated_counts = {(kind, value): estimate for kind, value, estimate, _ in actual}
    assert len(estimated_counts) == len(actual) and {row[3] for row in actual} == {
        total_rows
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total_rows
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.001 * total_rows
        assert abs(estimate - exact_counts[key]) <= math.ceil(0.001 * total_rows)


def test_log_heavy_hitters_are_within_error_bounds(spark, data_dir):
    rows = list(iter_log_values(data_dir))
    counts = Counter(
        ("transaction", transaction_id)
        for _, transaction_id, _ in rows
        if transaction_id is not None
    )
    counts.update(
        ("sender", str(sender_id)) for _, _, sender_id in rows if sender_id is not None
    )
    assert_heavy_hitters(
        to_tuples(queries.approx_log_heavy_hitters(spark, data_dir)), counts, len(rows)
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 500 = 1 THEN 'edge' WHEN id % 1002 = 2 THEN 'rare' ELSE string(id) END AS transaction_id",
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS sender_id",
    )
    counts = Counter({("transaction", "edge"): 600, ("sender", "-1"): 100_000})
    assert_heavy_hitters(
        to_tuples(estimates.find_heavy_hitters(log_df)), counts, 300_000
    )
    assert to_tuples(estimates.find_heavy_hitters(make_log_df(spark, []))) == []


def test_stratified_sample_meets_corridor_quotas_with_representative_rates(
    spark, data_dir, tmp_path
):
    rows_by_corridor = defaultdict(list)
    for row in read_table_rows(data_dir, FACTS):
        rows_by_corridor[row["corridor"]].append(row)

    summary = to_tuples(
        export_sample(spark, table_path(data_dir, FACTS), str(tmp_path))
    )

    assert {row[0] for row in summary} == set(rows_by_corridor)
    for corridor, total, sample_size, *rates in summary:
        rows = rows_by_corridor[corridor]
        assert (total, sample_size) == (
            len(rows),
            min(len(rows), max(100, math.ceil(len(rows) / 10))),
        )
        exact_rates = [
            sum(row[flag] for row in rows) / total
            for flag in ("is_dropped_off", "is_failed")
        ]
        assert rates == pytest.approx(
            exact_rates,
            abs=1e-12 if sample_size == total else 2.5 / math.sqrt(sample_size),
        )

    ids = sorted(to_tuples(spark.read.parquet(str(tmp_path)).select("transaction_id")))
    resampled_df = sampling.stratified_sample(
        read_table(spark, data_dir, FACTS).repartition(5)
    )
    assert len(set(ids)) == len(ids) and ids == sorted(
        to_tuples(resampled_df.select("transaction_id"))
    )
