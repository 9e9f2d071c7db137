"""Tests that the iterative analyses match row-level, brute-force reference implementations."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from lanewise.plans import clipping, drilldown, failures, queries, value_history
from lanewise.sources.tables import FACTS, read_table
from tests.support import (
    NOON,
    assert_same_rows,
    make_fact,
    make_facts_df,
    read_table_rows,
    to_tuples,
)


def read_paid_rows(data_dir):
    rows = read_table_rows(data_dir, FACTS)
    return [
        row
        for row in rows
        if row["is_completed"]
        and row["amount_is_valid"]
        and row["amount_usd"] is not None
    ]


def clip(amounts):
    inliers, passes = amounts, 0
    while passes < 10 and len(inliers) > 1:
        mean, max_deviation = statistics.mean(inliers), 3 * statistics.stdev(inliers)
        remaining = [
            amount for amount in inliers if abs(amount - mean) <= max_deviation
        ]
        if remaining == inliers:
            break
        inliers, passes = remaining, passes + 1
    return (
        len(amounts),
        statistics.mean(amounts),
        len(inliers),
        statistics.mean(inliers),
        passes,
    )


def fit_effects(rows, passes):
    rows = [row for row in rows if row["payout_method"] is not None]
    total = Counter((row["corridor"], row["payout_method"]) for row in rows)
    failed = Counter(
        (row["corridor"], row["payout_method"]) for row in rows if row["is_failed"]
    )
    factors = [{}, {method: 1.0 for _, method in total}]
    for axis in [0, 1] * passes:
        observed, exposure = Counter(), Counter()
        for lane in total:
            observed[lane[axis]] += failed[lane]
            exposure[lane[axis]] += total[lane] * factors[1 - axis][lane[1 - axis]]
        factors[axis] = {
            label: observed[label] / exposure[label] if exposure[label] else 0.0
            for label in exposure
        }
    return [
        (
            *lane,
            total[lane],
            failed[lane],
            corridor_factor,
            method_factor,
            total[lane] * corridor_factor * method_factor,
        )
        for lane in total
        for corridor_factor, method_factor in [
            (factors[0][lane[0]], factors[1][lane[1]])
        ]
    ]


def test_sigma_clipping_matches_brute_force(spark, data_dir):
    lane_amounts = defaultdict(list)
    for row in read_paid_rows(data_dir):
        lane_amounts[row["corridor"], row["payout_method"]].append(row["amount_usd"])
    expected = [
        (*lane, *clip(amounts))
        for lane, amounts in lane_amounts.items()
        if lane[1] is not None
    ]
    assert_same_rows(queries.clipped_atv(spark, data_dir), expected)


def test_sigma_clipping_stops_after_ten_passes_and_preserves_constant_lanes(spark):
    lane_amounts = {
        "single": [7.0],
        "equal": [0.1] * 30,
        "equal but one": [0.1] * 30 + [1e6],
        "large and close": [999_999.99] * 20 + [1e6] * 20 + [999_999.0],
        "long tail": [0.01] * 40 + [0.01 * 4**power for power in range(1, 14)],
    }
    rows = [
        make_fact(0, amount, payout_method=name)
        for name, amounts in lane_amounts.items()
        for amount in amounts
    ]
    expected = [
        ("North -> South", name, *clip(amounts))
        for name, amounts in lane_amounts.items()
    ]
    assert expected[-1][-1] == 10
    assert_same_rows(
        clipping.compute_sigma_clipped_atv(make_facts_df(spark, rows)), expected
    )


def test_effects_match_brute_force(spark, data_dir):
    expected = fit_effects(read_table_rows(data_dir, FACTS), passes=25)
    assert_same_rows(queries.failure_corridor_method_effects(spark, data_dir), expected)


def test_effects_match_brute_force_without_partition_coalescing(
    spark, awkward_dir, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    effects_df = failures.fit_corridor_method_effects(
        read_table(spark, awkward_dir, FACTS)
    )
    assert_same_rows(
        effects_df, fit_effects(read_table_rows(awkward_dir, FACTS), passes=25)
    )


def test_drilldown_matches_brute_force(spark, data_dir):
    rows = [row for row in read_paid_rows(data_dir) if row["initiated_at"]]
    cutoff = max(row["initiated_at"] for row in rows) - timedelta(days=30)
    rows = [row for row in rows if row["initiated_at"] >= cutoff - timedelta(days=30)]

    def get_segments(row):
        send, receive, method = (row[name] for name in drilldown.DIMENSIONS)
        candidates = [
            (send, receive, None),
            (send, None, method),
            (None, receive, method),
        ]
        return [segment for segment in candidates if segment.count(None) == 1]

    expected = []
    for step in range(1, 11):
        amounts = defaultdict(lambda: ([], []))
        for row in rows:
            for segment in get_segments(row):
                amounts[segment][row["initiated_at"] >= cutoff].append(
                    row["amount_usd"]
                )
        losses = {
            segment: round(
                (statistics.mean(prior) - statistics.mean(recent)) * len(recent), 2
            )
            for segment, (prior, recent) in amounts.items()
            if prior and recent
        }
        worst_segment = min(
            losses,
            key=lambda segment: (-losses[segment], [label or "" for label in segment]),
        )
        if losses[worst_segment] <= 0:
            break
        expected.append(
            (
                step,
                *worst_segment,
                *map(len, amounts[worst_segment]),
                losses[worst_segment],
            )
        )
        rows = [row for row in rows if worst_segment not in get_segments(row)]

    assert len(expected) > 3
    assert_same_rows(queries.atv_loss_drilldown(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("later", "expected"),
    [(60.0, [(1, None, "South", "cash_pickup", 1, 1, 40.0)]), (100.0, [])],
)
def test_drilldown_breaks_ties_with_nulls_first_and_stops_when_no_loss_remains(
    spark, later, expected
):
    facts_df = make_facts_df(
        spark, [make_fact(1, 100.0, at=NOON - timedelta(days=40)), make_fact(2, later)]
    )
    assert to_tuples(drilldown.compute_loss_drilldown(facts_df)) == expected


def test_change_point_ties_resolve_to_earliest_date(spark):
    rows = [
        make_fact(0, 0.1, at=NOON + timedelta(days=day))
        for day in range(20)
        for _ in range(1 + day % 5)
    ]
    assert (
        value_history.detect_change_points(make_facts_df(spark, rows))
        .first()
        .change_date
        == (NOON + timedelta(days=7)).date()
    )
