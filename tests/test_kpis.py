"""Tests for the standard KPI views and dashboard filters against hand-calculated results."""

from datetime import date, datetime

import pytest

from lanewise.plans import dashboard, kpis, report
from lanewise.plans.selections import Selection, drill_through
from tests.support import assert_same_rows, make_fact, make_facts_df, to_tuples

SPEEDS = {"cash": "instant", "bank": "slow"}
ROWS = [
    make_fact(
        name, amount, status, initiated_at and datetime.fromisoformat(initiated_at)
    )
    | {
        "corridor": corridor,
        "payout_method": method,
        "delivery_speed_label": SPEEDS[method],
    }
    for name, corridor, method, amount, status, initiated_at in [
        ("prior", "A", "cash", 200.0, "completed", "2025-04-10"),
        ("last edge", "A", "cash", 100.0, "completed", "2025-05-02"),
        ("anchor", "A", "cash", 100.0, "completed", "2025-06-01"),
        ("failed", "A", "cash", 50.0, "failed", "2025-05-20"),
        ("after anchor", "A", "cash", 70.0, "failed", "2025-06-03"),
        ("old", "A", "cash", 80.0, "in_transit", "2025-03-01"),
        ("prior edge", "A", "bank", 300.0, "completed", "2025-04-02"),
        ("last", "A", "bank", 330.0, "completed", "2025-05-15"),
        ("too early", "A", "bank", 999.0, "completed", "2025-04-01 23:59:59"),
        ("only last", "B", "cash", 40.0, "completed", "2025-05-10"),
        ("invalid", "B", "cash", -5.0, "completed", "2025-04-20"),
        ("blank", "B", "cash", None, "initiated", None),
    ]
]
EXPECTED_VIEW_ROWS = {
    kpis.dropoff_by_corridor: [("A", 9, 3, 33.3), ("B", 3, 1, 33.3)],
    kpis.atv_by_payout_method: [("cash", 4, 110.0), ("bank", 3, 543.0)],
    kpis.failure_by_lane: [
        ("A", "cash", 6, 2, 33.3),
        ("A", "bank", 3, 0, 0.0),
        ("B", "cash", 3, 0, 0.0),
    ],
    kpis.speed_comparison: [("instant", 22.2, 110.0, 9), ("slow", 0.0, 543.0, 3)],
    kpis.atv_trend: [("A", 250.0, 176.67, -29.3)],
    kpis.problem_areas: [
        ("A", "cash", 2, -50.0, 33.3, 267.0, 200.0),
        ("A", "bank", 1, 10.0, 0.0, 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def facts(spark):
    return make_facts_df(spark, ROWS)


@pytest.mark.parametrize("view", EXPECTED_VIEW_ROWS, ids=lambda view: view.__name__)
def test_view_returns_expected_rows_and_preserves_columns_when_empty(facts, view):
    assert to_tuples(view(facts)) == EXPECTED_VIEW_ROWS[view]
    empty_df = view(facts.limit(0))
    assert (to_tuples(empty_df), empty_df.columns) == ([], view(facts).columns)


def test_trend_unpivot_and_failure_rate_pivot(facts):
    unpivoted_df = kpis.unpivot_trend_by_period(kpis.atv_trend(facts))
    assert to_tuples(unpivoted_df) == [
        ("A", "Prior 30 days", 250.0),
        ("A", "Last 30 days", 176.67),
    ]
    pivoted_df = kpis.pivot_failure_rates(kpis.failure_by_lane(facts), ["cash", "bank"])
    assert_same_rows(pivoted_df, [("A", 33.3, 0.0), ("B", 0.0, None)])


def test_report_omits_trend_and_ranking_for_short_history(facts):
    sections_df = (
        report.build_kpi_report(facts.filter("initiated_at >= '2025-05-05'"))
        .select("section")
        .distinct()
    )
    assert {section for (section,) in to_tuples(sections_df)} == {
        "dropoff",
        "atv",
        "failure",
        "speed",
    }


def test_default_filters_exclude_invalid_amounts(facts):
    assert to_tuples(dashboard.get_facet_bounds(facts)) == [
        (date(2025, 3, 1), date(2025, 6, 3), 40.0, 999.0, 999.0)
    ]
    assert to_tuples(dashboard.compute_default_view_metrics(facts)) == [
        ("all", 12, 8, 66.7, 2, 16.7, 295.57),
        ("default", 11, 7, 63.6, 2, 18.2, 295.57),
    ]


def test_label_filter_without_options_is_skipped(spark):
    metrics_df = dashboard.compute_default_view_metrics(
        make_facts_df(spark, [make_fact(1, payout_method=None)])
    )
    assert [row.total_transactions for row in metrics_df.collect()] == [1, 1]


def test_empty_table_has_fallback_bounds_and_zero_counts(facts):
    empty_df = facts.limit(0)
    assert to_tuples(dashboard.get_facet_bounds(empty_df)) == [
        (None, None, 0.0, 2500.0, 2500.0)
    ]
    assert [
        row[1:] for row in to_tuples(dashboard.compute_default_view_metrics(empty_df))
    ] == [(0, 0, None, 0, None, None)] * 2
    assert to_tuples(kpis.build_kpi_cube(empty_df)) == []


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (
            Selection(corridors=["B"], start_date=date(2030, 1, 1)),
            {"only last", "invalid", "blank"},
        ),
        (
            Selection(start_date=date(2025, 4, 1), end_date=date(2025, 4, 1)),
            {"too early", "blank"},
        ),
        (Selection(start_date=date(2025, 6, 1), end_date=date(2025, 4, 1)), {"blank"}),
        (Selection(min_amount=40, max_amount=50), {"only last", "failed", "blank"}),
        (
            Selection(payout_methods=["cash"], statuses=["failed", "Completed"]),
            {"failed", "after anchor"},
        ),
    ],
)
def test_drill_through_returns_rows_matching_selection(facts, selection, expected):
    assert {
        row.transaction_id for row in drill_through(facts, selection).collect()
    } == expected
