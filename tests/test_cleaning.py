"""Tests for event deduplication, derived fact columns and data quality reports."""

from datetime import date

import pytest

from lanewise.plans import cleaning, duplicates, quality
from tests.support import assert_same_rows, make_event, make_log_df, to_tuples

EARLY_TIMESTAMP = "2026-03-01 09:00:00"
SAMPLE_EVENTS = [
    make_event(1, "rank", status="initiated"),
    make_event(2, "rank"),
    make_event(3, "rank", status="failed", amount_usd="-1"),
    make_event(4, "later start"),
    make_event(5, "later start", initiated_at=EARLY_TIMESTAMP),
    make_event(6, "no start", initiated_at=""),
    make_event(7, "no start"),
    make_event(9, "tie"),
    make_event(8, "tie"),
    make_event(8, "tie"),
    make_event(10, "failure", status="failed"),
    make_event(11, "failure", status="in_transit"),
    make_event(12, "odd status", status="initiated", completed_at=None),
    make_event(13, "odd status", status="on_hold"),
    make_event(14, "NA", amount_usd="5f"),
    make_event(15, "  ", send_country="NA"),
    make_event(16, "backwards", authorized_at=EARLY_TIMESTAMP),
    make_event(17, "gap", authorized_at="", in_transit_at=EARLY_TIMESTAMP),
    make_event(
        18, "negative", authorized_at="", in_transit_at="", completed_at=EARLY_TIMESTAMP
    ),
    make_event(19, "in transit", status="failed", completed_at=""),
    make_event(20, "authorized", status="failed", completed_at="", in_transit_at=""),
    make_event(
        21,
        "initiated",
        status="failed",
        completed_at="",
        in_transit_at="",
        authorized_at="",
    ),
]


@pytest.fixture(scope="module")
def log(spark):
    return make_log_df(spark, SAMPLE_EVENTS)


@pytest.fixture(scope="module")
def facts(log):
    return {row.transaction_id: row for row in cleaning.build_facts(log).collect()}


def test_deduplication_ranks_by_status_then_initiated_at_then_event_seq(facts):
    expected = {
        "rank": 2,
        "later start": 4,
        "no start": 6,
        "tie": 9,
        "failure": 10,
        "odd status": 12,
    }
    assert {txn_id: facts[txn_id].event_seq for txn_id in expected} == expected


def test_drops_missing_ids_but_keeps_whitespace_ids(facts):
    assert "NA" not in facts and None not in facts
    assert facts["  "].corridor == "unknown -> South"


def test_durations_require_consistent_adjacent_timestamps(facts):
    expected = {
        "rank": (True, 3.0),
        "backwards": (False, None),
        "gap": (True, 3.0),
        "negative": (True, -1.0),
        "no start": (True, None),
        "failure": (True, None),
    }
    actual = {
        txn_id: (
            facts[txn_id].timestamps_consistent,
            facts[txn_id].time_to_completion_hours,
        )
        for txn_id in expected
    }
    assert actual == expected
    assert (facts["rank"].initiated_date, facts["no start"].initiated_date) == (
        date(2026, 3, 1),
        None,
    )


def test_lifecycle_stage_is_derived_from_non_null_timestamps(facts):
    expected = {
        "failure": "completed",
        "in transit": "failed_in_transit",
        "authorized": "failed_authorized",
        "initiated": "failed_initiated",
        "odd status": "unknown",
    }
    assert {txn_id: facts[txn_id].lifecycle_stage for txn_id in expected} == expected


def test_facts_are_independent_of_order_partitioning_and_duplicates(spark, facts):
    shuffled_df = make_log_df(spark, SAMPLE_EVENTS[::-1] + SAMPLE_EVENTS).repartition(5)
    assert_same_rows(cleaning.build_facts(shuffled_df), facts.values())


def test_quality_report_accounts_for_every_row(log):
    assert dict(to_tuples(quality.build_quality_report(log))) == {
        "rows_in": 22,
        "bad_amounts": 2,
        "missing_ids": 1,
        "duplicates_removed": 8,
        "rows_out": 13,
        "out_of_order": 1,
        "missing_initiated_at": 1,
        "negative_durations": 1,
        "completed": 8,
        "failed": 4,
        "other": 1,
    }


def test_superseded_events_include_winner_seq_and_reason(log):
    superseded_df = duplicates.find_superseded_events(log).select(
        "event_seq", "winner_seq", "reason"
    )
    assert sorted(to_tuples(superseded_df)) == [
        (1, 2, "status"),
        (3, 2, "status"),
        (5, 4, "initiated_at"),
        (7, 6, "initiated_at"),
        (8, 9, "arrival"),
        (11, 10, "status"),
        (13, 12, "status"),
    ]


def test_detects_out_of_order_timestamps_across_missing_stages(log):
    assert sorted(to_tuples(quality.find_out_of_order_timestamps(log))) == [
        ("backwards", "authorized", "initiated", 1.0, True),
        ("gap", "in_transit", "initiated", 1.0, False),
        ("negative", "completed", "initiated", 1.0, False),
    ]


def test_empty_log_reports_zero_for_every_metric_and_column(spark):
    empty_df = make_log_df(spark, [])
    assert [
        value for _, value in to_tuples(quality.build_quality_report(empty_df))
    ] == [0] * 11
    assert [row[1:] for row in to_tuples(quality.profile_columns(empty_df))] == [
        (0, 0, 0, 0, 0)
    ] * 12
