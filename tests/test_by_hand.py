"""Edge case tests for the analytical queries, using small inputs and hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from lanewise.plans import queries
from lanewise.sources.tables import CATALOG, EVENTS, FACTS, LEGACY_FACTS, SELECTIONS
from tests.support import (
    NOON,
    assert_same_rows,
    make_event,
    make_fact,
    to_tuples,
    write_table,
)

WAY = "North -> South"
CASH = "cash_pickup"
BANK = "bank_transfer"
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TODAY = NOON.date()
MIDNIGHT = datetime(2026, 3, 2)
PRIOR = NOON - 40 * DAY


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes the given tables to a temporary directory and runs a query on them."""

    def run_query(query, tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return to_tuples(query(spark, str(tmp_path)))

    return run_query


def test_id_variants_report_canonical_spelling_and_false_dropoffs(result):
    events = [
        make_event(1, "T1"),
        make_event(2, "T1"),
        *[make_event(3, "t1", status="initiated")] * 3,
        make_event(4, " T1"),
    ]
    events += [make_event(5, "T2"), make_event(6, " "), make_event(7, "  ")]
    expected = [("t1", 1, "T1", 2, True), (" T1", 1, "T1", 2, False)]
    assert_same_rows(result(queries.id_spelling_variants, {EVENTS: events}), expected)


def test_label_variants_are_matched_per_column(result):
    rows = [make_fact(1), make_fact(2), make_fact(3, payout_method="CASH_PICKUP")]
    rows.append(make_fact(4, receive_country="north", payout_method=None))
    assert result(queries.label_spelling_variants, {FACTS: rows}) == [
        ("payout_method", "CASH_PICKUP", 1, CASH, 2)
    ]


def test_audit_counts_derived_column_mismatches(result):
    timing = {"completed_at": NOON + 2 * HOUR, "time_to_completion_hours": 2.0}
    rows = [
        make_fact("a", **timing),
        make_fact("b", **timing)
        | {"time_to_completion_hours": 3.0, "corridor": "East -> South"},
    ]
    rows.append(make_fact("c", -1.0) | {"amount_is_valid": True, "corridor": "Nowhere"})
    audit = result(queries.fact_table_audit, {FACTS: rows})
    expected = [
        ("amount_is_valid", 3, 1, "c"),
        ("corridor", 3, 2, "b"),
        ("time_to_completion_hours", 3, 1, "b"),
    ]
    assert_same_rows([row for row in audit if row[2]], expected)
    assert len(audit) == 9


def test_key_findings(result):
    rows = [
        make_fact(1, 200.0, at=PRIOR),
        make_fact(2, 100.0),
        make_fact(3, status="failed"),
        make_fact(4, status="failed"),
    ]
    bank_rows = [
        make_fact(5, 400.0, at=PRIOR),
        make_fact(6, 300.0),
        make_fact(7, 300.0),
        make_fact(8, status="failed"),
    ]
    rows += [row | {"payout_method": BANK} for row in bank_rows] + [
        make_fact(9, 100.0, corridor="B")
    ]
    expected = [
        ("paid_value_change_pct", "all", 33.3),
        ("paid_count_change_pct", "all", 100.0),
        ("atv_change_pct", "all", -33.3),
        ("lowest_atv_change_pct", WAY, -22.2),
        ("highest_atv_change_pct", WAY, -22.2),
        ("lowest_dropoff_rate_pct", "B", 0.0),
        ("highest_dropoff_rate_pct", WAY, 37.5),
        ("lowest_atv_usd", CASH, 133.33),
        ("highest_atv_usd", BANK, 333.33),
        ("failure_times_bank", f"{WAY} by {CASH}", 2.0),
        ("recoverable_monthly_usd", f"{WAY} by {CASH}", 100.0),
        ("recoverable_monthly_usd", f"{WAY} by {BANK}", 200.0),
        ("recoverable_monthly_usd", "top lanes together", 300.0),
    ]
    assert_same_rows(result(queries.key_findings, {FACTS: rows}), expected)


def test_each_saved_filter_has_its_own_rows_anchor_and_failure_rate(result):
    rows = [
        make_fact(1, 400.0, at=NOON - 75 * DAY),
        make_fact(2, 200.0, at=PRIOR),
        make_fact(3, 100.0),
    ]
    rows.append(make_fact(4, None, "failed", at=None))
    saved_filters = [
        {
            "filter_id": 1,
            "corridors": [WAY, WAY, None],
            "statuses": [],
            "start_date": date(2030, 1, 1),
        },
        {"filter_id": 2, "min_amount": 200.0, "statuses": ["completed"]},
        {"filter_id": 3, "start_date": TODAY, "end_date": PRIOR.date()},
        {"filter_id": 4, "payout_methods": ["CASH_PICKUP", None]},
    ]
    tables = {FACTS: rows, SELECTIONS: saved_filters}
    kpis = [
        (1, 4, 3, 75.0, 1, 25.0, 233.33),
        (2, 2, 2, 100.0, 0, 0.0, 300.0),
        (3, 1, 0, 0.0, 1, 100.0, None),
    ]
    assert_same_rows(
        result(queries.filtered_kpi_rows, tables),
        [*kpis, (4, 0, 0, None, 0, None, None)],
    )
    trends = [(1, NOON, WAY, 200.0, 100.0, -50.0), (2, PRIOR, WAY, 400.0, 200.0, -50.0)]
    assert_same_rows(result(queries.filtered_atv_trend, tables), trends)
    lanes = [
        (1, 1, WAY, CASH, 1, -50.0, 25.0, 62.0, 100.0),
        (2, 1, WAY, CASH, 1, -50.0, 0.0, 50.0, 200.0),
    ]
    assert_same_rows(result(queries.filtered_problem_areas, tables), lanes)


def test_status_history_adds_a_version_only_for_a_higher_ranked_status(result):
    arrivals = [
        (1, "authorized", 0),
        (2, "initiated", 1),
        (3, "failed", 2),
        (4, "completed", 2),
        (5, "completed", 3),
    ]
    events = [
        make_event(seq, status=status, received_at=NOON + hours * HOUR)
        for seq, status, hours in arrivals
    ] * 2
    later = NOON + 2 * HOUR
    expected = [
        (1, "authorized", 1, NOON, later),
        (2, "failed", 3, later, later),
        (3, "completed", 4, later, None),
    ]
    assert_same_rows(
        result(queries.status_history, {EVENTS: events}),
        [("T1", *period) for period in expected],
    )


def test_late_event_thresholds_are_exclusive(result):
    completed_at = NOON + HOUR
    events = [
        make_event(seq, f"T{seq}", received_at=completed_at + delay)
        for seq, delay in enumerate((HOUR, DAY, DAY + TICK), 1)
    ]
    null_timestamps = dict.fromkeys(
        ("initiated_at", "authorized_at", "in_transit_at", "completed_at")
    )
    events += [
        make_event(0, "T2", status="failed", **null_timestamps),
        *[make_event(9, "T2", status="failed")] * 2,
    ]
    expected = [
        (TODAY, "completed", 1, 0, 0, 0, 0),
        (TODAY + DAY, "completed", 2, 0, 2, 1, 0),
    ]
    assert_same_rows(
        result(queries.late_report_profile, {EVENTS: events}),
        [*expected, (TODAY, "failed", 2, 1, 0, 0, 1)],
    )


def test_event_received_at_midnight_counts_toward_next_day(result):
    events = [
        make_event(1, "T1", status="initiated"),
        make_event(2, "T1", received_at=MIDNIGHT),
    ]
    events += [
        make_event(3, "T2", status="failed", received_at=MIDNIGHT + 3 * DAY),
        make_event(4, "T3", initiated_at=None),
    ]
    expected = [
        (TODAY, days, 2, known, dropoffs, 1)
        for days, known, dropoffs in ((0, 1, 1), (1, 1, 0), (3, 1, 0), (7, 2, 1))
    ]
    assert_same_rows(result(queries.dropoff_as_known, {EVENTS: events}), expected)


def test_first_transfer_per_sender_is_earliest_across_statuses_and_corridors(result):
    rows = [
        make_fact("a", 10.0, sender_id=1),
        make_fact("B", 20.0, "failed", sender_id=1, corridor="B"),
        make_fact("c", 30.0),
    ]
    rows += [
        make_fact("d", 50.0, at=NOON + DAY, sender_id=1),
        make_fact("e", at=None, sender_id=2),
    ]
    expected = [
        ("B", "first_time", 1, 1, None),
        (WAY, "repeat", 2, 0, 30.0),
        (WAY, "unidentified", 1, 0, 30.0),
    ]
    assert_same_rows(
        result(queries.first_time_vs_repeat_senders, {FACTS: rows}),
        [(TODAY, *row) for row in expected],
    )


def test_retention_cohorts_respect_period_boundaries(result):
    transfers = [
        (1, 100.0, 60 * DAY),
        (1, 99.0, 30 * DAY),
        (2, 50.0, 30 * DAY + TICK),
        (3, 70.0, 60 * DAY + TICK),
    ]
    transfers += [
        (3, 20.0, 0 * DAY),
        (4, 10.0005, 40 * DAY),
        (4, 10.0, DAY),
        (None, 5.0, DAY),
    ]
    rows = [
        make_fact(n, amount, at=NOON - age, sender_id=sender)
        for n, (sender, amount, age) in enumerate(transfers)
    ]
    expected = [
        ("retained", 2, 110.0005, 109.0, 1),
        ("lapsed", 1, 50.0, 0.0, 0),
        ("new", 1, 0.0, 20.0, 0),
    ]
    assert_same_rows(
        result(queries.sender_retention_30v30, {FACTS: rows}),
        [(WAY, *row) for row in expected],
    )


def test_gap_of_exactly_thirty_minutes_continues_a_burst(result):
    transfers = [
        (10.0, "completed", NOON),
        (-1.0, "failed", NOON + HOUR / 2),
        (30.0, "completed", NOON + HOUR),
    ]
    transfers += [
        (40.0, "completed", NOON + 1.5 * HOUR + TICK),
        *[(None, "initiated", MIDNIGHT)] * 2,
    ]
    rows = [
        make_fact(n, *transfer, sender_id=7) for n, transfer in enumerate(transfers)
    ]
    expected = [
        (7, WAY, NOON, NOON + HOUR, 3, 1, 40.0, 30.0),
        (7, WAY, MIDNIGHT, MIDNIGHT, 2, 0, None, None),
    ]
    assert_same_rows(result(queries.split_transfer_bursts, {FACTS: rows}), expected)


def test_seven_day_retry_window_is_inclusive(result):
    rows = [
        make_fact(1, 100.0, "failed", sender_id=1),
        make_fact(2, 60.0, at=NOON + 7 * DAY, sender_id=1, payout_method=BANK),
    ]
    rows += [
        make_fact(3, 50.0, "failed", sender_id=2),
        make_fact(4, 9.0, "initiated", at=NOON + 7 * DAY + TICK, sender_id=2),
    ]
    rows += [
        make_fact(5, 7.0, "failed", payout_method=None),
        make_fact(6, 8.0, "failed", None, sender_id=1, payout_method=None),
    ]

    next_transfer_stats = [
        (WAY, "failed", 2, 1, 1, 1, 1, -40.0),
        (WAY, "completed", 1, 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        result(queries.next_transfer_after_failure, {FACTS: rows}), next_transfer_stats
    )
    retry_chains = [
        (CASH, "recovered", 1, 2, 1, 100.0, 60.0),
        (CASH, "lost", 1, 1, 1, 50.0, 0.0),
    ]
    retry_chains.append(("unknown", "lost", 2, 2, 2, 15.0, 0.0))
    assert_same_rows(
        result(queries.failed_value_recovery, {FACTS: rows}),
        [(WAY, *chain) for chain in retry_chains],
    )


def test_retry_chains_span_chunks_of_a_high_volume_sender(result):
    end_statuses = {999: "completed", 1000: "completed", 2999: "in_transit"}
    rows = [
        make_fact(f"{n:04}", n + 1.0, end_statuses.get(n, "failed"), sender_id=1)
        for n in range(3000)
    ]
    expected = [
        (WAY, CASH, "recovered", 1, 1000, 999, 1.0, 1000.0),
        (WAY, CASH, "open", 1, 1999, 1998, 1002.0, 0.0),
    ]
    assert_same_rows(result(queries.failed_value_recovery, {FACTS: rows}), expected)


def test_funnel_assigns_each_transfer_to_its_furthest_stage(result):
    rows = [
        make_fact(1),
        make_fact(2, status="failed", lifecycle_stage="completed"),
        make_fact(3, status="in_transit"),
    ]
    rows += [
        make_fact(4, status="failed", lifecycle_stage="failed_authorized"),
        make_fact(5, status="on_hold"),
    ]
    expected = [
        ("initiated", 5, 0, None),
        ("authorized", 4, 1, 0.8),
        ("in_transit", 3, 0, 0.75),
    ]
    expected.append(("completed", 2, 1, 2 / 3))
    assert_same_rows(
        result(queries.lifecycle_funnel, {FACTS: rows}),
        [(WAY, CASH, *row) for row in expected],
    )


def test_percentiles_are_discrete_and_delivery_sla_is_inclusive(result):
    hours = [-1.0, 0.0, 1.0, 1.0, 2.0, 2.0, 4.0, 5.0, 6.0, 9.0, 70.0, None]
    rows = [
        make_fact(n, time_to_completion_hours=value) for n, value in enumerate(hours)
    ]
    rows.append(make_fact("other", corridor="B"))
    assert result(queries.completion_time_stats, {FACTS: rows}) == [
        (WAY, CASH, 1, 10, 10.0, 2.0, 9.0, 70.0, 70.0)
    ]

    slas = [(2, CASH, 1.0), (1, CASH, 6.0), (3, BANK, 48.0)]
    catalog = [
        {"lane_id": n, "corridor": WAY, "payout_method": method, "promised_hours": h}
        for n, method, h in slas
    ]
    expected = [
        (WAY, CASH, "active", 6.0, 12, 10, 2, 0.2),
        (WAY, BANK, "unused", 48.0, 0, 0, 0, None),
    ]
    expected.append(("B", CASH, "unlisted", None, 1, 0, None, None))
    assert_same_rows(
        result(queries.delivery_promise_by_lane, {FACTS: rows, CATALOG: catalog}),
        expected,
    )


def test_dwell_times_require_both_adjacent_stage_timestamps(result):
    rows = [make_fact(1, authorized_at=NOON + HOUR, completed_at=NOON + 9 * HOUR)]
    rows.append(
        make_fact(
            2,
            status="failed",
            authorized_at=NOON + 4 * HOUR,
            in_transit_at=NOON + 4 * HOUR,
        )
    )
    rows.append(
        make_fact(3, authorized_at=NOON + 50 * HOUR, timestamps_consistent=False)
    )
    expected = [
        (WAY, CASH, "authorization", 2, 2.5, 1.0),
        (WAY, CASH, "dispatch", 1, 0.0, 0.0),
    ]
    assert_same_rows(result(queries.stage_dwell_times, {FACTS: rows}), expected)


def test_transfer_completed_at_midnight_is_in_flight_on_previous_day(result):
    rows = [
        make_fact(1, 1.0, completed_at=MIDNIGHT),
        make_fact(2, 2.0, completed_at=MIDNIGHT - TICK),
    ]
    rows += [
        make_fact(3, 4.0, completed_at=NOON + 9 * DAY),
        make_fact(4, status="failed", at=NOON + 3 * DAY),
    ]
    expected = [(TODAY, WAY, 2, 5.0), (TODAY + 3 * DAY, WAY, 1, 4.0)]
    assert_same_rows(result(queries.money_in_flight, {FACTS: rows}), expected)


def test_value_change_decomposition_sums_to_total(result):
    rows = [
        make_fact(1, 100.0, at=PRIOR),
        make_fact(2, 50.0),
        make_fact(3, 49.0),
        make_fact(4, 51.0),
    ]
    rows += [
        row | {"corridor": "B", "payout_method": BANK}
        for row in (make_fact(5, 3000.0, at=PRIOR), make_fact(6, 2550.0))
    ]
    tables = {FACTS: rows}

    effects = [
        (WAY, 1, 3, 100.0, 150.0, -150.0, 200.0),
        ("B", 1, 1, 3000.0, 2550.0, -450.0, 0.0),
    ]
    assert_same_rows(result(queries.value_change_breakdown, tables), effects)
    # The overall mean falls from 1550 to 675, and the four effects sum to that change.
    contributions = [
        (WAY, CASH, 0.5, 0.75, -37.5, -362.5),
        ("B", BANK, 0.5, 0.25, -112.5, -362.5),
    ]
    assert_same_rows(result(queries.atv_change_contributions, tables), contributions)
    bands = [
        (CASH, 0, 0, 1, 0.0, 1 / 3),
        (CASH, 50, 0, 2, 0.0, 2 / 3),
        (CASH, 100, 1, 0, 1.0, 0.0),
    ]
    assert_same_rows(
        result(queries.amount_band_shift, tables),
        [*bands, (BANK, 2500, 1, 1, 1.0, 1.0)],
    )
    ranking = [(1, "B", BANK, 450.0, 450.0, 0.75), (2, WAY, CASH, 150.0, 600.0, 1.0)]
    assert_same_rows(result(queries.recoverable_revenue_ranking, tables), ranking)


def test_previous_value_is_null_after_a_missing_month(result):
    legacy = {
        "corridor": WAY,
        "is_completed": "True",
        "amount_usd": "200",
        "initiated_at": "2025-12-31 23:59:59",
    }
    tables = {
        LEGACY_FACTS: [legacy, legacy, legacy | {"amount_usd": "-5"}],
        FACTS: [make_fact(1, 150.0, at=PRIOR), make_fact(2)],
    }
    expected = [
        (date(2025, 12, 1), 1, 200.0, None, None),
        (date(2026, 1, 1), 1, 150.0, 200.0, -25.0),
    ]
    expected.append((TODAY, 1, 100.0, None, None))
    assert_same_rows(
        result(queries.monthly_atv_change, tables), [(WAY, *row) for row in expected]
    )


def test_rolling_windows_use_calendar_days_and_row_level_means(result):
    rows = [
        make_fact(n, usd, at=NOON - days * DAY)
        for n, (usd, days) in enumerate([(9, 60), (80, 59), (40, 30), (10, 29)])
    ]
    trend = result(
        queries.rolling_atv_trend,
        {FACTS: [*rows, make_fact(8, 40.0), make_fact(9, 40.0)]},
    )
    assert len(trend) == 5 and max(trend) == (WAY, TODAY, 3, 2, 30.0, 60.0, -50.0)


def test_failure_rates_between_periods_and_against_bank_transfer(result):
    rows = [
        make_fact(1, at=PRIOR),
        make_fact(2, at=PRIOR),
        make_fact(3),
        make_fact(4, status="failed", at=NOON + DAY),
    ]
    rows += [
        make_fact(n, at=PRIOR if n == 10 else NOON, payout_method="wallet")
        for n in (10, 11)
    ]
    rows += [
        make_fact(n, status="failed" if n == 20 else "initiated", payout_method=BANK)
        for n in range(20, 28)
    ]
    tables = {FACTS: [*rows, make_fact(30, corridor="B")]}

    trend = [
        (WAY, CASH, 2, 0, 2, 1, 50.0, 2 / math.sqrt(3)),
        (WAY, "wallet", 1, 0, 1, 0, 0.0, None),
    ]
    assert_same_rows(result(queries.failure_trend_30v30, tables), trend)
    rate_ratios = [
        (WAY, CASH, 4, 0.25, 8, 0.125, 2.0, 0.5),
        (WAY, "wallet", 2, 0.0, 8, 0.125, 0.0, -0.25),
    ]
    rate_ratios.append(("B", CASH, 1, 0.0, 0, None, None, None))
    assert_same_rows(result(queries.method_failure_vs_bank, tables), rate_ratios)


def test_correlations_are_null_when_a_variable_is_constant(result):
    speed_override = {"delivery_speed_label": "INSTANT"}
    rows = [
        make_fact(1, 10.0, "failed"),
        make_fact(2, 10.0),
        make_fact(3, 30.0, **speed_override),
        make_fact(4, 30.0, **speed_override),
        make_fact(5, corridor="B"),
    ]
    rows.append(make_fact(6, 99.0, "failed", delivery_speed_label="unknown"))
    expected = [
        (WAY, 4, 1 / math.sqrt(3), -1.0, -1 / math.sqrt(3)),
        ("B", 1, None, None, None),
    ]
    assert_same_rows(result(queries.speed_failure_correlation, {FACTS: rows}), expected)


def test_anomaly_score_is_null_for_zero_variance_baseline(result):
    rows = [
        make_fact(day, amount, at=NOON + day * DAY)
        for day, amount in enumerate([99.0, 101.0] * 3 + [100.0, 96.0])
    ]
    daily_rows = result(
        queries.daily_corridor_anomalies,
        {FACTS: [*rows, make_fact(9, status="failed", at=NOON + 7 * DAY)]},
    )
    last_day_rows = [row[2:] for row in daily_rows if row[1] == TODAY + 7 * DAY]
    assert_same_rows(
        last_day_rows,
        [
            ("atv", 96.0, 7, 100.0, -4.0, True),
            ("failure_rate", 0.5, 7, 0.0, None, False),
        ],
    )
    assert sum(row[6] is not None for row in daily_rows) == 1
