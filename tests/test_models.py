"""Tests for model accuracy on holdout data, absence of target leakage, and sparse or anomalous inputs."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lanewise.errors import OutputError
from lanewise.jobs.loading import load_event_log
from lanewise.jobs.modelling import score_transfers, train_model
from lanewise.models import (
    completion_time,
    failure_risk,
    forecast,
    queries,
    segments,
    unusual,
)
from lanewise.sources.tables import EVENTS, FACTS, read_table, table_path
from tests.support import (
    NOON,
    assert_same_rows,
    make_event,
    make_fact,
    make_facts_df,
    read_table_rows,
    to_tuples,
    write_table,
)


@pytest.fixture(scope="module")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


def split(rows):
    dated = [row for row in rows if row["initiated_at"]]
    cutoff = max(row["initiated_at"] for row in dated) - timedelta(days=14)
    return [row for row in dated if row["initiated_at"] < cutoff], [
        row for row in dated if row["initiated_at"] >= cutoff
    ]


def test_failure_model_meets_auc_threshold_and_is_saved_for_scoring(
    spark, large_dir, tmp_path
):
    facts_path = table_path(large_dir, FACTS)
    model_dir = str(tmp_path / "trained")
    predictions_df = train_model(spark, "failure-risk", facts_path, model_dir)
    ids, failed, probability = map(np.array, zip(*to_tuples(predictions_df)))

    _, holdout_rows = split(
        row
        for row in read_table_rows(large_dir, FACTS)
        if row["is_completed"] or row["is_failed"]
    )
    assert sorted(zip(ids, failed)) == sorted(
        (row["transaction_id"], row["is_failed"]) for row in holdout_rows
    )
    auc = (np.sign(probability[failed][:, None] - probability[~failed]).mean() + 1) / 2
    assert auc >= 0.65 and abs(probability.mean() - failed.mean()) <= 0.03
    assert spark.read.parquet(
        f"{model_dir}/quality"
    ).first().area_under_roc == pytest.approx(auc)

    scored_df = score_transfers(
        spark, "failure-risk", model_dir, facts_path, str(tmp_path / "scored")
    )
    assert predictions_df.subtract(scored_df.select(predictions_df.columns)).isEmpty()
    with pytest.raises(OutputError, match="already holds a model"):
        train_model(spark, "failure-risk", facts_path, model_dir)


def test_completion_model_outperforms_median_baseline(spark, large_dir):
    ids, actual, predicted = map(
        np.array, zip(*to_tuples(queries.completion_time_model(spark, large_dir)))
    )

    target = "time_to_completion_hours"
    labelled_rows = [
        row
        for row in read_table_rows(large_dir, FACTS)
        if row[target] is not None and row[target] >= 0
    ]
    train_rows, holdout_rows = split(labelled_rows)
    assert sorted(ids) == sorted(row["transaction_id"] for row in holdout_rows)
    median = np.median([row[target] for row in train_rows])
    assert np.abs(predicted - actual).mean() <= 0.5 * np.abs(median - actual).mean()


@pytest.mark.parametrize(
    "model", [failure_risk, completion_time], ids=["failure", "completion"]
)
def test_predictions_are_independent_of_holdout_outcomes_and_partitioning(
    spark, awkward_dir, model
):
    facts_df = read_table(spark, awkward_dir, FACTS)
    predicted = {row[0]: row[2] for row in to_tuples(model.train(facts_df).predictions)}
    is_holdout = col("transaction_id").isin(*predicted)
    overrides = {
        "is_failed": True,
        "time_to_completion_hours": 5.0,
        "completed_at": None,
        "status": "failed",
    }
    modified_df = facts_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )

    assert {
        row[0]: row[2]
        for row in to_tuples(model.train(modified_df.repartition(3)).predictions)
    } == predicted
    assert all(
        0 < value < (1 if model is failure_risk else float("inf"))
        for value in predicted.values()
    )


@pytest.mark.parametrize(
    "model", [failure_risk, completion_time], ids=["failure", "completion"]
)
def test_models_predict_without_training_history(spark, model):
    row = make_fact(
        1,
        None,
        payout_method=None,
        delivery_speed_label=None,
        time_to_completion_hours=2.0,
    )
    assert 0 < model.train(make_facts_df(spark, [row])).predictions.first()[2] < 10


def test_model_scores_after_loading_log_in_same_session(spark, tmp_path):
    facts_df = load_event_log(
        spark, write_table(tmp_path, EVENTS, [make_event(1)]), str(tmp_path / "facts")
    ).facts
    assert 0 < failure_risk.train(facts_df).predictions.first().failure_probability < 1


def test_completion_model_fits_slow_lanes_and_is_robust_to_outliers(spark):
    def make_timed_fact(index, method, hours):
        return make_fact(
            index,
            at=NOON - timedelta(days=index % 60),
            payout_method=method,
            time_to_completion_hours=hours,
        )

    rows = [make_timed_fact(index, "slow", 1000.0) for index in range(3000)]
    rows += [
        make_timed_fact(index, "fast", 2.0 if index % 7 else 400_000.0)
        for index in range(3000, 6000)
    ]
    for row in completion_time.train(make_facts_df(spark, rows)).predictions.collect():
        assert row.predicted_hours == pytest.approx(
            1000 if row.actual_hours == 1000 else 2, rel=0.02
        )


def test_models_log_non_convergence_at_iteration_limit(
    spark, awkward_dir, monkeypatch, caplog
):
    monkeypatch.setattr(failure_risk, "MAX_STEPS", 1)
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    failure_risk.train(read_table(spark, awkward_dir, FACTS))
    segments.segment_senders(read_table(spark, awkward_dir, FACTS))
    assert caplog.messages == [
        "The fit had not settled after 1 steps",
        "The segments had not settled after 1 passes",
    ]


def test_forecast_uses_full_history_with_exponential_decay(spark):
    rows = [make_fact(0, at=NOON - timedelta(days=day)) for day in range(84)]
    rows += [make_fact(0, at=NOON - timedelta(days=80), corridor="Old")] * 70
    totals = dict(
        to_tuples(
            forecast.backtest_week(make_facts_df(spark, rows))
            .groupBy("corridor")
            .sum("forecast_usd")
        )
    )
    # The 70 ten-week-old transfers have weight 70 * 0.8^10; the other corridor has seven per week for eleven weeks.
    assert totals["Old"] / totals["North -> South"] == pytest.approx(
        70 * 0.8**10 / (35 * (1 - 0.8**11)), rel=1e-3
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    daily_totals = Counter()
    for row in read_table_rows(large_dir, FACTS):
        if (
            row["is_completed"]
            and row["amount_is_valid"]
            and row["amount_usd"]
            and row["initiated_date"]
        ):
            daily_totals[row["corridor"], row["initiated_date"]] += row["amount_usd"]
    holdout_days = [
        max(day for _, day in daily_totals) - timedelta(days=offset)
        for offset in range(7)
    ]
    corridors = {corridor for corridor, day in daily_totals if day < min(holdout_days)}

    rows = to_tuples(queries.corridor_value_forecast(spark, large_dir))

    actuals = [
        (name, day, float(daily_totals[name, day]))
        for name in corridors
        for day in holdout_days
    ]
    assert_same_rows([row[:3] for row in rows], actuals)
    assert all(0 <= row[3] < float("inf") for row in rows)
    naive_error = sum(
        abs(actual - daily_totals[name, day - timedelta(days=7)])
        for name, day, actual, _ in rows
    )
    assert (
        sum(abs(actual - predicted) for _, _, actual, predicted in rows)
        < 0.9 * naive_error
    )


def test_forecast_captures_weekly_seasonality_and_ignores_holdout_week_and_outlier(
    spark,
):
    days = [NOON + timedelta(days=day) for day in range(42)]
    rows = [
        make_fact(0, 100.0 if ts < days[35] else 5.0, at=ts)
        for ts in days
        for _ in range(10 if ts.weekday() else 30)
    ]
    rows[-100] |= {"amount_usd": 1e6}
    for row in forecast.backtest_week(make_facts_df(spark, rows)).collect():
        assert row.forecast_usd == pytest.approx(
            1000 if row.day.weekday() else 3000, rel=0.05
        )


def test_forecast_excludes_transfers_still_in_flight_at_end_of_week(spark):
    days = [NOON + timedelta(days=day) for day in range(21)]
    rows = [
        make_fact(0, at=ts, completed_at=ts + timedelta(days=delay))
        for ts in days
        for delay in (0, 2)
    ]
    forecast_df = forecast.backtest_week(make_facts_df(spark, rows)).orderBy("day")
    assert [row.forecast_usd for row in forecast_df.collect()] == [200.0] * 5 + [
        100.0
    ] * 2


def test_segments_are_compact_converged_and_deterministic(spark, data_dir):
    rows = sorted(to_tuples(queries.sender_segments(spark, data_dir)))
    valid_rows = [
        row
        for row in read_table_rows(data_dir, FACTS)
        if row["amount_is_valid"] and (row["amount_usd"] or 0) > 0
    ]
    assert {row[0]: row[1] for row in rows} == Counter(
        row["sender_id"] for row in valid_rows if row["sender_id"]
    )

    _, transfers, amounts, failure_rates, labels = map(np.array, zip(*rows))
    points = np.column_stack([np.log(transfers), np.log(amounts), failure_rates])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {1, 2, 3, 4}
    distances = (
        (
            points[:, None]
            - [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
        )
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == labels).mean() >= 0.98
    assert distances[np.arange(len(rows)), labels - 1].sum() <= 0.55 * (points**2).sum()
    assert_same_rows(
        segments.segment_senders(read_table(spark, data_dir, FACTS).repartition(5)),
        rows,
    )


@pytest.mark.parametrize("distinct", [0, 1, 4])
def test_distinct_points_in_same_grid_cell_get_separate_segments(
    spark, monkeypatch, distinct
):
    monkeypatch.setattr(segments, "GRID_STEP", 100.0)
    amounts = [10.0] * 50 * bool(distinct) + [20.0, 30.0, 40.0][: max(distinct - 1, 0)]
    facts_df = make_facts_df(
        spark,
        [
            make_fact(sender, amount, sender_id=sender)
            for sender, amount in enumerate(amounts)
        ],
    )
    assert {row.segment for row in segments.segment_senders(facts_df).collect()} == set(
        range(1, distinct + 1)
    )


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng = random.Random(2)

    def make_transfer(name, sender, **overrides):
        amount = (50 + 3 * sender) * rng.lognormvariate(0, 0.05)
        return (
            make_fact(
                name,
                amount,
                sender_id=sender,
                time_to_completion_hours=rng.uniform(2, 4),
            )
            | overrides
        )

    anomalies = [
        make_transfer("lane_amount", 0, sender_id=None, amount_usd=90_000.0),
        make_transfer("sender_amount", 0, amount_usd=330.0),
        make_transfer("duration", 50, time_to_completion_hours=900.0),
        make_transfer("hour", 50, initiated_at=NOON.replace(hour=3)),
        make_transfer("lifecycle", 50, timestamps_consistent=False),
    ]
    facts_df = make_facts_df(
        spark, [make_transfer(index, index % 100) for index in range(5000)] + anomalies
    )

    ranking = unusual.rank_by_anomaly_score(facts_df).collect()

    assert (
        ranking == sorted(ranking, key=lambda row: (-row.score, row.transaction_id))
        and len(ranking) == 5005
    )
    assert {row.transaction_id: row.reason for row in ranking[:5]} == {
        name: name for name in unusual.SIGNALS
    }


def test_ranking_flags_all_anomalies_of_one_type_without_single_partition_shuffle(
    spark,
):
    facts_df = make_facts_df(
        spark,
        [
            make_fact(index, 100.0 + index % 7 if index >= 300 else 9000.0)
            for index in range(5000)
        ],
    )
    ranked_df = unusual.rank_by_anomaly_score(facts_df)
    assert [
        int(row.transaction_id) < 300 for row in ranked_df.collect() if row.is_unusual
    ] == [True] * 300
    assert (
        "SinglePartition"
        not in ranked_df._jdf.queryExecution().executedPlan().toString()
    )


def test_every_transfer_gets_a_finite_score(spark, awkward_dir):
    facts_df = read_table(spark, awkward_dir, FACTS)
    scores = [
        score
        for (score,) in to_tuples(
            unusual.compute_anomaly_scores(facts_df).select("score")
        )
    ]
    assert len(scores) == facts_df.count() and all(
        0 <= score < float("inf") for score in scores
    )
    assert queries.unusual_transfers(spark, awkward_dir).first().score == max(scores)
