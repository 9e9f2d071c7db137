"""Tests that streaming results match batch results regardless of arrival order, batch size or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise import plain_sql
from lanewise.errors import InputError, OutputError
from lanewise.jobs.modelling import load_model, train_model
from lanewise.models import failure_risk
from lanewise.plans.cleaning import enrich, parse_columns
from lanewise.sources import versioned
from lanewise.sources.tables import EVENTS, FACTS, UPDATES, read_table, table_path
from lanewise.streaming import (
    alerts,
    fact_table,
    landing,
    lane_kpis,
    payouts,
    quality,
    scores,
    state,
    stuck,
)
from lanewise.streaming.runner import TriggerConfig
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_event,
    run_sql,
    read_table_rows,
    to_tuples,
    write_table,
)

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)
STREAMS = {
    "stream_fact_table": fact_table.maintain_facts,
    "stream_typed_events": landing.land_reports,
    "stream_quality_counters": quality.watch_quality,
    "stream_lane_kpis": lane_kpis.track_lanes,
    "stream_daily_payouts": payouts.total_payouts,
    "stream_failure_alerts": alerts.watch_failures,
    "stream_stuck_transfers": stuck.watch_stuck_transfers,
}


def delete_checkpoint_commit(output_path, batch):
    """Delete a batch's checkpoint commit to simulate a crash between its writes and its commit."""
    for file in Path(output_path, "checkpoint", "commits").iterdir():
        if file.name.strip(".").split(".")[0] == str(batch):
            file.unlink()


def wait_for(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_batches_and_replay(
    spark, awkward_dir, tmp_path, name
):
    reads_updates = name == "stream_lane_kpis"
    rows = read_table_rows(awkward_dir, UPDATES if reads_updates else EVENTS)
    facts_args = [table_path(awkward_dir, FACTS)] if reads_updates else []
    log_dir = tmp_path / "log"
    output_path = str(tmp_path / "out")
    log_dir.mkdir()

    for part in (0, 1):
        pq.write_table(
            make_arrow_table(EVENTS, rows[part::3]), log_dir / f"{part}.parquet"
        )
    STREAMS[name](spark, *facts_args, str(log_dir), output_path, ONE_FILE_PER_BATCH)
    delete_checkpoint_commit(output_path, batch=1)
    pq.write_table(make_arrow_table(EVENTS, rows[2::3]), log_dir / "old.parquet")
    os.utime(log_dir / "old.parquet", (1, 1))
    result_df = STREAMS[name](
        spark, *facts_args, str(log_dir), output_path, ONE_FILE_PER_BATCH
    )

    assert Path(output_path, "checkpoint", "commits", "2").exists()
    assert_same_rows(result_df, run_sql(awkward_dir, plain_sql.load_statement(name)))
    if name == "stream_typed_events":
        missing_id_predicate = f"coalesce(transaction_id, '') IN {plain_sql.load_statement('missing_tokens')}"
        missing_id_rows = run_sql(
            awkward_dir,
            f"SELECT DISTINCT * FROM raw_events WHERE {missing_id_predicate}",
        )
        assert_same_rows(
            landing.read_landed(spark, f"{output_path}/quarantine"), missing_id_rows
        )


def test_multi_batch_run_corrects_totals_and_cleans_up_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 2)
    monkeypatch.setattr(state, "KEPT_VERSIONS", 1)
    batches = [
        [
            make_event(9, "T1", amount_usd="1000000"),
            make_event(8, "T2", amount_usd="0.1"),
        ],
        [make_event(7, "T3", status="failed")],
        [make_event(5, "T1", send_country="East")],
        [make_event(3, "T1", amount_usd="0.2")],
        [make_event(4, "T1", amount_usd="77")],
    ]
    for batch_number, batch in enumerate(batches, start=1):
        path = write_table(tmp_path / "log" / f"delivery={batch_number}", EVENTS, batch)
        os.utime(path, (batch_number, batch_number))

    totals_df = payouts.total_payouts(
        spark, str(tmp_path / "log"), str(tmp_path / "out"), ONE_FILE_PER_BATCH
    )

    assert to_tuples(totals_df) == [
        ("North -> South", date(2026, 3, 1), 2, 0, 0.3, 0.0)
    ]
    assert len(list((tmp_path / "out" / "totals").iterdir())) == 2

    facts_df = fact_table.maintain_facts(
        spark, str(tmp_path / "log"), str(tmp_path / "live"), ONE_FILE_PER_BATCH
    )

    assert_same_rows(
        facts_df.select("transaction_id", "event_seq"),
        [("T1", 9), ("T2", 8), ("T3", 7)],
    )
    assert len(list((tmp_path / "live" / "facts").iterdir())) < len(batches)


def test_empty_source_produces_empty_tables_until_data_arrives(
    spark, tmp_path, settings
):
    settings("spark.sql.shuffle.partitions", "2")
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    for name, run_stream in STREAMS.items():
        facts_args = (
            [write_table(tmp_path, FACTS, [])] if name == "stream_lane_kpis" else []
        )
        assert (
            to_tuples(
                run_stream(spark, *facts_args, str(log_dir), str(tmp_path / name))
            )
            == []
        )

    write_table(log_dir, EVENTS, [make_event(1)])
    for name in ("stream_fact_table", "stream_daily_payouts"):
        assert STREAMS[name](spark, str(log_dir), str(tmp_path / name)).count() == 1
    assert (
        spark.conf.get("spark.sql.streaming.statefulOperator.checkCorrectness.enabled")
        == "true"
    )


def test_saved_model_scores_first_event_of_each_new_transfer(
    spark, awkward_dir, tmp_path
):
    facts_path = table_path(awkward_dir, FACTS)
    model_path = str(tmp_path / "trained")
    log_dir = tmp_path / "log"
    train_model(spark, "failure-risk", facts_path, model_path)
    rows = sorted(
        read_table_rows(awkward_dir, UPDATES), key=lambda row: -row["event_seq"]
    )
    for batch_id, batch_rows in enumerate(
        (rows[: len(rows) // 2], rows[len(rows) // 3 :])
    ):
        write_table(log_dir / f"delivery={batch_id}", UPDATES, batch_rows)
        result_df = scores.score_new_transfers(
            spark, model_path, facts_path, str(log_dir), str(tmp_path / "out")
        )
        delete_checkpoint_commit(tmp_path / "out", batch=batch_id)

    excluded_ids = {
        row["transaction_id"] for row in read_table_rows(awkward_dir, FACTS)
    } | {None}
    updates_df = enrich(parse_columns(read_table(spark, awkward_dir, UPDATES)))
    scored_df = failure_risk.score(load_model(spark, model_path), updates_df).select(
        result_df.columns
    )
    first_score_by_id = {
        row[0]: row
        for row in sorted(to_tuples(scored_df), key=lambda row: -row[1])
        if row[0] not in excluded_ids
    }
    assert len(first_score_by_id) > 5
    assert_same_rows(result_df, first_score_by_id.values())


def test_running_stream_picks_up_new_files_in_initially_empty_source(spark, tmp_path):
    (tmp_path / "log").mkdir()
    counters_table = versioned.VersionedTable(spark, str(tmp_path / "out" / "counters"))
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            quality.watch_quality,
            spark,
            f"{tmp_path}/log",
            f"{tmp_path}/out",
            TriggerConfig(every_seconds=1),
        )
        try:
            wait_for(lambda: spark.streams.active)
            os.link(
                write_table(tmp_path, EVENTS, [make_event(1), make_event(2, None)]),
                tmp_path / "log" / "1.parquet",
            )
            wait_for(counters_table.version)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row[1:3] for row in to_tuples(future.result())] == [(2, 1)]


def test_stream_rejects_existing_output_without_checkpoint(spark, tmp_path):
    (tmp_path / "out" / "counters").mkdir(parents=True)
    with pytest.raises(OutputError, match="has no checkpoint"):
        quality.watch_quality(
            spark, write_table(tmp_path, EVENTS, [make_event(1)]), str(tmp_path / "out")
        )


def test_stream_validates_required_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "log"))
    with pytest.raises(InputError, match="lacks required columns"):
        fact_table.maintain_facts(spark, str(tmp_path / "log"), str(tmp_path / "out"))
