"""Tests for the loading and reporting jobs and their CLI commands. The malformed inputs are synthetic."""

from datetime import timedelta

import pytest

from lanewise.catalog import discover_queries
from lanewise.cli import COMMANDS, main
from lanewise.jobs import exports, loading
from lanewise.schema import REQUIRED_COLUMNS
from lanewise.sources.tables import EVENTS, FACTS, SELECTIONS, table_path
from tests.support import (
    NOON,
    assert_same_rows,
    make_event,
    make_fact,
    make_log_df,
    to_tuples,
    write_table,
)

HEADER = ",".join(REQUIRED_COLUMNS)
ROW_TEMPLATE = "North,South,AAA->BBB,cash_pickup,instant,{},completed,{},,,"


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, checks its exit code and returns the captured output."""

    def run_command(*args, fails=False):
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        assert exit_code == int(fails), captured.err
        return captured.err if fails else captured.out

    return run_command


def test_csv_etl_and_report_end_to_end(run, tmp_path):
    lines = [
        HEADER,
        "007," + ROW_TEMPLATE.format(200, "2026-01-10"),
        "7," + ROW_TEMPLATE.format(150, "2026-03-01"),
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))

    run(
        "etl",
        "--input",
        tmp_path / "log.csv",
        "--output",
        tmp_path / "facts",
        "--format",
        "csv",
    )
    stdout = run("report", "--input", tmp_path / "facts")

    assert (
        stdout.splitlines()[-1].split()
        == "North -> South cash_pickup 1 -25 0 25 50".split()
    )


@pytest.mark.parametrize(("extra", "kept"), [("desk.name", 3.0), ("event_seq", 2.0)])
def test_csv_deduplication_breaks_ties_by_highest_event_seq_then_last_line(
    spark, tmp_path, extra, kept
):
    rows = [
        f"{seq},T1," + ROW_TEMPLATE.format(amount, "2026-03-01")
        for amount, seq in ((1, 10), (2, 10), (3, 9))
    ]
    (tmp_path / "log.csv").write_text("\n".join([f"{extra},{HEADER}", *rows, "1,NA"]))

    result = loading.load_event_log(
        spark, str(tmp_path / "log.csv"), str(tmp_path / "facts")
    )

    assert extra in result.facts.columns
    assert to_tuples(result.facts.select("amount_usd")) == [(kept,)]
    assert [
        result.counts[metric]
        for metric in ("rows_in", "missing_ids", "duplicates_removed")
    ] == [4, 1, 2]


def test_parquet_deduplication_breaks_ties_by_last_row_without_event_seq(
    spark, tmp_path
):
    log_df = make_log_df(
        spark, [make_event(0, amount_usd=amount) for amount in "312"]
    ).drop("event_seq")
    log_df.coalesce(1).write.parquet(str(tmp_path / "log"))
    assert (
        loading.load_event_log(spark, str(tmp_path / "log"), str(tmp_path / "facts"))
        .facts.first()
        .amount_usd
        == 2
    )


@pytest.mark.parametrize(
    ("files", "message"),
    [
        ({}, "does not exist"),
        ({"a.csv": ""}, "is empty"),
        ({"a.csv": "\n\n"}, "is empty"),
        ({"a.csv": HEADER}, "has a header but no rows"),
        (
            {"a.csv": "transaction_id,Status\nT1,failed"},
            "lacks required columns: amount_usd, authorized_at,",
        ),
        ({"a.csv": f"{HEADER}\nT1{',' * 12}"}, "more fields than the header"),
        ({"a.csv": f'{HEADER}\nT1{"," * 11}"open\nT2'}, "a quote is never closed"),
        (
            {"a.csv": f"{HEADER}\nT1", "b.csv": f"memo,{HEADER}\nm,T2"},
            "different headers",
        ),
        ({"a.csv": f"{HEADER}\nNULL,North\n,South"}, "remains after cleaning"),
        ({"a.parquet": "not a Parquet file"}, "cannot be read"),
    ],
)
def test_invalid_log_fails_load_and_preserves_existing_table(
    run, tmp_path, files, message
):
    for filename, content in files.items():
        (tmp_path / "log").mkdir(exist_ok=True)
        (tmp_path / "log" / filename).write_text(content)
    (tmp_path / "facts").mkdir()
    (tmp_path / "facts" / "part-0").touch()

    assert message in run(
        "etl", "--log", tmp_path / "log", "--output", tmp_path / "facts", fails=True
    )
    assert (tmp_path / "facts" / "part-0").exists()


def test_corrupt_last_log_file_fails_load_and_preserves_existing_table(run, tmp_path):
    write_table(tmp_path / "log", EVENTS, [make_event(1)])
    run("etl", "--log", tmp_path / "log", "--output", tmp_path / "facts")
    existing_files = sorted((tmp_path / "facts").iterdir())
    (tmp_path / "log" / "z.parquet").write_text("not a Parquet file")

    assert "z.parquet" in run(
        "etl", "--log", tmp_path / "log", "--output", tmp_path / "facts", fails=True
    )
    assert sorted((tmp_path / "facts").iterdir()) == existing_files


def test_outputs_never_overwrite_inputs_or_unrelated_files(run, tmp_path):
    log_path = write_table(tmp_path / "in", EVENTS, [make_event(1)])
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")

    for output_path, message in (
        (tmp_path, "overlaps the input"),
        (tmp_path / "mine", "something other than an earlier output"),
        (tmp_path / "mine" / "notes.txt", "something other than an earlier output"),
        (tmp_path / "mine" / "notes.txt" / "below", "cannot be written"),
    ):
        assert message in run(
            "quarantine", "--log", log_path, "--output", output_path, fails=True
        )
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"


def test_standalone_ranking_requires_complete_fact_table(run, awkward_dir, tmp_path):
    facts_path = tmp_path / "facts"
    assert "does not exist" in run("problem-lanes", "--facts", facts_path, fails=True)
    stdout = run(
        "problem-lanes", "--facts", facts_path, "--log", table_path(awkward_dir, EVENTS)
    )
    assert (
        "North -> South" in stdout
        and run("problem-lanes", "--facts", facts_path) == stdout
    )

    (facts_path / "_SUCCESS").unlink()
    assert "is incomplete" in run("problem-lanes", "--facts", facts_path, fails=True)


def test_report_explains_short_history_and_defaults_missing_amount_flag(
    spark, run, tmp_path
):
    facts_path = write_table(
        tmp_path, FACTS, [make_fact(1, -20.0), make_fact(2, 100.0), make_fact(3, None)]
    )
    spark.read.parquet(facts_path).drop("amount_is_valid").write.parquet(
        str(tmp_path / "older")
    )

    stdout = run("report", "--facts", tmp_path / "older")

    assert ["cash_pickup", "2", "40"] in [line.split() for line in stdout.splitlines()]
    assert "too short for a trend" in stdout and "too short for a ranking" in stdout


def test_explore_filters_date_partitioned_table(run, tmp_path):
    events = [
        make_event(1, "T1"),
        make_event(2, "T2", initiated_at=None),
        make_event(3, "T3", status="failed"),
    ]
    facts_path = tmp_path / "facts"
    run(
        "etl",
        "--log",
        write_table(tmp_path, EVENTS, events),
        "--output",
        facts_path,
        "--by-date",
    )
    assert (facts_path / "initiated_date=2026-03-01").is_dir()

    metrics_line = run(
        "explore", "--facts", facts_path, "--statuses", "completed"
    ).splitlines()[2]
    assert metrics_line.split() == ["2", "2", "100", "0", "0", "100"]
    assert "No transfer passes" in run(
        "explore", "--facts", facts_path, "--max-amount", 5
    )


def test_report_rejects_empty_table(run, tmp_path):
    assert "has no rows" in run(
        "report", "--facts", write_table(tmp_path, FACTS, []), fails=True
    )


def test_dashboard_logs_filters_with_no_matching_rows(run, caplog, tmp_path):
    facts_path = write_table(tmp_path, FACTS, [make_fact(1)])
    selections_path = write_table(
        tmp_path,
        SELECTIONS,
        [{"filter_id": 1}, {"filter_id": 2, "statuses": ["failed"]}],
    )
    run(
        "dashboard",
        "--facts",
        facts_path,
        "--selections",
        selections_path,
        "--output",
        tmp_path / "figures",
    )
    assert caplog.messages == ["No transfer matches the saved filter 2"]


def test_chart_export_writes_empty_datasets_and_overwrites_previous_output(
    spark, tmp_path
):
    charts_dir = str(tmp_path / "charts")
    long_history_path = write_table(
        tmp_path / "a",
        FACTS,
        [make_fact(1), make_fact(2, at=NOON - timedelta(days=40))],
    )
    assert ("atv_trend_long", 2, 200.0) in to_tuples(
        exports.export_chart_tables(spark, long_history_path, charts_dir)
    )

    manifest = to_tuples(
        exports.export_chart_tables(
            spark, write_table(tmp_path / "b", FACTS, [make_fact(1)]), charts_dir, "csv"
        )
    )
    assert len(manifest) == 6 and ("atv_trend_long", 0, 0.0) in manifest
    assert spark.read.csv(f"{charts_dir}/atv_trend_long", header=True).columns == [
        "corridor",
        "period",
        "atv_usd",
    ]


def test_chart_export_applies_filters_and_infers_payout_methods(spark, run, tmp_path):
    rows = [
        make_fact(1, payout_method="pix.v2"),
        make_fact(2, 90.0, "failed", payout_method="PIX.v2"),
        make_fact(3, 10.0),
    ]
    args = (
        "export-charts",
        "--facts",
        write_table(tmp_path, FACTS, rows),
        "--output",
        tmp_path / "charts",
    )

    def read_heatmap_row():
        return spark.read.parquet(f"{tmp_path}/charts/failure_heatmap").first().asDict()

    run(*args, "--min-amount", 50)
    assert read_heatmap_row() == {
        "corridor": "North -> South",
        "PIX.v2": 100.0,
        "pix.v2_3": 0.0,
    }
    run(*args, "--heatmap-methods", "cash_pickup", "cheque")
    assert read_heatmap_row() == {
        "corridor": "North -> South",
        "cash_pickup": 0.0,
        "cheque": None,
    }


def test_dashboard_exports_trend_and_dense_heatmap_per_saved_selection(
    spark, tmp_path, caplog
):
    rows = [make_fact(1, 80.0), make_fact(2, at=NOON - timedelta(days=40))]
    rows.append(make_fact(3, 5.0, "failed", corridor="B", payout_method="pix"))
    selections = [
        {"filter_id": 1},
        {"filter_id": 2, "corridors": ["B"]},
        {"filter_id": 3, "max_amount": 1.0},
    ]
    paths = (
        write_table(tmp_path, FACTS, rows),
        write_table(tmp_path, SELECTIONS, selections),
        str(tmp_path / "charts"),
    )
    expected = [
        (1, "trend", "North -> South", "Prior 30 days", 100.0),
        (1, "trend", "North -> South", "Last 30 days", 80.0),
        (1, "heatmap", "North -> South", "cash_pickup", 0.0),
        (1, "heatmap", "North -> South", "pix", None),
        (1, "heatmap", "B", "cash_pickup", None),
        (1, "heatmap", "B", "pix", 100.0),
        (2, "heatmap", "B", "pix", 100.0),
    ]
    assert_same_rows(exports.export_dashboard_charts(spark, *paths), expected)
    assert caplog.messages == ["No transfer matches the saved filter 3"]


def test_select_and_query_write_their_results(spark, run, tmp_path):
    facts_path = write_table(
        tmp_path,
        FACTS,
        [make_fact(1, 10.0), make_fact(2, 90.0), make_fact(3, 90.0, "failed")],
    )
    run(
        "select",
        "--facts",
        facts_path,
        "--output",
        tmp_path / "chosen",
        "--statuses",
        "completed",
        "--min-amount",
        50,
    )
    assert to_tuples(
        spark.read.parquet(str(tmp_path / "chosen")).select("transaction_id")
    ) == [("2",)]

    run(
        "query",
        "--name",
        "dropoff_by_corridor",
        "--data",
        tmp_path,
        "--output",
        tmp_path / "dropoff",
    )
    assert to_tuples(spark.read.parquet(str(tmp_path / "dropoff"))) == [
        ("North -> South", 3, 1, 33.3)
    ]


def test_every_query_is_listed_and_every_command_has_help(run, capsys):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )
    for name in COMMANDS:
        with pytest.raises(SystemExit):
            main([name, "--help"])
        assert "PATH" in capsys.readouterr().out
