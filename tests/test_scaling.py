"""Tests that physical plans scale to large tables."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest

from lanewise.errors import LanewiseError
from lanewise.jobs import loading
from lanewise.plans import (
    cleaning,
    dashboard,
    quality,
    queries,
    report,
    selections,
    uploads,
    value_shift,
)
from lanewise.plans.selections import Selection
from lanewise.schema import REQUIRED_COLUMNS
from lanewise.sources.inputs import read_facts
from lanewise.sources.outputs import write_parquet
from lanewise.sources.tables import EVENTS, FACTS, SELECTIONS, read_table
from lanewise.sources.workspace import materialize, new_scratch_path
from tests.support import (
    NOON,
    assert_same_rows,
    counting_rows,
    make_fact,
    make_facts_df,
    to_tuples,
    write_table,
)


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_shuffles_once_after_partial_aggregation(spark, awkward_dir, plan_of):
    plan = plan_of(cleaning.build_facts(read_table(spark, awkward_dir, EVENTS)))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max_by"
    )


def test_parsing_codegen_stays_under_jit_method_size_limit(
    spark, awkward_dir, plan_of, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    events_df = read_table(spark, awkward_dir, EVENTS)
    csv_events_df = queries.read_csv_events(spark, awkward_dir)
    for df in (
        cleaning.parse_columns(events_df),
        quality.find_invalid_cells(events_df),
        uploads.build_upload_facts(csv_events_df),
    ):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            < 8000
        )


def test_view_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(queries.dropoff_by_corridor(spark, awkward_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<corridor:string,is_dropped_off:boolean>"
    ]


def test_report_scans_once_for_anchor_and_once_for_all_views(
    spark, awkward_dir, plan_of
):
    plan = plan_of(report.build_kpi_report(read_table(spark, awkward_dir, FACTS)))
    assert len(set(re.findall("ReadSchema: (.*)", plan))) == 2


def test_date_filters_prune_partitions(spark, settings, tmp_path):
    facts_df = make_facts_df(
        spark,
        [make_fact(day, at=NOON - timedelta(days=day)) for day in range(0, 365, 20)]
        + [make_fact(1, at=None)],
    )
    write_parquet(facts_df, str(tmp_path), partition_by=["initiated_date"])
    partitioned_df = read_facts(spark, str(tmp_path))
    single_day_filter = Selection(start_date=NOON.date(), end_date=NOON.date())
    settings("spark.sql.adaptive.enabled", "false")

    for analysis, expected_rows_read in (
        (value_shift.size_and_count_effects, 5),
        (single_day_filter.of, 2),
    ):
        result_df = analysis(partitioned_df)
        assert_same_rows(result_df.collect(), analysis(facts_df))
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == expected_rows_read


def test_selection_filters_are_pushed_down(spark, awkward_dir, plan_of):
    pushed_filters = re.search(
        "PushedFilters: (.*), ReadSchema",
        plan_of(queries.filter_transactions(spark, awkward_dir)),
    )[1]
    for predicate in (
        "In(payout_method",
        "In(status",
        "LessThan(initiated_at",
        "GreaterThanOrEqual(amount_usd",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize("query", [queries.money_in_flight, queries.stage_dwell_times])
def test_uses_shuffle_joins_when_auto_broadcast_is_disabled(
    spark, awkward_dir, plan_of, settings, query
):
    expected = to_tuples(query(spark, awkward_dir))
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = query(spark, awkward_dir)
    assert not re.search("Broadcast|Cartesian|Python", plan_of(result_df))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "analysis",
    [
        dashboard.selection_headlines,
        dashboard.selection_trends,
        dashboard.selection_problem_areas,
        dashboard.selection_reports,
    ],
)
def test_saved_selections_do_not_shuffle_fact_table(
    spark, tmp_path, settings, monkeypatch, analysis
):
    facts_df = make_facts_df(
        spark, [make_fact(i, at=NOON - timedelta(days=i % 60)) for i in range(6000)]
    )
    write_table(
        tmp_path,
        SELECTIONS,
        [{"filter_id": i, "min_amount": 10.0 * i} for i in range(5)],
    )
    selections_df = read_table(spark, tmp_path, SELECTIONS)
    expected = to_tuples(analysis(facts_df, selections_df))

    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(selections, "BYTES_PER_BLOCK", 100)
    with counting_rows(spark) as row_counts:
        assert_same_rows(analysis(facts_df, selections_df), expected)
    assert expected and row_counts["shuffled"] < 300


def test_loads_avoid_redundant_input_scans(spark, awkward_dir, tmp_path, plan_of):
    (tmp_path / "log").mkdir()
    header = ",".join(REQUIRED_COLUMNS)
    (tmp_path / "log" / "plain.csv").write_text(
        "\n".join([header, *(f"T{i}" for i in range(5000))])
    )
    (tmp_path / "log" / "broken line.csv").write_text(f'{header}\nT1,"North\nEast"')

    with counting_rows(spark) as row_counts:
        load_result = loading.load_event_log(
            spark, str(tmp_path / "log"), str(tmp_path / "facts")
        )

    assert (
        2 * 5000 < row_counts["read"] < 2 * 5000 + 100
        and row_counts["written"] < 5000 + 100
    )
    assert (load_result.counts["rows_in"], load_result.counts["rows_out"]) == (
        5001,
        5000,
    )
    assert plan_of(queries.read_csv_events(spark, awkward_dir)).count("FileScan") == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(LanewiseError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")
