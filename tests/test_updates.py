"""Tests that the jobs applying late-arriving updates are resumable and idempotent."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, to_date

from lanewise.errors import InputError, OutputError
from lanewise.jobs import daily_load, daily_summary, merging, reporting
from lanewise.plans.merging import merge_updates
from lanewise.plans.selections import Selection
from lanewise.sources import versioned
from lanewise.sources.files import Location
from lanewise.sources.inputs import read_facts
from lanewise.sources.outputs import write_parquet
from lanewise.sources.tables import FACTS, UPDATES, read_table, table_path
from lanewise.sources.versioned import VersionedTable
from lanewise.sources.workspace import materialize
from tests.support import (
    NOON,
    assert_same_rows,
    counting_rows,
    make_event,
    make_fact,
    make_facts_df,
    read_table_rows,
    to_tuples,
    write_table,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def test_merge_is_idempotent_and_never_regresses_status(spark, tmp_path):
    existing_facts = [
        make_fact("open", status="in_transit"),
        make_fact("done"),
        make_fact("tied"),
        make_fact("quiet"),
    ]
    updates = [
        make_event(1, "open"),
        make_event(2, "done", status="failed"),
        make_event(3, "tied", initiated_at=str(NOON)),
    ]
    facts_path = write_table(tmp_path, FACTS, existing_facts)
    updates_path = write_table(
        tmp_path, UPDATES, [*updates, make_event(4, "new"), make_event(5, "N/A")]
    )
    output_path = str(tmp_path / "merged")

    merge_result = merging.merge_into_facts(
        spark, facts_path, updates_path, output_path
    )

    expected_changes = {
        "open": "updated",
        "done": "kept",
        "tied": "updated",
        "quiet": "kept",
        "new": "inserted",
    }
    assert (
        dict(to_tuples(merge_result.facts.select("transaction_id", "change")))
        == expected_changes
    )
    assert merge_result.updates_without_id == 1
    rerun_result = merging.merge_into_facts(
        spark, output_path, updates_path, output_path
    )
    assert_same_rows(
        rerun_result.facts.drop("change"), merge_result.facts.drop("change")
    )


def test_incremental_merges_write_only_changes_and_preserve_partitioning(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_LAYERS", 2)
    existing_facts = [
        make_fact(i, status="initiated", at=NOON - timedelta(days=i % 10))
        for i in range(1000)
    ]
    write_parquet(
        make_facts_df(spark, existing_facts).coalesce(1),
        str(tmp_path / "facts"),
        partition_by=["initiated_date"],
    )
    merged_path = str(tmp_path / "merged")
    merging.merge_into_facts(
        spark,
        str(tmp_path / "facts"),
        write_table(tmp_path, UPDATES, [make_event(1, "new")]),
        merged_path,
    )

    # Transfer 3 starts in the February 26 partition, and each update moves it to a different date.
    for day, status in ((2, "authorized"), (3, "in_transit"), (4, "completed")):
        update = make_event(day, "3", status=status, initiated_at=f"2026-03-0{day}")
        updates_path = write_table(tmp_path / status, UPDATES, [update])
        with counting_rows(spark) as row_counts:
            merge_result = merging.merge_into_facts(
                spark, merged_path, updates_path, merged_path
            )
        assert row_counts["written"] <= 3
    assert to_tuples(
        merge_result.facts.filter("change != 'kept'").select("transaction_id", "change")
    ) == [("3", "updated")]

    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = read_facts(spark, merged_path)
    with counting_rows(spark) as row_counts:
        assert (
            len(
                to_tuples(
                    Selection(
                        start_date=date(2026, 2, 26), end_date=date(2026, 2, 26)
                    ).of(facts_df)
                )
            )
            == 99
        )
    assert row_counts["read"] < 110
    with counting_rows(spark) as row_counts:
        assert len(to_tuples(facts_df)) == 1001
    assert row_counts["shuffled"] < 110

    assert to_tuples(reporting.rank_problem_lanes(spark, merged_path)) == []
    superseded_dirs = [
        f"{merged_path}/v0000000{version}-0000000{version}" for version in (2, 3)
    ]
    assert merging.superseded_folders(
        spark, merged_path
    ).split() == superseded_dirs and all(
        Path(path).is_dir() for path in superseded_dirs
    )
    assert merging.superseded_folders(spark, merged_path, kept_versions=3) == ""


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path, monkeypatch):
    paths = (
        write_table(tmp_path, FACTS, [make_fact(1)]),
        write_table(tmp_path, UPDATES, [make_event(1)]),
        str(tmp_path / "out"),
    )
    previous_rows = to_tuples(merging.merge_into_facts(spark, *paths).facts)

    monkeypatch.setattr(
        merging,
        "merge_updates",
        lambda facts_df, _: facts_df.filter(assert_true("is_failed").isNull()),
    )
    with pytest.raises(OutputError):
        merging.merge_into_facts(spark, *paths)

    assert_same_rows(read_facts(spark, paths[2]), previous_rows)


def test_merge_validates_required_columns_in_updates(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "updates"))
    with pytest.raises(InputError, match="lacks required columns"):
        merging.merge_into_facts(
            spark,
            write_table(tmp_path, FACTS, []),
            f"{tmp_path}/updates",
            f"{tmp_path}/out",
        )


def test_resumed_daily_load_matches_sequential_daily_merges(
    spark, awkward_dir, tmp_path, monkeypatch
):
    input_paths = table_path(awkward_dir, FACTS), table_path(awkward_dir, UPDATES)
    expected_ledger = to_tuples(
        daily_load.load_days(spark, *input_paths, str(tmp_path / "unbroken"))
    )
    output_path = str(tmp_path / "resumed")
    assert (
        daily_load.load_days(
            spark, *input_paths, output_path, through=date(2026, 3, 5)
        ).count()
        == 1
    )

    original_move_to = Location.move_to

    def crash_before_third_ledger_entry(self, target):
        if target.path.endswith("ledger/load_date=2026-03-07"):
            raise SimulatedCrash
        original_move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", crash_before_third_ledger_entry)
        daily_load.load_days(spark, *input_paths, output_path)
    assert daily_load.read_ledger(spark, output_path).count() == 2

    assert_same_rows(
        daily_load.load_days(spark, *input_paths, output_path), expected_ledger
    )
    files_before_rerun = sorted(Path(output_path).rglob("part-*"))
    assert_same_rows(
        daily_load.load_days(spark, *input_paths, output_path), expected_ledger
    )
    assert sorted(Path(output_path).rglob("part-*")) == files_before_rerun

    expected_df = read_table(spark, awkward_dir, FACTS)
    updates_df = read_table(spark, awkward_dir, UPDATES)
    for load_date, *_ in sorted(expected_ledger):
        expected_df = materialize(
            merge_updates(
                expected_df, updates_df.filter(to_date("received_at") == load_date)
            )
        )
    assert_same_rows(
        read_facts(spark, f"{output_path}/facts"), expected_df.drop("change")
    )


def test_late_rows_for_loaded_day_are_logged_and_skipped(spark, tmp_path, caplog):
    facts_path = write_table(tmp_path, FACTS, [])
    output_path = str(tmp_path / "out")
    ledger = to_tuples(
        daily_load.load_days(
            spark,
            facts_path,
            write_table(tmp_path / "a", UPDATES, [make_event(1)]),
            output_path,
        )
    )
    extended_log_path = write_table(
        tmp_path / "b", UPDATES, [make_event(1), make_event(2, "T2")]
    )
    assert (
        to_tuples(
            daily_load.load_days(spark, facts_path, extended_log_path, output_path)
        )
        == ledger
    )
    assert (
        "2026-03-01 is finished and not applied again: the log has 2 rows, 1 were loaded"
        in caplog.messages
    )


def test_transfer_with_two_date_changes_counts_only_on_final_date(spark, tmp_path):
    facts_path = write_table(
        tmp_path, FACTS, [make_fact("T1", status="initiated", at=NOON.replace(month=2))]
    )
    for day, status in ((2, "authorized"), (3, "completed")):
        update = make_event(day, status=status, initiated_at=f"2026-02-0{day}")
        write_table(tmp_path / "log" / f"part={day}", UPDATES, [update])
        summary_df = daily_summary.refresh_daily_summary(
            spark, facts_path, str(tmp_path / "log"), str(tmp_path / "out")
        )
        assert to_tuples(summary_df.select("initiated_date", "transactions")) == [
            (date(2026, 2, day), 1)
        ]


def test_incremental_summary_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    facts_path = table_path(awkward_dir, FACTS)
    log_dir = tmp_path / "log"
    for part in range(3):
        write_table(
            log_dir / f"part={part}",
            UPDATES,
            read_table_rows(awkward_dir, UPDATES)[part::3],
        )
        refreshed_df = daily_summary.refresh_daily_summary(
            spark, facts_path, str(log_dir), str(tmp_path / "kept")
        )
    assert_same_rows(
        refreshed_df,
        daily_summary.refresh_daily_summary(
            spark, facts_path, str(log_dir), str(tmp_path / "new")
        ),
    )


def test_summary_refresh_overwrites_only_affected_partitions_and_clears_stale_ones(
    spark, tmp_path
):
    existing_facts = [
        make_fact("moves", status="initiated", at=NOON - timedelta(days=2)),
        make_fact("stays", at=NOON - timedelta(days=1)),
    ]
    facts_path = write_table(tmp_path, FACTS, existing_facts)
    output_path = tmp_path / "summary"
    empty_updates_path = write_table(tmp_path / "none", UPDATES, [])
    assert (
        daily_summary.refresh_daily_summary(
            spark, facts_path, empty_updates_path, str(output_path)
        ).count()
        == 2
    )
    unaffected_files = list(output_path.glob("initiated_date=2026-02-28/part-*"))

    updates_path = write_table(
        tmp_path, UPDATES, [make_event(1, "moves", payout_method="mobile_wallet")]
    )
    for simulate_partial_write in (False, False, True):
        if simulate_partial_write:
            next(output_path.glob("initiated_date=2026-03-01/part-*")).unlink()
        assert sorted(
            to_tuples(
                daily_summary.refresh_daily_summary(
                    spark, facts_path, updates_path, str(output_path)
                )
            )
        ) == [
            (date(2026, 2, 28), "North -> South", "cash_pickup", 1, 1, 0, 1, 100.0),
            (date(2026, 3, 1), "North -> South", "mobile_wallet", 1, 1, 0, 1, 100.0),
        ]
    assert (
        unaffected_files
        and list(output_path.glob("initiated_date=2026-02-28/part-*"))
        == unaffected_files
    )


def test_versioned_table_preserves_rows_after_compaction_and_cleanup(
    spark, tmp_path, monkeypatch
):
    VersionedTable(spark, str(tmp_path)).replace(
        0, spark.range(50_000).selectExpr("id", "0 AS version")
    )
    table = VersionedTable(spark, str(tmp_path), ["id"])
    for version in (1, 2, 3):
        table.upsert(
            version,
            spark.range(version, 4, numPartitions=1).selectExpr(
                "id", f"{version} AS version"
            ),
        )

    def read_row_versions(as_of_version=None):
        return [
            version
            for _, version in sorted(
                to_tuples(table.read(as_of_version).filter("id < 5"))
            )
        ]

    assert (read_row_versions(2), read_row_versions()) == (
        [0, 1, 2, 2, 0],
        [0, 1, 2, 3, 0],
    )
    monkeypatch.setattr(versioned, "MAX_LAYERS", 2)
    table.compact()
    table.forget_before(3)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v00000000-00000000",
        "v00000001-00000003",
    ]
    assert read_row_versions() == [0, 1, 2, 3, 0]

    table.replace(4, spark.range(1).selectExpr("id", "4 AS version"))
    table.forget_before(4)
    assert read_row_versions() == [4]
    assert (
        tmp_path / "v00000000-00000000"
    ).exists(), "a folder of another writer must stay"
