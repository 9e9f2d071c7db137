"""Command-line interface with one subcommand per job, plus ``query`` for running named queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise.catalog import discover_queries
from lanewise.errors import LanewiseError, explained_as
from lanewise.jobs import (
    daily_load,
    daily_summary,
    exports,
    loading,
    merging,
    modelling,
    reporting,
)
from lanewise.plans.selections import Selection
from lanewise.session import build_session
from lanewise.sources.outputs import WRITERS, require_no_path_overlap
from lanewise.sources.tables import TABLE_TYPES, table_path
from lanewise.streaming import (
    alerts,
    fact_table,
    landing,
    lane_kpis,
    payouts,
    quality,
    scores,
    stuck,
)
from lanewise.streaming.runner import TriggerConfig

MAX_DISPLAY_ROWS = 40


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a named query against a data directory. Use the "list" command to see available queries."""
    result = discover_queries()[name](spark, data_dir)
    if output is None:
        return result
    require_no_path_overlap(
        spark, output, *(table_path(data_dir, table) for table in TABLE_TYPES)
    )
    return WRITERS[file_format](result, output)


COMMANDS: dict[str, Callable[..., object]] = {
    "etl": loading.load_event_log,
    "etl-uploads": loading.load_uploads,
    "quarantine": loading.quarantine_cells,
    "report": reporting.report_text,
    "explore": reporting.selection_text,
    "problem-lanes": reporting.rank_problem_lanes,
    "dashboard": reporting.refresh_dashboard,
    "merge": merging.merge_into_facts,
    "load-days": daily_load.load_days,
    "daily-summary": daily_summary.refresh_daily_summary,
    "superseded": merging.superseded_folders,
    "export-charts": exports.export_chart_tables,
    "export-dashboard-charts": exports.export_dashboard_charts,
    "export-csv": exports.export_facts_csv,
    "sample": exports.export_sample,
    "select": exports.export_selection,
    "train": modelling.train_model,
    "score": modelling.score_transfers,
    "stream-facts": fact_table.maintain_facts,
    "stream-landing": landing.land_reports,
    "stream-quality": quality.watch_quality,
    "stream-lanes": lane_kpis.track_lanes,
    "stream-payouts": payouts.total_payouts,
    "stream-alerts": alerts.watch_failures,
    "stream-stuck": stuck.watch_stuck_transfers,
    "stream-scores": scores.score_new_transfers,
    "query": run_query,
}

# Maps command function parameters to CLI flags. A flag is required if its parameter has no default.
FLAGS = {
    "log_path": ("--log", {"metavar": "PATH", "help": "the raw event log"}),
    "uploads_path": (
        "--uploads",
        {
            "metavar": "PATH",
            "help": "a folder of CSV files, or a Parquet table of them",
        },
    ),
    "facts_path": ("--facts", {"metavar": "PATH", "help": "the fact table"}),
    "updates_path": (
        "--updates",
        {"metavar": "PATH", "help": "the log of later status reports"},
    ),
    "selections_path": (
        "--selections",
        {"metavar": "PATH", "help": "the saved dashboard filters"},
    ),
    "trained_path": (
        "--trained",
        {"metavar": "PATH", "help": 'the output of the command "train"'},
    ),
    "table_path": ("--table", {"metavar": "PATH", "help": "a versioned table"}),
    "data_dir": ("--data", {"metavar": "PATH", "help": "a folder of <table>.parquet"}),
    "output": ("--output", {"metavar": "PATH", "help": "the folder to write"}),
    "file_format": (
        "--format",
        {"choices": list(WRITERS), "help": "the format to write"},
    ),
    "by_date": (
        "--by-date",
        {"action": "store_true", "help": "partition the table by day of initiation"},
    ),
    "name": (
        "--name",
        {
            "choices": list(discover_queries()),
            "metavar": "QUERY",
            "help": "the query to run",
        },
    ),
    "kind": (
        "--model",
        {"choices": list(modelling.MODELS), "help": "what the model predicts"},
    ),
    "top": ("--top", {"type": int, "help": "how many lanes to name"}),
    "heatmap_methods": (
        "--heatmap-methods",
        {"nargs": "+", "metavar": "LABEL", "help": "the heat map's columns"},
    ),
    "kept_versions": (
        "--keep",
        {"type": int, "help": "how many of the latest versions must stay readable"},
    ),
    "percent": (
        "--percent",
        {"type": int, "help": "the share of each corridor to draw"},
    ),
    "through": (
        "--through",
        {"type": date.fromisoformat, "metavar": "DATE", "help": "the last day to load"},
    ),
    "pace": (
        "--every",
        {
            "type": lambda seconds: TriggerConfig(every_seconds=int(seconds)),
            "metavar": "SECONDS",
            "help": "keep following the log at this interval instead of stopping once caught up",
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Job errors are printed on one line, without a stack trace."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:33}{_get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    try:
        with explained_as(LanewiseError, f"{command} failed"):
            _run_command(COMMANDS[command], options)
    except LanewiseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_command(function: Callable[..., object], options: dict[str, object]) -> None:
    if "selection" in inspect.signature(function).parameters:
        filter_names = [
            field.name for field in fields(Selection) if field.name in options
        ]
        options["selection"] = Selection(
            **{name: options.pop(name) for name in filter_names}
        )
    result = function(SparkSession.getActiveSession() or build_session(), **options)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    elif isinstance(result, str):
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lanewise", description="Spark analytics for money-transfer event logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Describe the named queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=function.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        _add_flags(subparser, function)
    return parser


def _add_flags(
    parser: argparse.ArgumentParser, function: Callable[..., object]
) -> None:
    """Add a flag for each function parameter. Commands with a single input path also get an ``--input`` alias."""
    parameters = inspect.signature(function).parameters
    input_params = [name for name in parameters if name.endswith("_path")]
    for name, parameter in parameters.items():
        if name == "selection":
            _add_filter_flags(parser)
        elif name != "spark":
            flag, settings = FLAGS[name]
            option_strings = [flag, "--input"] if input_params == [name] else [flag]
            parser.add_argument(
                *option_strings,
                dest=name,
                required=parameter.default is parameter.empty,
                **settings,
            )


def _add_filter_flags(parser: argparse.ArgumentParser) -> None:
    for flag in ("--corridors", "--payout-methods", "--statuses"):
        parser.add_argument(flag, nargs="+", metavar="LABEL")
    for flag in ("--start-date", "--end-date"):
        parser.add_argument(
            flag,
            type=date.fromisoformat,
            metavar="DATE",
            help="in force if both dates are given",
        )
    for flag in ("--min-amount", "--max-amount"):
        parser.add_argument(flag, type=float, metavar="USD")


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return function.__doc__.splitlines()[0]
