"""Helpers for building test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lanewise.sources.tables import EVENTS, FACTS, TABLE_TYPES, table_path, table_schema

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
NOON = datetime(2026, 3, 1, 12)


def make_event(seq, transaction_id="T1", **overrides):
    """Build an event log row, defaulting to a valid event for a completed transfer."""
    return {
        "event_seq": seq,
        "received_at": NOON + timedelta(hours=2),
        "transaction_id": transaction_id,
        "send_country": "North",
        "receive_country": "South",
        "currency_pair": "AAA->BBB",
        "payout_method": "cash_pickup",
        "delivery_speed_label": "instant",
        "amount_usd": "100",
        "status": "completed",
        "initiated_at": "2026-03-01 10:00:00",
        "authorized_at": "2026-03-01 11:00:00",
        "in_transit_at": "2026-03-01 12:00:00",
        "completed_at": "2026-03-01 13:00:00",
        **overrides,
    }


def make_fact(transaction_id, amount=100.0, status="completed", at=NOON, **overrides):
    """Build a fact table row with flags derived from its amount and status."""
    return {
        "transaction_id": str(transaction_id),
        "send_country": "North",
        "receive_country": "South",
        "corridor": "North -> South",
        "payout_method": "cash_pickup",
        "delivery_speed_label": "instant",
        "amount_usd": amount,
        "status": status,
        "initiated_at": at,
        "initiated_date": at and at.date(),
        "amount_is_valid": amount is not None and 0.01 <= amount <= 1e6,
        "timestamps_consistent": True,
        "is_completed": status == "completed",
        "is_failed": status == "failed",
        "is_dropped_off": status != "completed",
        "lifecycle_stage": "completed" if status == "completed" else "unknown",
        **overrides,
    }


def make_arrow_table(name, rows):
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_TYPES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_log_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(EVENTS, rows), table_schema(EVENTS))


def make_facts_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(FACTS, rows), table_schema(FACTS))


def write_table(data_dir, name, rows):
    """Write rows as a Parquet table in the data directory and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_path(data_dir, name))
    return table_path(data_dir, name)


def read_table_rows(data_dir, name):
    """Read a table from the data directory as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the data directory's tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_TYPES:
            if Path(table_path(data_dir, name)).exists():
                conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(statement).to_arrow_table()


def to_tuples(table):
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return [tuple(row.values()) for row in table.to_pylist()]
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, in_order=False):
    """Assert that both inputs contain the same rows, comparing floats to nine significant digits."""
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    if not in_order:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


@contextmanager
def counting_rows(spark):
    """Yield a dict that is populated on exit with Spark's input, shuffle and output metrics for the block."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stages():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        newest_first = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    metrics = {}
    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    new_stages = list(
        takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages())
    )
    metrics["read"] = sum(stage.inputRecords() for stage in new_stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in new_stages)
    metrics["shuffled_bytes"] = sum(stage.shuffleWriteBytes() for stage in new_stages)
    metrics["written"] = sum(stage.outputRecords() for stage in new_stages)


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-8)
    return ours == theirs
