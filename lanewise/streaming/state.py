"""Micro-batch writers and incremental aggregation over items that later events may update."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from lanewise.functions.columns import alias_columns, explode_records, build_struct
from lanewise.operators.totals import sum_by_key, union_by_name
from lanewise.sources.versioned import VersionedTable
from lanewise.streaming.runner import LogStream

# Retain superseded versions for this many batches, since readers may still be using them.
KEPT_VERSIONS = 8


def to_decimal_usd(amount: Column) -> Column:
    """Cast an amount to decimal so it can be added to and retracted from a total without rounding error."""
    return amount.cast("decimal(28,16)")


def write_snapshot(table: VersionedTable, version: int, rows: DataFrame) -> DataFrame:
    """Expire old versions, write ``rows`` as a full snapshot of the table, and return the written rows."""
    table.forget_before(version - KEPT_VERSIONS)
    return table.replace(version, rows)


def upsert_batch(table: VersionedTable, version: int, rows: DataFrame) -> DataFrame:
    """Expire old versions, compact the table, upsert ``rows``, and return the written rows."""
    table.forget_before(version - KEPT_VERSIONS)
    table.compact(version - 1)
    return table.upsert(version, rows)


@dataclass(frozen=True)
class AggregationSpec:
    """Defines totals per ``group_key`` over items that later events may update or move to another group.

    ``fold`` is an order-independent aggregate that reduces the events of an ``item_key`` to a struct that includes the
    group key. ``tallies`` returns the additive measures computed from that struct's fields, and ``figures`` derives the
    output metrics from their sums and from ``items``, the group's item count.
    """

    item_key: Sequence[str]
    group_key: Sequence[str]
    fold: Callable[[], Column]
    tallies: Callable[[], dict[str, Column]]
    figures: Callable[[], dict[str, Column]]


def maintain_totals(
    stream: LogStream, events: DataFrame, spec: AggregationSpec
) -> DataFrame:
    """Run the stream, incrementally update the ``totals`` table according to ``spec``, and return its metrics.

    Each batch retracts the previous contributions of its items and adds their current ones.
    """
    table = stream.table("totals")
    key = list(spec.group_key)
    measures = {"items": lit(1), **spec.tallies()}
    signed_measures = {
        name: when(col("is_current"), measure).otherwise(-measure)
        for name, measure in measures.items()
    }

    def process_batch(batch_df: DataFrame, version: int) -> None:
        change_records = explode_records(
            build_struct(is_current=col_name == "after", item=col(col_name))
            for col_name in ("before", "after")
        )
        contributions = (
            batch_df.select(change_records)
            .select("is_current", "item.*")
            .dropna(subset=key)
            .select(*key, *alias_columns(signed_measures))
        )
        if version > 1:
            contributions = union_by_name(
                contributions, table.read(version - 1).select(*key, "sums.*")
            )
        totals = sum_by_key(contributions, key, list(measures)).filter("items > 0")
        write_snapshot(
            table,
            version,
            totals.select(
                *key, *alias_columns(spec.figures()), struct(*measures).alias("sums")
            ),
        )

    stream.run(
        aggregate_before_and_after(events, spec.item_key, spec.fold()), process_batch
    )
    return table.read().drop("sums")


def aggregate_before_and_after(
    events: DataFrame, key: Sequence[str], agg_expr: Column
) -> DataFrame:
    """For each key in a micro-batch, return its aggregate ``before`` the batch (null for new keys) and ``after`` it.

    An aggregation in update mode emits only the new value, once per batch that contains the key. A second aggregation
    numbers those updates, and a third keeps the latest odd and the latest even one, which are the last two. All
    three share one shuffle, and the state size per key is constant regardless of the number of events.
    """
    current_values = events.groupBy(*key).agg(
        agg_expr.alias("value"), count("*").alias("reports")
    )
    numbered_updates = current_values.groupBy(*key).agg(
        max_by("value", "reports").alias("value"), count("*").alias("turn")
    )
    last_two_updates = numbered_updates.groupBy(*key).agg(
        expr("max_by(value, if(turn % 2 = 1, turn, NULL)) AS odd"),
        expr("max_by(value, if(turn % 2 = 0, turn, NULL)) AS even"),
        expr("max(turn) % 2 = 1 AS is_odd"),
    )
    return last_two_updates.selectExpr(
        "if(is_odd, even, odd) AS before", "if(is_odd, odd, even) AS after"
    )
