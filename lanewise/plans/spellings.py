"""Detect IDs and labels that differ only in case or surrounding whitespace.

The load matches both exactly, so each ID variant becomes a duplicate transfer, often one that
never completes, and each label variant creates a small spurious corridor or lane.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    col,
    concat,
    count_distinct,
    desc,
    first,
    length,
    lit,
    lower,
    nullif,
    struct,
)

from lanewise.functions import cells
from lanewise.plans.cleaning import parse_reports
from lanewise.schema import ID_COLUMN, LABEL_COLUMNS


def find_id_variants(events: DataFrame) -> DataFrame:
    """Find variants of each canonical ID (``usual_id``), the spelling with the most distinct events.

    ``false_dropoff`` flags pairs that count as one completed and one dropped-off transfer.
    """
    id_stats = (
        parse_reports(events, ["status"], keep=["event_seq"])
        .groupBy(ID_COLUMN)
        .agg(
            count_distinct("event_seq").alias("reports"),
            bool_or(col("status") == "completed").alias("is_completed"),
        )
    )
    return _find_variants(
        id_stats, ID_COLUMN, _normalize_text(ID_COLUMN), weight="reports"
    ).selectExpr(
        ID_COLUMN,
        "reports",
        "usual.transaction_id AS usual_id",
        "usual.reports AS usual_reports",
        "is_completed != usual.is_completed AS false_dropoff",
    )


def find_label_variants(
    facts: DataFrame, label_columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find variants of each canonical label (``usual_label``), the spelling with the most transfers."""
    label_counts = (
        facts.groupBy(*label_columns)
        .count()
        .unpivot("count", list(label_columns), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(F.sum("count").alias("transactions"))
    )
    normalized_key = concat("column_name", lit("="), _normalize_text("label"))
    return _find_variants(
        label_counts, "label", normalized_key, weight="transactions"
    ).selectExpr(
        "column_name",
        "label",
        "transactions",
        "usual.label AS usual_label",
        "usual.transactions AS usual_transactions",
    )


def _normalize_text(column: str) -> Column:
    """Trim and lowercase a column, returning null if the result is empty."""
    return nullif(lower(btrim(column, lit(cells.WHITESPACE))), lit(""))


def _find_variants(
    spellings: DataFrame, column: str, normalized_key: Column, weight: str
) -> DataFrame:
    """Return each key's non-canonical spellings; ``usual`` is chosen by highest weight, shortest length, then sort order.

    The window processes one row per distinct spelling, regardless of its frequency.
    """
    rank_window = Window.partitionBy("meaning").orderBy(
        desc(weight), length(column), column
    )
    return (
        spellings.withColumn("meaning", normalized_key)
        .filter("meaning IS NOT NULL")
        .withColumn("usual", first(struct(*spellings.columns)).over(rank_window))
        .filter(col(column) != col("usual")[column])
    )
