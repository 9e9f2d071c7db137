"""Apply dashboard filters, either for one ad-hoc selection or for all saved selections at once.

In both cases, an empty label list matches every row, the date filter applies only if both bounds are set,
ranges are inclusive, and a null timestamp or amount passes the corresponding range filter.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from lanewise.functions.columns import all_of
from lanewise.schema import ID_COLUMN
from lanewise.sources.date_partitions import prune_date_partitions

DRILL_THROUGH_COLUMNS = (
    ID_COLUMN,
    "corridor",
    "payout_method",
    "status",
    "initiated_at",
    "amount_usd",
)
# Saved selections are broadcast in blocks of about this size.
BYTES_PER_BLOCK = 4 * 2**20


@dataclass(frozen=True)
class Selection:
    """The selected values for the five dashboard filters."""

    corridors: Sequence[str] = ()
    payout_methods: Sequence[str] = ()
    statuses: Sequence[str] = ()
    start_date: date | None = None
    end_date: date | None = None
    min_amount: float | None = None
    max_amount: float | None = None

    def of(self, facts: DataFrame) -> DataFrame:
        """Return the matching fact rows; the predicate constant-folds to comparisons pushed down to the Parquet scan."""
        start = lit(self.start_date).cast("date")
        end = lit(self.end_date).cast("date")
        if self.start_date and self.end_date:
            facts = prune_date_partitions(facts, start, end)
        label_filters = {
            "corridor": self.corridors,
            "payout_method": self.payout_methods,
            "status": self.statuses,
        }
        return facts.filter(
            all_of(
                col(name).isin(*values)
                for name, values in label_filters.items()
                if values
            )
            & _in_date_range(start, end)
            & _in_amount_range(
                lit(self.min_amount).cast("double"), lit(self.max_amount).cast("double")
            )
        )


def drill_through(facts: DataFrame, selection: Selection) -> DataFrame:
    """Return the drill-through columns of the transfers matching ``selection``."""
    return selection.of(facts).select(*DRILL_THROUGH_COLUMNS)


def join_matching_selections(facts: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each fact row to every saved selection that it matches.

    The selections are sized, then broadcast in bounded blocks (usually just one). The facts are never
    shuffled, so neither a high-volume corridor nor a selection that matches everything can cause task skew.
    """
    total_bytes = (
        selections.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    num_blocks = total_bytes // BYTES_PER_BLOCK + 1
    join_condition = (
        _matches_choices("corridor", "corridors")
        & _matches_choices("payout_method", "payout_methods")
        & _matches_choices("status", "statuses")
        & _in_date_range(col("start_date"), col("end_date"))
        & _in_amount_range(col("min_amount"), col("max_amount"))
    )
    block_id = pmod(xxhash64("filter_id"), lit(num_blocks))
    joined_blocks = (
        facts.join(broadcast(selections.filter(block_id == block)), join_condition)
        for block in range(num_blocks)
    )
    return reduce(DataFrame.union, joined_blocks)


def _matches_choices(label: str, choices: str) -> Column:
    return expr(
        f"{choices} IS NULL OR size({choices}) = 0 OR array_contains({choices}, {label})"
    )


def _in_date_range(start: Column, end: Column) -> Column:
    initiated_at = col("initiated_at")
    in_range = (initiated_at >= start.cast("timestamp_ntz")) & (
        initiated_at < date_add(end, 1).cast("timestamp_ntz")
    )
    return start.isNull() | end.isNull() | initiated_at.isNull() | in_range


def _in_amount_range(least: Column, most: Column) -> Column:
    amount = col("amount_usd")
    return amount.isNull() | (
        (least.isNull() | (amount >= least)) & (most.isNull() | (amount <= most))
    )
