"""Deduplicate to one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from lanewise.functions.columns import alias_columns, quoted


def max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return each key's last row by ``order`` (nulls sort first), with ``aggregates`` over all of its rows.

    Map-side partial aggregation means each task shuffles one row per key, however often the key repeats.
    """
    return _select_row_per_key(rows, keys, order, max_by, **aggregates)


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each key's first row by ``order``; see :func:`max_row_per_key`."""
    return _select_row_per_key(rows, keys, order, min_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    selector: Callable[[Column, Column], Column],
    **aggregates: Column,
) -> DataFrame:
    payload = struct(*(quoted(name) for name in rows.columns if name not in keys))
    selected = rows.groupBy(*keys).agg(
        selector(payload, struct(*order)).alias("_chosen"), *alias_columns(aggregates)
    )
    return selected.select(*keys, "_chosen.*", *aggregates).selectExpr(
        *map(quoted, rows.columns), *aggregates
    )
