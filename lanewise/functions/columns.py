"""Small helpers for composing column expressions."""

import operator
from collections.abc import Container, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, inline, lit, struct


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names from file headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def deduplicate_column_names(
    names: Iterable[str], exact: Container[str] = ()
) -> list[str]:
    """Make column names unique under Spark's case-insensitive resolution by suffixing duplicates with their position.

    The first occurrence keeps its name, except that the lowercase names in ``exact`` are reserved for exact matches.
    """
    deduped: list[str] = []
    for position, name in enumerate(names, start=1):
        while (
            not name
            or name.lower() in map(str.lower, deduped)
            or (name.lower() in exact and name not in exact)
        ):
            name = f"{name or 'column'}_{position}"
        deduped.append(name)
    return deduped


def alias_columns(values: Mapping[str, object]) -> list[Column]:
    """Alias each expression or literal with its key."""
    return [lit(value).alias(name) for name, value in values.items()]


def build_struct(**fields: object) -> Column:
    """Build a struct from named expressions or literals."""
    return struct(*alias_columns(fields))


def explode_records(records: Iterable[Column]) -> Column:
    """Return a generator expression that explodes each input row into one row per struct."""
    return inline(array(*records))


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    The optimizer pushes a filter below a plain projection by inlining the expression at every reference.
    It cannot do that with a generator, so an expensive expression is evaluated only once per row.
    """
    return explode(array(expression))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))
