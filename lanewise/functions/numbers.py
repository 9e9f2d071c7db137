"""Rounding, ratios and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# Floating-point sums depend on summation order. Relative differences below this are treated as rounding error.
FLOAT_TOLERANCE = 1e-12


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round half to even, giving the same result regardless of how the input rows were partitioned.

    Depending on summation order, a mean that ends in exactly half a cent can come out slightly above or below
    the tie, so floating-point noise is removed first. Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**decimals
    without_noise = rint(value * (scale * 1e7)) / 1e7
    return rint(without_noise) / scale + 0.0


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two columns as a percentage with one decimal place, or null if the denominator is zero."""
    return round_half_even(try_divide(col(numerator) * 100.0, denominator), 1)


def percent_change(before: Column, after: Column) -> Column:
    """Return the unrounded percentage change, or null if ``before`` is zero or null."""
    return try_divide((after - before) * 100.0, before)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``. Returns zero if no rows match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1), so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)
