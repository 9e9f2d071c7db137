"""Date and time arithmetic on ``timestamp_ntz`` columns.

``timestamp_diff`` and ``date_trunc`` first convert their arguments to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions give the same result in every time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, make_dt_interval, minute, rint, trunc


def days(count: int) -> Column:
    """Return an interval of ``count`` days."""
    return expr(f"INTERVAL {count:d} DAYS")


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL {count:d} HOURS")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return expr(f"INTERVAL {count:d} MINUTES")


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed hours from ``start`` to ``end`` with microsecond precision."""
    microseconds = rint((end - start).cast("decimal(18,6)").cast("double") * 1e6)
    return microseconds / 3.6e9


def day_of(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def month_of(col_name: str) -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return trunc(day_of(col_name), "month")


def floor_to_interval(col_name: str, interval_minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_minutes`` since midnight."""
    minute_of_day = hour(col_name) * 60 + minute(col_name)
    offset = make_dt_interval(mins=minute_of_day - minute_of_day % interval_minutes)
    return day_of(col_name).cast("timestamp_ntz") + offset
