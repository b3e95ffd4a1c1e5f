"""Date and ``timestamp_ntz`` helpers that are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight on that day."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def to_calendar_date(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def in_date_range(col_name: str, start_date: date | None, end_date: date) -> Column:
    """Return true if a timestamp is in the inclusive date range, in a form that allows predicate pushdown."""
    before_end = col(col_name) < timestamp_ntz_literal(end_date + timedelta(days=1))
    return (
        before_end
        if start_date is None
        else (col(col_name) >= timestamp_ntz_literal(start_date)) & before_end
    )


def month_of(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")
