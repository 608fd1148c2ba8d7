"""Time helpers based on integer epoch seconds, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

MINUTE_S = 60
DAY_S = 86400


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds(df: DataFrame, column: str) -> Column:
    """Convert a timestamp column to epoch seconds, treating TIMESTAMP_NTZ as UTC."""
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return (col(column) - _epoch()).cast("long")
    return unix_seconds(column)


def in_period(df: DataFrame, column: str, start: int | None, end: int) -> Column:
    """Check whether a time is in [`start`, `end`), given in epoch seconds. `start=None` means no lower bound.

    The bounds are converted to the column's type (timestamp or epoch seconds) to allow predicate pushdown.
    """
    data_type = df.schema[column].dataType

    def to_column_type(unix_ts: int) -> Column:
        if isinstance(data_type, TimestampNTZType):
            return _epoch() + make_dt_interval(secs=lit(unix_ts))
        return (
            timestamp_seconds(lit(unix_ts))
            if isinstance(data_type, TimestampType)
            else lit(unix_ts)
        )

    before_end = col(column) < to_column_type(end)
    return (
        before_end
        if start is None
        else (col(column) >= to_column_type(start)) & before_end
    )


def time_bucket(unix_ts: Column, bucket_s: int = MINUTE_S) -> Column:
    """Return the index of the epoch-aligned bucket containing a timestamp."""
    return floor(unix_ts / bucket_s)


def utc_date(unix_ts: Column) -> Column:
    return date_from_unix_date(time_bucket(unix_ts, DAY_S).cast("int"))


def end_of_day(day: date) -> int:
    """Return the exclusive end of a UTC day in epoch seconds."""
    return calendar.timegm(day.timetuple()) + DAY_S


def format_utc(unix_ts: Column) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss` in UTC."""
    return (_epoch() + make_dt_interval(secs=unix_ts)).cast("string")
