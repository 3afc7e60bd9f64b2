"""``timestamp_ntz`` arithmetic that is independent of the session time zone and DST."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def time_block(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the time bucket index: the number of whole ``width`` intervals since 0001-01-01."""
    elapsed = as_column(timestamp) - F.expr("timestamp_ntz'0001-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.lit(width))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def start_of_day(day: ColumnOrName) -> Column:
    return as_column(day).cast("timestamp_ntz")


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)
