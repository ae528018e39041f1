"""Arithmetic on local wall-clock timestamps.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert a ``timestamp_ntz`` through the
session time zone, which shifts values near daylight-saving transitions. These functions avoid
that conversion, so every day has 24 hours regardless of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, make_dt_interval, trunc, unix_date

from airloom.functions.numeric import ColumnOrName, as_column

HOURS_PER_DAY = 24
HOUR = timedelta(hours=1)


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_calendar_date(timestamp), "month")


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00."""
    return unix_date(to_calendar_date(timestamp)) * HOURS_PER_DAY + hour(timestamp)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert a :func:`to_epoch_hour` value to the timestamp at the start of that hour."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + make_dt_interval(hours=as_column(epoch_hour))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def time_bucket_index(timestamp: ColumnOrName, bucket_hours: int) -> Column:
    """Return the timestamp's bucket index, for consecutive buckets of ``bucket_hours`` hours."""
    return floor(to_epoch_hour(timestamp) / bucket_hours)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in hours, after truncating both to the hour."""
    return (to_epoch_hour(end) - to_epoch_hour(start)).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole seconds, rounded towards negative infinity."""
    return floor((as_column(end) - as_column(start)).cast("decimal(18, 6)")).cast(
        "long"
    )
