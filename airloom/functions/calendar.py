"""Calendar features derived from a reading's local time, plus IDs and labels for the export."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    cos,
    dayofmonth,
    dayofweek,
    dayofyear,
    get,
    lit,
    lpad,
    month,
    sin,
    when,
    year,
)

from airloom.functions.clock import to_calendar_date
from airloom.functions.numeric import ColumnOrName, as_column

DAYS_PER_YEAR = 365.25

# Hard-coded in English so that output does not depend on the system locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Inclusive hour ranges for the periods of the day and for peak traffic.
DAY_PERIODS = {
    "late_night": (0, 4),
    "morning": (5, 8),
    "late_morning": (9, 11),
    "afternoon": (12, 16),
    "evening": (17, 20),
    "night": (21, 23),
}
PEAK_HOURS = ((7, 9), (17, 19))

# Labels for boolean flags, in (true, false) order.
DAY_TYPES = ("weekend", "weekDay")
WORK_TYPES = ("holiday", "workday")
TRAFFIC_TYPES = ("peakHour", "nonPeakHour")


def month_name(timestamp: ColumnOrName) -> Column:
    """Return the full English month name."""
    return get(lit(list(MONTH_NAMES)), month(to_calendar_date(timestamp)) - 1)


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return get(lit(list(WEEKDAY_NAMES)), day_of_week(timestamp))


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(to_calendar_date(timestamp)) - 1


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday, or false if it is null."""
    return coalesce(day_of_week(timestamp).isin(0, 6), lit(False))


def time_of_day(hour: ColumnOrName) -> Column:
    """Map an hour (0-23) to its period of the day. A null hour maps to ``night``."""
    periods = [
        name
        for name, (first, last) in DAY_PERIODS.items()
        for _ in range(first, last + 1)
    ]
    return coalesce(get(lit(periods), as_column(hour)), lit(periods[-1]))


def is_peak_hour(hour: ColumnOrName) -> Column:
    """Return whether an hour (0-23) is a peak traffic hour, or false if it is null."""
    peak_hours = [h for first, last in PEAK_HOURS for h in range(first, last + 1)]
    return coalesce(as_column(hour).isin(peak_hours), lit(False))


def seasonal_features(date: ColumnOrName) -> dict[str, Column]:
    """Return a cyclical encoding of the day of year, so that December is adjacent to January."""
    angle = dayofyear(date) * (2 * math.pi / DAYS_PER_YEAR)
    return {"season_sin": sin(angle), "season_cos": cos(angle)}


def time_id(date: ColumnOrName, hour: ColumnOrName) -> Column:
    """Build an ID from ``T`` and the year, month, day and hour, such as ``T2024022916``."""
    date_key = year(date).cast("long") * 10_000 + month(date) * 100 + dayofmonth(date)
    return concat(
        lit("T"), lpad((date_key * 100 + as_column(hour)).cast("string"), 10, "0")
    )


def station_id(stationid: ColumnOrName) -> Column:
    """Prefix the station ID with ``S``. A null ID stays null."""
    return concat(lit("S"), as_column(stationid))


def flag_label(flag: ColumnOrName, labels: tuple[str, str]) -> Column:
    """Return the first of ``labels`` if the flag is true, otherwise the second."""
    return when(as_column(flag), labels[0]).otherwise(labels[1])
