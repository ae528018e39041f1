"""Labels for the six pollutants that have a guideline, each using its own averaging period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from airloom.functions.clock import HOURS_PER_DAY, to_calendar_date
from airloom.functions.labels import compass_direction, mean_label, ratio_label
from airloom.functions.numeric import finite
from airloom.guidelines import CO_BOUNDS, CO_WINDOW_HOURS, DAILY_BOUNDS, HOURLY_LIMITS
from airloom.operators.joins import Lookup
from airloom.operators.windows import (
    TrailingWindow,
    compute_window_means,
    with_window_means,
)
from airloom.plans.readings import filter_complete_keys
from airloom.schema import READING_KEY


def hourly_label_columns() -> dict[str, Column]:
    """Build expressions for the per-reading labels and the wind's compass direction."""
    labels = {
        f"{name}_label": ratio_label(name, limit)
        for name, limit in HOURLY_LIMITS.items()
    }
    return {**labels, "wd_dir": compass_direction("wd")}


def daily_label_columns(suffix: str = "_daily_mean") -> dict[str, Column]:
    """Build the PM2.5 and NO2 label expressions from the ``<measure><suffix>`` mean columns."""
    return {
        f"{name}_label": mean_label(f"{name}{suffix}", bounds)
        for name, bounds in DAILY_BOUNDS.items()
    }


def co_label_column() -> dict[str, Column]:
    """Build the CO label expression from ``co_roll8h``."""
    return {"co_label": mean_label("co_roll8h", CO_BOUNDS)}


def co_trailing_window(co: Column) -> TrailingWindow:
    """Define the ``co_roll8h`` window. Both ends are inclusive, covering nine hourly readings."""
    return TrailingWindow({"co_roll8h": co}, CO_WINDOW_HOURS)


def with_guideline_means(
    readings: DataFrame, stations: Lookup | None = None, bucket: Column | None = None
) -> DataFrame:
    """Add the station's trailing CO mean and daily PM2.5 and NO2 means to every reading.

    The same shuffle is reused to join the ``stations`` lookup and cluster rows by ``bucket``.
    """
    daily = {f"{name}_daily_mean": col(name) for name in DAILY_BOUNDS}
    return with_window_means(
        readings, *READING_KEY, co_trailing_window(col("co")), daily, stations, bucket
    )


def hourly_labels(readings: DataFrame) -> DataFrame:
    """Label each reading's SO2, oxidant and SPM, and add the wind's compass direction."""
    return readings.select(*READING_KEY, *HOURLY_LIMITS, "wd").withColumns(
        hourly_label_columns()
    )


def co_rolling_mean(readings: DataFrame) -> DataFrame:
    """Return each reading's CO with its time-based 8-hour rolling mean and label."""
    means_df = with_window_means(
        readings.select(*READING_KEY, "co"), *READING_KEY, co_trailing_window(col("co"))
    )
    return means_df.withColumns(co_label_column())


def daily_mean_labels(readings: DataFrame) -> DataFrame:
    """Compute PM2.5 and NO2 means and labels per station and date, including null-key groups."""
    return (
        readings.groupBy("stationid", to_calendar_date("obsdate").alias("date"))
        .agg(*(avg(name).alias(f"{name}_daily_mean") for name in DAILY_BOUNDS))
        .withColumns(daily_label_columns())
    )


def with_daily_labels(readings: DataFrame, stations: Lookup | None = None) -> DataFrame:
    """Add the station's daily means and labels to every reading, omitting the CO mean.

    The same shuffle is reused to join the ``stations`` lookup.
    """
    means_df = with_guideline_means(
        readings.withColumn("date", to_calendar_date("obsdate")), stations
    )
    return means_df.drop("co_roll8h").withColumns(daily_label_columns())


def trailing_daily_labels(readings: DataFrame) -> DataFrame:
    """Label PM2.5 and NO2 by their trailing 24-hour means per station and timestamp.

    A calendar-day mean includes the hours after a reading. These labels use no future data, so
    they can serve as forecast features without data leakage.
    """
    values = {f"{name}_mean_24h": finite(name) for name in DAILY_BOUNDS}
    window_24h = TrailingWindow(values, HOURS_PER_DAY, closed=False)
    means_df = compute_window_means(
        filter_complete_keys(readings), *READING_KEY, window_24h
    )
    return means_df.withColumns(daily_label_columns("_mean_24h"))
