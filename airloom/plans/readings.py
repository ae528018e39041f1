"""Shared helpers for filtering, reshaping and aggregating readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, first, isnotnull

from airloom.functions.clock import to_calendar_date, from_epoch_hour, to_epoch_hour
from airloom.functions.numeric import finite, is_finite


def has_reading_key() -> Column:
    """Check that both the station ID and the timestamp are non-null."""
    return isnotnull("stationid") & isnotnull("obsdate")


def filter_complete_keys(readings: DataFrame) -> DataFrame:
    """Keep rows with a non-null station ID and timestamp."""
    return readings.filter(has_reading_key())


def filter_non_null_station_ids(readings: DataFrame) -> DataFrame:
    """Keep rows with a non-null station ID, even if the timestamp is null."""
    return readings.filter(isnotnull("stationid"))


def unpivot_measures(
    readings: DataFrame,
    id_cols: Sequence[str | Column],
    measures: Sequence[str],
    name_col: str = "measure",
) -> DataFrame:
    """Unpivot to one row per reading and measure, with the measure's name and ``value``."""
    return readings.unpivot(list(id_cols), list(measures), name_col, "value")


def pivot_measures(
    df: DataFrame, value: Column, measures: Sequence[str], suffix: str
) -> DataFrame:
    """Pivot on ``measure`` to one row per station, ready to join to readings."""
    pivoted_df = (
        df.groupBy("stationid").pivot("measure", list(measures)).agg(first(value, True))
    )
    return pivoted_df.toDF("stationid", *(f"{name}{suffix}" for name in measures))


def finite_means(measures: Sequence[str], suffix: str = "_mean") -> list[Column]:
    """Build aggregate expressions for the mean of each measure's finite values."""
    return [avg(finite(name)).alias(f"{name}{suffix}") for name in measures]


def station_hours(
    readings: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate readings with non-null keys by station and clock hour (``hour_start``).

    ``within`` lists additional grouping columns.
    """
    return (
        filter_complete_keys(readings)
        .groupBy("stationid", to_epoch_hour("obsdate").alias("hour_start"), *within)
        .agg(*aggregates)
        .withColumn("hour_start", from_epoch_hour("hour_start"))
    )


def daily_means(readings: DataFrame, measure: str) -> DataFrame:
    """Average a measure's finite values per station and ``date``, keeping its column name.

    The result has at most 366 rows per station and year, regardless of the number of readings.
    """
    return (
        filter_complete_keys(readings)
        .filter(is_finite(measure))
        .groupBy("stationid", to_calendar_date("obsdate").alias("date"))
        .agg(avg(measure).alias(measure))
    )
