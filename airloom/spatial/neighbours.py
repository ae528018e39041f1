"""Compare neighbouring stations and impute missing values from the nearest station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from airloom.functions.clock import HOURS_PER_DAY, to_calendar_date
from airloom.functions.numeric import (
    ZERO_TOLERANCE,
    finite,
    is_finite,
    pearson,
    snap_to_zero,
)
from airloom.operators.proximity import join_nearest, join_within_distance
from airloom.plans.readings import filter_complete_keys, station_hours
from airloom.plans.stations import get_station_positions
from airloom.sources.scratch import materialize

NEIGHBOUR_DISTANCE_M = 10_000.0
MIN_SHARED_HOURS = 24
DONOR_DISTANCE_M = 20_000.0


def neighbour_correlation(
    readings: DataFrame, stations: DataFrame, radius_m: float = NEIGHBOUR_DISTANCE_M
) -> DataFrame:
    """Compute the hourly PM2.5 correlation for each pair of stations within ``radius_m``.

    Each station-day is one row with 24 hourly means, self-joined on date and location. Stations
    that never report on the same day are never paired, and the date key spreads out dense areas.
    """
    hour, pm25 = col("hour"), col("pm25")
    hourly_means = array(*(avg(when(hour == h, pm25)) for h in range(HOURS_PER_DAY)))
    station_days = materialize(
        filter_complete_keys(readings)
        .filter(is_finite("pm25"))
        .withColumn("hour", F.hour("obsdate"))
        .groupBy("stationid", to_calendar_date("obsdate").alias("date"))
        .agg(hourly_means.alias("means"))
        .join(get_station_positions(stations), "stationid")
    )

    def build_join_side(side: str) -> DataFrame:
        return station_days.withColumnsRenamed(
            {"stationid": f"station_{side}", "means": side}
        )

    a, b = col("a"), col("b")
    pair_keys = ["station_a", "station_b"]
    return (
        join_within_distance(
            build_join_side("a"), build_join_side("b"), radius_m, on=["date"]
        )
        .filter(col("station_a") < col("station_b"))
        .select(*pair_keys, "distance_m", inline(arrays_zip("a", "b")))
        .filter(a.isNotNull() & b.isNotNull())
        .groupBy(*pair_keys)
        .agg(
            F.min("distance_m").alias("distance_m"),
            count("*").alias("shared_hours"),
            snap_to_zero(avg(F.abs(a - b))).alias("mean_abs_diff"),
            pearson(a, b, min_span=ZERO_TOLERANCE).alias("correlation"),
        )
        .filter(col("shared_hours") >= MIN_SHARED_HOURS)
    )


def nearest_station_weather(
    readings: DataFrame,
    stations: DataFrame,
    measure: str = "temp",
    radius_m: float = DONOR_DISTANCE_M,
) -> DataFrame:
    """Impute each station-hour missing ``measure`` from the nearest station that reports it.

    The donor station is selected per hour. Its columns are null if none is within ``radius_m``.
    """
    hourly_means = station_hours(
        readings, snap_to_zero(avg(finite(measure))).alias("value")
    )
    located = materialize(
        hourly_means.join(get_station_positions(stations), "stationid")
    )
    missing = located.filter(isnull("value")).drop("value")
    donors = located.filter(isnotnull("value")).withColumn(
        "donor", struct("stationid", "value")
    )
    nearest_donors = join_nearest(missing, donors, "donor", radius_m, on=["hour_start"])
    return missing.join(nearest_donors, ["stationid", "hour_start"], "left").select(
        "stationid",
        "hour_start",
        col("donor.stationid").alias("donor_stationid"),
        "distance_m",
        col("donor.value").alias(measure),
    )
