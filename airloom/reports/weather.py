"""Per-station reports relating pollution to wind and weather."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    hypot,
    inline,
    isnotnull,
    lit,
    radians,
    sin,
    struct,
    when,
)

from airloom.functions.clock import to_calendar_date
from airloom.functions.labels import compass_direction, quantile_label
from airloom.functions.numeric import (
    DECIMALS,
    ZERO_TOLERANCE,
    finite,
    is_finite,
    pearson,
)
from airloom.operators.quantiles import Distribution
from airloom.plans.readings import (
    unpivot_measures,
    finite_means,
    filter_complete_keys,
    filter_non_null_station_ids,
)
from airloom.plans.relative_labels import PROBABILITIES
from airloom.schema import POLLUTANTS

ROSE_MEASURES = ("ws", "so2", "no2", "pm25")
LINEAR_WEATHER = ("sp", "ws", "temp", "hum")
MIN_PAIRED_READINGS = 24


def pollution_rose(readings: DataFrame) -> DataFrame:
    """Compute wind frequency, mean speed and pollutant means per station and compass sector."""
    sector_stats = (
        filter_non_null_station_ids(readings)
        .filter(finite("wd") >= 0)
        .groupBy("stationid", compass_direction("wd").alias("wd_dir"))
        .agg(count("*").alias("readings"), *finite_means(ROSE_MEASURES))
    )
    share = col("readings") / F.sum("readings").over(Window.partitionBy("stationid"))
    mean_columns = (f"{name}_mean" for name in ROSE_MEASURES)
    return sector_stats.select(
        "stationid", "wd_dir", "readings", share.alias("share"), *mean_columns
    )


def wind_variability_labels(readings: DataFrame) -> DataFrame:
    """Label the daily circular variance of wind direction using per-station percentiles."""
    angle = radians("wd")
    variance = 1 - hypot(avg(sin(angle)), avg(cos(angle)))
    daily_variances = Distribution(
        filter_complete_keys(readings)
        .filter(col("wd").between(0, 360))
        .groupBy("stationid", to_calendar_date("obsdate").alias("date"))
        .agg(
            count("*").alias("readings"),
            when(variance < ZERO_TOLERANCE, 0.0)
            .otherwise(variance)
            .alias("wd_variance"),
        )
        .filter(col("readings") >= 2)
        .withColumns({"value": F.round("wd_variance", DECIMALS), "weight": lit(1)}),
        ["stationid"],
    )
    return daily_variances.rows.join(
        daily_variances.quantiles(PROBABILITIES), "stationid"
    ).select(
        "stationid",
        "date",
        "readings",
        "wd_variance",
        quantile_label("value", "quantiles").alias("wd_label"),
    )


def pollutant_weather_correlation(readings: DataFrame) -> DataFrame:
    """Correlate each pollutant with pressure, wind speed, temperature and humidity per station."""

    def summarise_correlation(weather_measure: str) -> Column:
        paired_value = when(isnotnull(weather_measure), col("value"))
        return struct(
            lit(weather_measure).alias("weather"),
            count(weather_measure).alias("n"),
            pearson(paired_value, col(weather_measure)).alias("correlation"),
        )

    cleaned_readings = filter_non_null_station_ids(readings).withColumns(
        {name: finite(name) for name in LINEAR_WEATHER}
    )
    return (
        unpivot_measures(
            cleaned_readings, ["stationid", *LINEAR_WEATHER], POLLUTANTS, "pollutant"
        )
        .filter(is_finite("value"))
        .groupBy("stationid", "pollutant")
        .agg(
            array(*(summarise_correlation(name) for name in LINEAR_WEATHER)).alias(
                "summaries"
            )
        )
        .select("stationid", "pollutant", inline("summaries"))
        .filter(col("n") >= MIN_PAIRED_READINGS)
    )
