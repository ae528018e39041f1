"""Per-station weather regression and weather normalisation of pollutant concentrations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    exp,
    greatest,
    hour,
    inline,
    isnotnull,
    lit,
    log,
    radians,
    sin,
    struct,
    unix_date,
    when,
    zip_with,
)

from airloom.functions import calendar
from airloom.functions.clock import to_calendar_date, month_start
from airloom.functions.numeric import finite, snap_to_zero
from airloom.models.linear import log_transform
from airloom.operators.joins import Lookup
from airloom.operators.ridge import dot, fit_ridge
from airloom.plans.holidays import flag_holidays
from airloom.plans.readings import finite_means, filter_complete_keys
from airloom.reports.time_patterns import theil_sen_trends
from airloom.sources.scratch import materialize

REGRESSORS = ("ws", "temp", "hum", "peak")
MIN_REGRESSION_ROWS = 48

# Pollutants to normalise, mapped to their approximate sensor resolution.
NORMALISED_POLLUTANTS = {"no2": 0.001, "pm25": 1.0}
# Daily weather features, mapped to their typical day-to-day change. Scaling by it lets a single
# ridge penalty apply evenly to all of them.
DAILY_WEATHER = {
    "wind": 0.3,
    "temp": 3.0,
    "hum": 10.0,
    "sp": 5.0,
    "east": 0.5,
    "north": 0.5,
}
# Approximate number of days at which a station's own fit has as much weight as the network's.
POOLING_DAYS = 30.0


def fit_station_weather_regression(readings: DataFrame) -> DataFrame:
    """Fit a per-station ridge model of NO2 on wind speed, temperature, humidity and peak hours."""
    measures = ["no2", "ws", "temp", "hum"]
    complete = (
        filter_complete_keys(readings)
        .withColumns({name: finite(name) for name in measures})
        .dropna(subset=measures)
        .withColumn("peak", calendar.is_peak_hour(hour("obsdate")).cast("double"))
    )
    results = {
        "intercept": col("intercept"),
        **{
            f"{name}_slope": col("slopes")[index]
            for index, name in enumerate(REGRESSORS)
        },
        "rmse": col("rmse"),
    }
    output_cols = (
        snap_to_zero(value, 1e-12).alias(name) for name, value in results.items()
    )
    models = fit_ridge(complete, ["stationid"], REGRESSORS, "no2")
    return models.filter(col("n") >= MIN_REGRESSION_ROWS).select(
        "stationid", "n", *output_cols
    )


def weather_normalised_days(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return daily mean NO2 and PM2.5, both ``observed`` and ``normalised`` to average weather.

    The log of the daily mean is regressed on the day's weather. The model also controls for
    season, non-working days and a linear trend so that emission changes are not attributed to
    weather, but only the weather effect is removed. A network-wide model is fitted first, then a
    correction per station (partial pooling), which shrinks stations with little data towards the
    network coefficients.
    """
    series_keys = ["stationid", "pollutant"]
    daily, feature_cols = _compute_daily_anomalies(readings, holidays)
    daily = materialize(daily)
    anomalies = array(*feature_cols)

    network_models = fit_ridge(
        daily, ["pollutant"], feature_cols, "level", centred=True
    )
    network_slopes = Lookup(
        network_models.select("pollutant", col("slopes").alias("shared")), ["pollutant"]
    )
    residual = col("level") - dot(col("shared"), anomalies)
    residuals_df = network_slopes.attach(daily).withColumn("level", residual)
    station_models = fit_ridge(
        residuals_df, series_keys, feature_cols, "level", POOLING_DAYS, centred=True
    )

    slopes = F.slice(
        zip_with("shared", "slopes", lambda a, b: a + b), 1, len(DAILY_WEATHER)
    )
    weather_factor = exp(dot(slopes, array(*DAILY_WEATHER)))
    normalised = (col("value") + col("unit")) / weather_factor - col("unit")
    return residuals_df.join(station_models, series_keys).select(
        *series_keys,
        "date",
        col("value").alias("observed"),
        normalised.alias("normalised"),
    )


def weather_normalised_trends(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return observed and weather-normalised monthly NO2 and PM2.5 for each station.

    ``trend_per_year`` is the seasonal Theil-Sen slope of the station's full normalised series,
    which represents the change due to emissions. Only matching calendar months are compared, to
    exclude seasonality. It is null if the station has too few months or no calendar month that
    appears in two different years.
    """
    series_keys = ["stationid", "pollutant"]
    monthly = materialize(
        weather_normalised_days(readings, holidays)
        .groupBy(*series_keys, month_start("date").alias("month_start"))
        .agg(
            count("*").alias("days"),
            avg("observed").alias("observed_mean"),
            avg("normalised").alias("normalised_mean"),
        )
        .withColumn("weather_effect", col("observed_mean") - col("normalised_mean"))
    )
    normalised = monthly.withColumnsRenamed(
        {"month_start": "month", "normalised_mean": "value"}
    )
    trends = theil_sen_trends(normalised, series_keys, seasonal=True)
    return monthly.join(
        trends.select(*series_keys, col("slope_per_year").alias("trend_per_year")),
        series_keys,
        "left",
    )


def _compute_daily_anomalies(
    readings: DataFrame, holidays: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Compute the daily log ``level`` and features, mean-centred per station and pollutant.

    Missing weather is imputed with the mean. Also returns the feature names, weather first.
    """
    wind_direction = when(col("wd").between(0, 360), radians("wd"))
    daily = (
        filter_complete_keys(readings)
        .groupBy("stationid", to_calendar_date("obsdate").alias("date"))
        .agg(
            *finite_means([*NORMALISED_POLLUTANTS, "temp", "hum", "sp"], suffix=""),
            avg(log_transform("ws")).alias("wind"),
            avg(sin(wind_direction)).alias("east"),
            avg(cos(wind_direction)).alias("north"),
        )
    )
    pollutant_structs = (
        struct(
            lit(name).alias("pollutant"),
            lit(unit).alias("unit"),
            col(name).alias("value"),
        )
        for name, unit in NORMALISED_POLLUTANTS.items()
    )
    unpivoted = (
        flag_holidays(daily, holidays)
        .select("*", inline(array(*pollutant_structs)))
        .filter(isnotnull("value"))
        .drop(*NORMALISED_POLLUTANTS)
    )

    features = {
        **{name: col(name) / scale for name, scale in DAILY_WEATHER.items()},
        **calendar.seasonal_features("date"),
        "years": unix_date("date") / calendar.DAYS_PER_YEAR,
        "day_off": (calendar.is_weekend("date") | col("is_holiday")).cast("double"),
    }
    log_value = log(greatest("value", lit(0.0)) + col("unit"))
    series_window = Window.partitionBy("stationid", "pollutant")
    anomalies = {
        name: coalesce(value - avg(value).over(series_window), lit(0.0))
        for name, value in {**features, "level": log_value}.items()
    }
    return unpivoted.withColumns(anomalies), list(features)
