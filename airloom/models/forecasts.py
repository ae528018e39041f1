"""Daily per-station forecasts, trained before a split date and scored from that date onward.

Every feature is available before the period being forecast, so there is no target leakage.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    isnotnull,
    lit,
    unix_date,
    when,
)

from airloom.functions.calendar import seasonal_features
from airloom.functions.clock import to_calendar_date
from airloom.functions.numeric import is_finite
from airloom.guidelines import HOURLY_LIMITS
from airloom.models.linear import (
    SPLIT_DATE,
    fit_least_squares,
    fit_logistic_regression,
    inverse_log_transform,
    log_transform,
)
from airloom.plans.readings import filter_complete_keys
from airloom.sources.scratch import materialize_with_metrics

EVENING_HOUR = 20
FORECAST_HOUR = 10
PPB = 0.001


def pm25_next_day_forecast(readings: DataFrame, split: date = SPLIT_DATE) -> DataFrame:
    """Return actual and forecast daily mean PM2.5 for days with data on the previous day.

    The features are the mean log concentrations of the previous day, the previous evening and the
    past week, plus seasonal terms. Without training data, falls back to the previous day's mean.
    """
    log_pm25 = log_transform("pm25")
    daily = (
        filter_complete_keys(readings)
        .filter(is_finite("pm25"))
        .groupBy("stationid", to_calendar_date("obsdate").alias("date"))
        .agg(
            avg("pm25").alias("actual"),
            avg(log_pm25).alias("level"),
            avg(when(F.hour("obsdate") >= EVENING_HOUR, log_pm25)).alias("evening"),
        )
    )
    window = Window.partitionBy("stationid").orderBy(unix_date("date"))
    previous_day = window.rangeBetween(-1, -1)
    previous_week = window.rangeBetween(-7, -1)
    features = {
        "last_day": F.max("level").over(previous_day),
        "last_evening": F.max(coalesce("evening", "level")).over(previous_day),
        "last_week": avg("level").over(previous_week),
        **seasonal_features("date"),
    }
    is_train = col("date") < split
    samples, metrics = materialize_with_metrics(
        daily.withColumns(
            {"previous_mean": F.max("actual").over(previous_day), **features}
        ).filter(isnotnull("previous_mean")),
        past=count_if(is_train),
    )

    predicted = col("previous_mean")
    if metrics["past"]:
        model = fit_least_squares(
            samples.filter(is_train), list(features), log_transform("actual")
        )
        predicted = inverse_log_transform(model.score())
    return samples.filter(~is_train).select(
        "stationid", "date", "actual", "previous_mean", predicted.alias("predicted")
    )


def oxidant_exceedance_forecast(
    readings: DataFrame, split: date = SPLIT_DATE
) -> DataFrame:
    """Predict, as of 10:00, the probability of exceeding the oxidant guideline later that day.

    The features are the station's maximum, mean and latest morning oxidant, plus seasonal terms.
    Unless the training data contains both classes, falls back to the Laplace-smoothed exceedance
    rate, which is 0.5 for an empty training set.
    """
    hour = F.hour("obsdate")
    ox = col("ox")
    log_ox = log_transform("ox", PPB)
    is_morning = hour < FORECAST_HOUR
    daily = (
        filter_complete_keys(readings)
        .filter(is_finite("ox"))
        .groupBy("stationid", to_calendar_date("obsdate").alias("date"))
        .agg(
            F.max(when(is_morning, ox)).alias("morning_max"),
            avg(when(is_morning, log_ox)).alias("morning"),
            avg(when(is_morning & (hour >= FORECAST_HOUR - 2), log_ox)).alias("latest"),
            (F.max(when(~is_morning, ox)) > HOURLY_LIMITS["ox"]).alias("exceeded"),
        )
        .filter(isnotnull("morning_max") & isnotnull("exceeded"))
    )
    features = {
        "highest": log_transform("morning_max", PPB),
        "morning": col("morning"),
        "latest": coalesce("latest", "morning"),
        **seasonal_features("date"),
    }
    is_train = col("date") < split
    samples, metrics = materialize_with_metrics(
        daily.withColumns(features),
        past=count_if(is_train),
        exceeded=count_if(is_train & col("exceeded")),
    )

    probability = lit((metrics["exceeded"] + 1) / (metrics["past"] + 2))
    if 0 < metrics["exceeded"] < metrics["past"]:
        model = fit_logistic_regression(
            samples.filter(is_train), list(features), col("exceeded")
        )
        probability = 1 / (1 + exp(-model.score()))
    return samples.filter(~is_train).select(
        "stationid", "date", "morning_max", "exceeded", probability.alias("probability")
    )
