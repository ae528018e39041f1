"""Estimate each station's bias relative to its prefecture's daily PM2.5 level.

A daily mean is modelled as a level for the prefecture and date plus a bias for the station, with
a ridge penalty on the biases. Comparing plain averages would mislead, because stations report on
different days.

With the levels eliminated, the biases solve ``(I + L) b = r``. ``L`` sums each station's deviations
from the daily mean over its reporting days, and ``r`` is the same sum for the readings. Each
prefecture is solved by its own conjugate-gradient iteration, all in the same Spark passes, and
``L`` is applied matrix-free through aggregations. As ``L`` is a graph Laplacian, the maximum
absolute residual bounds the error of every bias, so the stopping rule guarantees the tolerance.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, when

from airloom.operators.joins import Lookup, salted_left_join
from airloom.plans.readings import daily_means
from airloom.plans.stations import get_station_prefectures
from airloom.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

TOLERANCE = 0.009
MAX_ITERATIONS = 1000

_STATION_KEY = ["prefecture_en", "stationid"]


def estimate_station_bias(
    readings: DataFrame, stations: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each station's count of ``days`` and ``bias``, within ``tolerance`` of the optimum."""
    prefectures = get_station_prefectures(stations).filter(isnotnull("prefecture_en"))
    station_days = materialize(
        daily_means(readings, "pm25").join(prefectures, "stationid")
    )
    state = materialize(_sum_daily_deviations(station_days, "pm25")).select(
        *_STATION_KEY,
        "days",
        lit(0.0).alias("bias"),
        col("excess").alias("residual"),
        _precondition(col("excess")).alias("direction"),
    )

    for iteration in range(MAX_ITERATIONS):
        max_residual = F.max(F.abs("residual"))
        state, metrics = materialize_with_metrics(
            _apply_system_matrix(state, station_days), error=max_residual
        )
        error = metrics["error"] or 0.0
        log.info("bias iteration %d: error at most %.3g", iteration, error)
        if error <= tolerance:
            return state.select("stationid", "prefecture_en", "days", "bias")
        state = _conjugate_gradient_step(state)
    raise RuntimeError(f"the biases did not settle in {MAX_ITERATIONS} iterations")


def _sum_daily_deviations(station_days: DataFrame, value_col: str) -> DataFrame:
    """Per station, count ``days`` and sum deviations from the prefecture's daily mean as ``excess``."""
    day_key = ["prefecture_en", "date"]
    levels = station_days.groupBy(*day_key).agg(avg(value_col).alias("level"))
    deviation_sum = F.sum(col(value_col) - col("level")).alias("excess")
    return (
        station_days.join(levels, day_key)
        .groupBy(*_STATION_KEY)
        .agg(count("*").alias("days"), deviation_sum)
    )


def _apply_system_matrix(state: DataFrame, station_days: DataFrame) -> DataFrame:
    """Add ``image``, which is ``I + L`` applied to the search direction.

    The materialized station-days are reused unchanged. Only one row per station is rewritten.
    """
    state_lookup = Lookup(state, _STATION_KEY)
    deviations = _sum_daily_deviations(
        state_lookup.attach(station_days.select(*_STATION_KEY, "date")), "direction"
    )
    image = col("direction") + col("excess")
    return (
        state_lookup.rows.join(deviations.drop("days"), _STATION_KEY)
        .withColumn("image", image)
        .drop("excess")
    )


def _precondition(value: Column) -> Column:
    """Precondition by the number of days, to balance stations with long and short histories."""
    return value / (col("days") + 1)


def _conjugate_gradient_step(state: DataFrame) -> DataFrame:
    """Update the bias, residual and search direction, using one aggregation per prefecture."""
    residual = col("residual")
    direction = col("direction")
    image = col("image")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return when(denominator > 0, numerator / denominator).otherwise(0.0)

    squared_norm = F.sum(_precondition(residual * residual))
    step_size = safe_divide(F.sum(residual * direction), F.sum(direction * image))
    next_squared_norm = squared_norm - step_size * (
        2 * F.sum(_precondition(residual * image))
        - step_size * F.sum(_precondition(image * image))
    )
    coefficients = state.groupBy("prefecture_en").agg(
        step_size.alias("length"),
        safe_divide(next_squared_norm, squared_norm).alias("momentum"),
    )
    next_residual = residual - col("length") * image
    return salted_left_join(state, coefficients, ["prefecture_en"]).select(
        *_STATION_KEY,
        "days",
        (col("bias") + col("length") * direction).alias("bias"),
        next_residual.alias("residual"),
        (_precondition(next_residual) + col("momentum") * direction).alias("direction"),
    )
