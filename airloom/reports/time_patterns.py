"""Temporal pollution patterns per station: diurnal profiles, calendar effects and trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    count,
    flatten,
    get,
    hour,
    inline,
    isnotnull,
    lit,
    shiftright,
    signum,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from airloom.functions import calendar
from airloom.functions.clock import to_calendar_date, month_start
from airloom.functions.numeric import ZERO_TOLERANCE, finite, snap_to_zero
from airloom.plans.holidays import flag_holidays
from airloom.plans.readings import unpivot_measures, finite_means, filter_complete_keys

PROFILED_POLLUTANTS = ("no2", "ox", "pm25")
CALENDAR_POLLUTANTS = ("no2", "co", "ox", "pm25")
MIN_TREND_MONTHS = 6

_MONTHS_PER_YEAR = 12


def diurnal_profiles(readings: DataFrame) -> DataFrame:
    """Compute each station's mean NO2, oxidant and PM2.5 by hour, for weekdays and weekends."""
    is_weekend = calendar.is_weekend("obsdate").alias("dayType")
    return (
        filter_complete_keys(readings)
        .groupBy("stationid", is_weekend, hour("obsdate").alias("hour"))
        .agg(count("*").alias("readings"), *finite_means(PROFILED_POLLUTANTS))
        .withColumn("dayType", calendar.flag_label("dayType", calendar.DAY_TYPES))
    )


def calendar_effects(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each station's means on weekends, holidays and peak hours with those at other times.

    Readings are aggregated once per combination of the three flags, and each comparison is then
    derived from those eight partial aggregates.
    """
    flags = {
        "weekend": calendar.is_weekend("date"),
        "holiday": col("is_holiday"),
        "peakHour": calendar.is_peak_hour(hour("obsdate")),
    }
    pollutant_aggs = [
        struct(
            lit(name).alias("pollutant"),
            count(finite(name)).alias("n"),
            F.sum(finite(name)).alias("total"),
        )
        for name in CALENDAR_POLLUTANTS
    ]
    partial_sums = (
        flag_holidays(
            filter_complete_keys(readings).withColumn(
                "date", to_calendar_date("obsdate")
            ),
            holidays,
        )
        .groupBy("stationid", *(flag.alias(name) for name, flag in flags.items()))
        .agg(array(*pollutant_aggs).alias("sums"))
        .select("stationid", *flags, inline("sums"))
        .filter(col("n") > 0)
    )

    flag_states = {"on": col("holds"), "off": ~col("holds")}
    counts = {
        state: F.sum(when(condition, col("n")).otherwise(0))
        for state, condition in flag_states.items()
    }
    totals = {
        state: F.sum(when(condition, col("total")))
        for state, condition in flag_states.items()
    }
    mean_on = col("mean_on")
    mean_off = col("mean_off")
    return (
        partial_sums.unpivot(
            ["stationid", "pollutant", "n", "total"], list(flags), "flag", "holds"
        )
        .groupBy("stationid", "pollutant", "flag")
        .agg(
            *(counts[state].alias(f"n_{state}") for state in flag_states),
            *(
                try_divide(totals[state], counts[state]).alias(f"mean_{state}")
                for state in flag_states
            ),
        )
        .withColumn("ratio", when(mean_off >= ZERO_TOLERANCE, mean_on / mean_off))
    )


def theil_sen_trends(
    monthly: DataFrame, keys: list[str], seasonal: bool = False
) -> DataFrame:
    """Compute the number of ``months``, the Theil-Sen slope and Kendall's S for each series.

    Expects ``month`` (a date) and ``value`` columns. The slope is the median over all month pairs.
    If ``seasonal``, only matching calendar months are paired, so seasonality is not mistaken for a
    trend; the slope is null if there are no such pairs. A series has at most twelve values a year,
    so it fits in one row and the pairwise slopes are computed within that row.
    """
    month_index = year("month") * _MONTHS_PER_YEAR + F.month("month")
    series = col("series")
    period_months = _MONTHS_PER_YEAR if seasonal else 1

    def compute_pairwise_slopes(later: Column, index: Column) -> Column:
        def compute_slope(earlier: Column) -> Column:
            delta = snap_to_zero(later["value"] - earlier["value"], 1e-12)
            return delta * _MONTHS_PER_YEAR / (later["number"] - earlier["number"])

        def is_comparable(earlier: Column) -> Column:
            return (later["number"] - earlier["number"]) % period_months == 0

        return transform(
            F.filter(F.slice(series, 1, index), is_comparable), compute_slope
        )

    slopes = col("slopes")
    num_slopes = array_size("slopes")
    middle_sum = get(slopes, shiftright(num_slopes - 1, 1)) + get(
        slopes, shiftright(num_slopes, 1)
    )
    kendall_s = aggregate(slopes, lit(0.0), lambda acc, slope: acc + signum(slope))
    return (
        monthly.groupBy(*keys)
        .agg(
            count("*").alias("months"),
            sort_array(
                collect_list(struct(month_index.alias("number"), "value"))
            ).alias("series"),
        )
        .filter(col("months") >= MIN_TREND_MONTHS)
        .withColumn(
            "slopes", sort_array(flatten(transform(series, compute_pairwise_slopes)))
        )
        .select(
            *keys,
            "months",
            (middle_sum / 2).alias("slope_per_year"),
            kendall_s.cast("long").alias("kendall_s"),
        )
    )


def station_trends(readings: DataFrame) -> DataFrame:
    """Estimate yearly Theil-Sen trends from each station's monthly NO2, oxidant and PM2.5 means."""
    month = month_start("obsdate").alias("month")
    means = (
        filter_complete_keys(readings)
        .groupBy("stationid", month)
        .agg(*finite_means(PROFILED_POLLUTANTS, ""))
    )
    monthly = unpivot_measures(
        means, ["stationid", "month"], PROFILED_POLLUTANTS, "pollutant"
    )
    return theil_sen_trends(
        monthly.filter(isnotnull("value")), ["stationid", "pollutant"]
    )
