"""Per-station reports on compliance with the air quality guidelines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    negative,
    struct,
    when,
    year,
)

from airloom.functions.clock import HOUR, to_calendar_date, hours_between
from airloom.functions.labels import ratio_label
from airloom.functions.numeric import finite, is_finite, rounding_upper_bound
from airloom.guidelines import DAILY_LIMITS, HOURLY_LIMITS, LIMITS
from airloom.operators.quantiles import Distribution, histogram
from airloom.operators.spans import find_runs
from airloom.operators.windows import compute_window_means
from airloom.plans.guideline_labels import co_trailing_window
from airloom.plans.readings import (
    unpivot_measures,
    finite_means,
    filter_complete_keys,
    station_hours,
)
from airloom.schema import TIMESTAMP_NTZ, READING_KEY

_SERIES_KEY = ["stationid", "year", "pollutant"]


def compute_assessed_values(readings: DataFrame) -> DataFrame:
    """Return each ``value`` to check against a guideline, with station, ``year`` and ``pollutant``.

    PM2.5 and NO2 use daily means and CO uses trailing means, each with its timestamp. SO2, oxidant
    and SPM use raw readings, with equal values grouped into one row whose ``weight`` is the count.
    """
    valid_readings = filter_complete_keys(readings)
    day_start = to_calendar_date("obsdate").cast(TIMESTAMP_NTZ)
    daily = valid_readings.groupBy("stationid", day_start.alias("obsdate")).agg(
        *finite_means(list(DAILY_LIMITS), suffix="")
    )
    co_rolling = compute_window_means(
        valid_readings.filter(is_finite("co")),
        *READING_KEY,
        co_trailing_window(col("co")),
    )

    def unpivot_pollutants(df: DataFrame, pollutants: Iterable[str]) -> DataFrame:
        with_year = df.withColumn("year", year("obsdate"))
        unpivoted = unpivot_measures(
            with_year, [*READING_KEY, "year"], list(pollutants), "pollutant"
        )
        return unpivoted.filter(is_finite("value"))

    co_means = unpivot_pollutants(
        co_rolling.withColumnRenamed("co_roll8h", "co"), ["co"]
    )
    means = unpivot_pollutants(daily, DAILY_LIMITS).unionByName(co_means)
    hourly_counts = histogram(
        unpivot_pollutants(valid_readings, HOURLY_LIMITS), _SERIES_KEY
    )
    return hourly_counts.unionByName(
        means.withColumn("weight", lit(1)), allowMissingColumns=True
    )


def annual_guideline_report(readings: DataFrame) -> DataFrame:
    """Report assessed and exceedance counts, maximum and p98 per station, year and pollutant."""
    distribution = Distribution(compute_assessed_values(readings), _SERIES_KEY)
    thresholds = [rounding_upper_bound(limit) for limit in LIMITS.values()]
    limit = map_from_arrays(lit(list(LIMITS)), lit(thresholds))[col("pollutant")]
    exceedance_weight = when(col("value") > limit, col("weight")).otherwise(0)
    summary = distribution.quantiles(
        [0.98],
        F.sum(exceedance_weight).alias("exceedances"),
        F.max("value").alias("max_value"),
    )
    return summary.select(
        *_SERIES_KEY,
        col("n").alias("assessed"),
        "exceedances",
        "max_value",
        col("quantiles")[0].alias("p98"),
    )


def oxidant_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive hours above the oxidant guideline, with their peak and severity."""
    limit = HOURLY_LIMITS["ox"]
    exceedance_hours = station_hours(
        readings.filter(finite("ox") > limit), F.max("ox").alias("ox")
    )
    # Negate the value so that min() picks the highest one, breaking ties by earliest hour.
    peak_sort_key = struct(negative("ox").alias("negated"), "hour_start")
    episodes = find_runs(
        exceedance_hours.withColumn("peak", peak_sort_key),
        ["stationid"],
        "hour_start",
        HOUR,
        {"peak": F.min("peak")},
    )
    peak_ox = negative("peak.negated")
    return episodes.select(
        "stationid",
        col("first").alias("first_hour"),
        col("last").alias("last_hour"),
        (hours_between("first", "last") + 1).alias("hours"),
        peak_ox.alias("peak_ox"),
        col("peak.hour_start").alias("peak_hour"),
        ratio_label(peak_ox, limit).alias("peak_label"),
    )
