"""Value-level quality checks: profiling, plausibility rules, outliers and stuck sensors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from airloom import schema
from airloom.functions.clock import HOUR, time_bucket_index, hours_between
from airloom.functions.numeric import ZERO_TOLERANCE, exceeds, finite, is_finite
from airloom.operators.joins import Lookup
from airloom.operators.quantiles import Distribution, histogram
from airloom.operators.spans import BLOCK_HOURS, find_runs
from airloom.plans.readings import (
    unpivot_measures,
    filter_non_null_station_ids,
    station_hours,
)

# Wind direction is circular, so distance from the median is not meaningful for it.
LEVEL_MEASURES = tuple(name for name in schema.MEASURES if name != "wd")
MIN_HISTORY = 24
OUTLIER_SCORE = 10
_SERIES_KEY = ["stationid", "measure"]

# Measures that vary from hour to hour when their sensor is working.
STUCK_CHECK_MEASURES = ("no2", "ox", "pm25", "temp")
STUCK_HOURS = 6

# Maps each total to its two components and the tolerance in ppm.
MASS_BALANCE_RULES = {"nox": ("no", "no2", 0.002), "thc": ("nmhc", "ch4", 0.02)}


def measure_profile(readings: DataFrame) -> DataFrame:
    """Compute null, non-finite and negative counts and summary statistics per year and measure."""
    unpivoted = unpivot_measures(
        readings, [year("obsdate").alias("year")], schema.MEASURES
    )
    finite_value = finite("value")
    return unpivoted.groupBy("year", "measure").agg(
        count("*").alias("readings"),
        count_if(isnull("value")).alias("null_values"),
        count_if(~is_finite("value")).alias("non_finite"),
        count_if(finite_value < 0).alias("negatives"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
        stddev_samp(finite_value).alias("stddev_value"),
    )


def plausibility_rules() -> dict[str, Column]:
    """Map each rule name to its violation predicate. Only finite values are checked."""
    wd, hum = finite("wd"), finite("hum")
    rules = {
        "negative_pollutant": least(*(finite(name) for name in schema.POLLUTANTS)) < 0,
        "wind_direction": (wd > 360) | ((wd < 0) & (wd != -1)),
        "humidity": ~hum.between(0, 100),
    }
    for total, (component_a, component_b, tolerance) in MASS_BALANCE_RULES.items():
        imbalance = F.abs(finite(total) - finite(component_a) - finite(component_b))
        rules[f"{total}_balance"] = exceeds(imbalance, tolerance)
    return rules


def find_rule_violations(readings: DataFrame) -> DataFrame:
    """Return one row per reading and violated rule, identified by ``rule_name``."""
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in plausibility_rules().items())
    )
    return readings.withColumn("rule_name", explode(violated_rules)).filter(
        isnotnull("rule_name")
    )


def implausible_readings(readings: DataFrame) -> DataFrame:
    """Count violations per station and violated rule, with their first and last timestamps."""
    rules = plausibility_rules()

    def summarise_rule(rule_name: str) -> Column:
        violation_time = when(col(rule_name), col("obsdate"))
        return struct(
            lit(rule_name).alias("rule_name"),
            count_if(rule_name).alias("breaches"),
            count("*").alias("readings"),
            F.min(violation_time).alias("first_obsdate"),
            F.max(violation_time).alias("last_obsdate"),
        )

    return (
        readings.withColumns(rules)
        .groupBy("stationid")
        .agg(array(*(summarise_rule(name) for name in rules)).alias("summaries"))
        .select("stationid", inline("summaries"))
        .filter(col("breaches") > 0)
    )


def value_counts(readings: DataFrame) -> Distribution:
    """Count the occurrences of each finite value per station and measure."""
    return Distribution(
        histogram(_unpivot_finite_values(readings), _SERIES_KEY), _SERIES_KEY
    )


def compute_median_and_mad(
    readings: DataFrame, counts: Distribution | None = None
) -> DataFrame:
    """Compute the exact ``median_value`` and ``mad`` per station and measure with enough history.

    ``mad`` is the median absolute deviation. Both are derived from the :func:`value_counts` of the
    readings, which can be passed as ``counts`` if already computed.
    """
    distribution = counts or value_counts(readings)
    median = col("quantiles")[0]
    medians = distribution.quantiles([0.5]).filter(col("n") >= MIN_HISTORY)
    deviations = (
        Lookup(medians.select(*_SERIES_KEY, median.alias("median_value")), _SERIES_KEY)
        .attach(distribution.rows)
        .withColumn("value", F.abs(col("value") - col("median_value")))
    )
    median_deviations = Distribution(
        deviations, [*_SERIES_KEY, "median_value"]
    ).quantiles([0.5])
    return median_deviations.select(*_SERIES_KEY, "median_value", median.alias("mad"))


def reading_outliers(
    readings: DataFrame, max_score: float = OUTLIER_SCORE
) -> DataFrame:
    """Return values more than ``max_score`` times the ``mad`` away from their station's median.

    Each distinct value is scored once, and only the outliers are joined back to the readings.
    """
    counts = value_counts(readings)
    stats_lookup = Lookup(
        compute_median_and_mad(readings, counts).filter(col("mad") >= ZERO_TOLERANCE),
        _SERIES_KEY,
    )
    outlier_values = (
        stats_lookup.attach(counts.rows.drop("weight"))
        .withColumn(
            "score", try_divide(F.abs(col("value") - col("median_value")), "mad")
        )
        .filter(exceeds("score", max_score, decimals=6))
    )
    outlier_readings = Lookup(outlier_values, [*_SERIES_KEY, "value"]).matching(
        _unpivot_finite_values(readings)
    )
    return outlier_readings.withColumnRenamed("value", "reading")


def _unpivot_finite_values(readings: DataFrame) -> DataFrame:
    unpivoted = unpivot_measures(
        filter_non_null_station_ids(readings), schema.READING_KEY, LEVEL_MEASURES
    )
    return unpivoted.filter(is_finite("value"))


def stuck_sensor_runs(readings: DataFrame, min_hours: int = STUCK_HOURS) -> DataFrame:
    """Find runs of at least ``min_hours`` in which all finite values of a sensor are equal."""

    def constant_value_or_null(name: str) -> Column:
        min_value = F.min(finite(name))
        max_value = F.max(finite(name))
        return when(min_value == max_value, min_value).alias(name)

    # Every hour in a qualifying run has the same value half the minimum length earlier or later.
    # This prunes most values before the unpivot. Hours at a block boundary are always kept.
    offset = min_hours // 2
    block_window = Window.partitionBy(
        "stationid", time_bucket_index("hour_start", BLOCK_HOURS)
    )
    ordered_window = block_window.orderBy("hour_start")

    def lag_and_lead(name: str) -> list[Column]:
        return [
            lag(name, offset).over(ordered_window),
            lead(name, offset).over(ordered_window),
        ]

    lag_hour, lead_hour = lag_and_lead("hour_start")
    is_block_boundary = lag_hour.isNull() | lead_hour.isNull()
    candidate_columns = {
        name: when(is_block_boundary | col(name).isin(lag_and_lead(name)), col(name))
        for name in STUCK_CHECK_MEASURES
    }
    hourly = station_hours(
        readings, *(constant_value_or_null(name) for name in STUCK_CHECK_MEASURES)
    )
    unpivoted = unpivot_measures(
        hourly.withColumns(candidate_columns),
        ["stationid", "hour_start"],
        STUCK_CHECK_MEASURES,
    )
    runs = find_runs(
        unpivoted.filter(isnotnull("value")),
        ["stationid", "measure", "value"],
        "hour_start",
        HOUR,
        min_length=(min_hours - 1) * HOUR,
    )
    return runs.select(
        "stationid",
        "measure",
        col("first").alias("first_hour"),
        col("last").alias("last_hour"),
        (hours_between("first", "last") + 1).alias("hours"),
        col("value").alias("reading"),
    )
