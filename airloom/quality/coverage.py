"""Hourly station coverage, gap detection and interpolation of short gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    expr,
    floor,
    getbit,
    last_day,
    lead,
    lit,
    posexplode,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from airloom import schema
from airloom.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    to_calendar_date,
    from_epoch_hour,
    to_epoch_hour,
    hours_between,
    month_start,
)
from airloom.functions.numeric import is_finite, snap_to_zero
from airloom.operators.spans import BLOCK_HOURS, find_gaps
from airloom.plans.readings import filter_complete_keys, station_hours

GUIDELINE_POLLUTANTS = ("so2", "no2", "co", "ox", "spm", "pm25")
MAX_FILLED_HOURS = 3

# A theta sketch of 2^14 entries is exact up to that count and has about 0.8% error beyond it.
SKETCH_BITS = 14


def station_completeness(readings: DataFrame) -> DataFrame:
    """Count reported hours per station and month, from the station's first month to its last.

    Each day's hours are encoded as a bitmask, which deduplicates them before the shuffle and
    avoids a distinct count.
    """
    hour_bit = call_function("shiftleft", lit(1), F.hour("obsdate"))
    hour_masks = {"hours_reported": col("hour_bit")} | {
        f"{name}_hours": when(is_finite(name), col("hour_bit")).otherwise(0)
        for name in GUIDELINE_POLLUTANTS
    }
    monthly_df = (
        filter_complete_keys(readings)
        .withColumn("hour_bit", hour_bit)
        .groupBy("stationid", to_calendar_date("obsdate").alias("date"))
        .agg(*(bit_or(mask).alias(name) for name, mask in hour_masks.items()))
        .groupBy("stationid", month_start("date").alias("month"))
        .agg(*(F.sum(bit_count(name)).alias(name) for name in hour_masks))
    )

    # Generate rows for the missing months between each reported month and the next.
    next_month = lead("month").over(Window.partitionBy("stationid").orderBy("month"))
    month_range = sequence("month", "until", expr("INTERVAL 1 MONTH"))
    has_readings = col("month_start") == col("month")
    expected_hours = dayofmonth(last_day("month_start")).cast("long") * HOURS_PER_DAY
    return (
        monthly_df.withColumn("until", coalesce(add_months(next_month, -1), "month"))
        .withColumn("month_start", explode(month_range))
        .select(
            "stationid",
            "month_start",
            expected_hours.alias("hours_expected"),
            *(
                when(has_readings, col(name)).otherwise(0).alias(name)
                for name in hour_masks
            ),
        )
        .withColumn("coverage", col("hours_reported") / col("hours_expected"))
    )


def observation_gaps(readings: DataFrame) -> DataFrame:
    """Find each run of missing hours between two hours in which a station reported."""
    gaps = find_gaps(
        station_hours(readings, count("*")), ["stationid"], "hour_start", HOUR
    )
    return gaps.select(
        "stationid",
        (col("before") + HOUR).alias("first_missing"),
        (col("after") - HOUR).alias("last_missing"),
        (hours_between("before", "after") - 1).alias("missing_hours"),
    )


def hourly_gap_fill(
    readings: DataFrame, measure: str = "pm25", max_gap_hours: int = MAX_FILLED_HOURS
) -> DataFrame:
    """Compute a measure's hourly means and linearly interpolate gaps of up to ``max_gap_hours``.

    Interpolated rows are flagged as ``filled``. Each series is partitioned into time blocks, and a
    block's first hours are copied to the previous block to fill gaps that cross the boundary.
    """
    if max_gap_hours < 0:
        raise ValueError(f"the longest gap to fill cannot be {max_gap_hours} hours")
    hour, value = col("hour"), col(measure)
    block_index = floor(hour / BLOCK_HOURS)
    blocks = sequence(floor((hour - max_gap_hours - 1) / BLOCK_HOURS), block_index)
    block_window = Window.partitionBy("stationid", "block").orderBy("hour")
    hours_to_next = lead(hour).over(block_window) - hour
    hourly_df = (
        filter_complete_keys(readings)
        .filter(is_finite(measure))
        .groupBy("stationid", to_epoch_hour("obsdate").alias("hour"))
        .agg(avg(measure).alias(measure))
        .withColumn("block", explode(blocks))
        .withColumns({"steps": hours_to_next, "next": lead(value).over(block_window)})
        .filter(col("block") == block_index)
    )

    steps, step = col("steps"), col("step")
    hours_to_fill = when(steps <= max_gap_hours + 1, steps - 1).otherwise(0)
    interpolated = when(
        step > 0, value + (col("next") - value) * step / steps
    ).otherwise(value)
    return hourly_df.withColumn(
        "step", explode(sequence(lit(0), hours_to_fill))
    ).select(
        "stationid",
        from_epoch_hour(hour + step).alias("hour_start"),
        snap_to_zero(interpolated).alias(measure),
        (step > 0).alias("filled"),
    )


def approx_network_coverage(readings: DataFrame) -> DataFrame:
    """Estimate the distinct stations and station-hours with a finite value for each measure.

    Returns one row per measure and year, plus an all-years total with a null year. Each reading
    updates only the two sketches for its year and set of measures, which are then merged per
    measure. Theta sketches depend only on distinct inputs, so duplicates do not affect estimates.
    """
    measure_bits = {
        name: 1 << position for position, name in enumerate(schema.MEASURES)
    }
    measure_mask = sum(
        when(is_finite(name), bit).otherwise(0) for name, bit in measure_bits.items()
    )
    sketch_keys = {
        "station_count": xxhash64("stationid"),
        "station_hours": xxhash64("stationid", to_epoch_hour("obsdate")),
    }
    sketches = (
        theta_sketch_agg(key, SKETCH_BITS).alias(name)
        for name, key in sketch_keys.items()
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in sketch_keys
    )
    return (
        filter_complete_keys(readings)
        .groupBy(year("obsdate").alias("year"), measure_mask.alias("measured"))
        .agg(count("*").alias("readings"), *sketches)
        .select("*", posexplode(lit(list(measure_bits))).alias("position", "measure"))
        .filter(getbit("measured", "position") == 1)
        .groupingSets([["measure", "year"], ["measure"]], "measure", "year")
        .agg(F.sum("readings").alias("readings"), *estimates)
    )
