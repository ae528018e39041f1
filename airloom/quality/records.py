"""Record-level quality checks: station id validation, deduplication and spot-check sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, lpad, negative, struct, when

from airloom import schema
from airloom.functions.clock import to_calendar_date
from airloom.functions.numeric import finite, snap_to_zero
from airloom.operators.placement import TASK_COLUMN, split_by_group_size
from airloom.operators.sampling import sample_per_group
from airloom.plans.readings import (
    filter_complete_keys,
    filter_non_null_station_ids,
    station_hours,
)

ID_DIGITS = 8
SAMPLE_SIZE = 20


def station_id_audit(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return every station id in either table with its ``status``.

    The status is ``repeated``, ``unlisted``, ``idle`` or ``ok``. For an unlisted id that appears to
    be missing its leading zeros, ``likely_stationid`` is the listed id it matches when zero-padded.
    """
    reading_stats = (
        filter_non_null_station_ids(readings)
        .groupBy("stationid")
        .agg(
            count("*").alias("readings"),
            F.min("obsdate").alias("first_obsdate"),
            F.max("obsdate").alias("last_obsdate"),
        )
    )
    listing_counts = (
        filter_non_null_station_ids(stations)
        .groupBy("stationid")
        .agg(count("*").alias("listings"))
    )
    all_ids = reading_stats.join(listing_counts, "stationid", "full").fillna(
        0, ["readings", "listings"]
    )

    stationid = col("stationid")
    listings = col("listings")
    needs_padding = (listings == 0) & stationid.rlike(rf"^[0-9]{{1,{ID_DIGITS - 1}}}\z")
    padded_id = when(needs_padding, lpad(stationid, ID_DIGITS, "0")).otherwise(
        stationid
    )
    listed_ids = listing_counts.select(
        stationid.alias("padded"), lit(True).alias("is_listed")
    )
    status = (
        when(listings > 1, "repeated")
        .when(listings == 0, "unlisted")
        .when(col("readings") == 0, "idle")
        .otherwise("ok")
    )
    return (
        all_ids.withColumn("padded", padded_id)
        .join(listed_ids, "padded", "left")
        .select(
            "stationid",
            "readings",
            "listings",
            status.alias("status"),
            "first_obsdate",
            "last_obsdate",
            when(needs_padding & col("is_listed"), col("padded")).alias(
                "likely_stationid"
            ),
        )
    )


def consolidate_station_hours(readings: DataFrame) -> DataFrame:
    """Return one row per station-hour, dropping exact duplicates and averaging conflicting values.

    Directions cannot be averaged, so ``wd`` takes the latest valid value, or the smallest on a tie.
    """
    small_groups, large_groups = split_by_group_size(
        filter_complete_keys(readings), "stationid", to_calendar_date("obsdate")
    )
    return _aggregate_station_hours(small_groups).union(
        _aggregate_station_hours(large_groups)
    )


def _aggregate_station_hours(readings: DataFrame) -> DataFrame:
    deduplicated = readings.groupBy(*schema.OBSERVATIONS.names, TASK_COLUMN).count()
    wd_sort_key = when(
        finite("wd") >= 0, struct("obsdate", negative("wd").alias("negated"))
    )
    measure_aggs = {name: snap_to_zero(avg(finite(name))) for name in schema.MEASURES}
    measure_aggs["wd"] = F.abs(F.max(wd_sort_key)["negated"])
    return station_hours(
        deduplicated,
        F.sum("count").alias("readings"),
        count("*").alias("distinct_readings"),
        *(expr.alias(name) for name, expr in measure_aggs.items()),
        within=[TASK_COLUMN],
    ).drop(TASK_COLUMN)


def spot_check_sample(
    readings: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each station's rows, with its total row count."""
    candidates = filter_non_null_station_ids(readings)
    row_counts = candidates.groupBy("stationid").agg(count("*").alias("readings"))
    sampled = sample_per_group(candidates, ["stationid"], sample_size, seed).join(
        row_counts, "stationid"
    )
    return sampled.select(
        "stationid", "draw_no", "readings", "obsdate", *schema.MEASURES
    )
