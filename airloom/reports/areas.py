"""PM2.5 reports by city, prefecture and network.

Readings are aggregated to station-days before joining the station dimension, so high-volume
stations do not skew these joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    grouping,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lead,
    lit,
    row_number,
    when,
    year,
)

from airloom.functions.clock import month_start
from airloom.functions.labels import mean_label
from airloom.functions.numeric import DECIMALS, exceeds, is_finite
from airloom.guidelines import DAILY_BOUNDS, DAILY_LIMITS
from airloom.operators.joins import Lookup
from airloom.plans.readings import daily_means
from airloom.plans.stations import get_station_prefectures, filter_unique_stations

NUM_WORST_STATIONS = 3

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
# A KLL sketch of this size has a rank error of about 0.15% and uses at most about 50 kB.
SKETCH_SIZE = 2000


def area_monthly_rollup(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up daily PM2.5 by month at the city, prefecture and network levels."""
    station_months = _summarise_days(readings, month_start("date").alias("month_start"))
    station_areas = filter_unique_stations(
        stations.select("stationid", "prefecture_en", "city_en")
    )
    area_level = (
        when(grouping("prefecture_en") == 1, "network")
        .when(grouping("city_en") == 1, "prefecture")
        .otherwise("city")
    )
    keys = ["prefecture_en", "city_en", "month_start"]
    days_measured = col("days_measured")
    return (
        station_months.join(station_areas, "stationid", "left")
        .groupingSets([keys, ["prefecture_en", "month_start"], ["month_start"]], *keys)
        .agg(
            area_level.alias("area_level"),
            count("*").alias("station_count"),
            F.sum(days_measured).alias("station_days"),
            (F.sum(col("pm25_mean") * days_measured) / F.sum(days_measured)).alias(
                "pm25_mean"
            ),
            F.sum("days_over").alias("days_over"),
        )
        .select(
            "area_level",
            *keys,
            "station_count",
            "station_days",
            "pm25_mean",
            "days_over"
        )
    )


def worst_stations_by_prefecture(
    readings: DataFrame, stations: DataFrame, top_n: int = NUM_WORST_STATIONS
) -> DataFrame:
    """Return the ``top_n`` stations by days above the PM2.5 guideline, per prefecture and year."""
    station_years = _summarise_days(readings, year("date").alias("year"))
    station_dim = filter_unique_stations(
        stations.select("stationid", "stationname", "prefecture_en")
    )
    rank_window = Window.partitionBy("prefecture_en", "year").orderBy(
        desc("days_over"), F.round("pm25_mean", DECIMALS).desc(), "stationid"
    )
    return (
        station_years.join(station_dim.filter(isnotnull("prefecture_en")), "stationid")
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(
            "prefecture_en",
            "year",
            "rank_no",
            "stationid",
            "stationname",
            "days_measured",
            "days_over",
            "pm25_mean",
        )
    )


def label_transitions(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute day-to-day PM2.5 level transition counts and probabilities per prefecture."""
    daily_labels = daily_means(readings, "pm25").withColumn(
        "from_label", mean_label("pm25", DAILY_BOUNDS["pm25"])
    )
    station_window = Window.partitionBy("stationid").orderBy("date")
    has_next_day = lead("date").over(station_window) == date_add("date", 1)
    from_label_total = F.sum("transitions").over(
        Window.partitionBy("prefecture_en", "from_label")
    )
    return (
        daily_labels.withColumn(
            "to_label", when(has_next_day, lead("from_label").over(station_window))
        )
        .filter(isnotnull("to_label"))
        .join(get_station_prefectures(stations), "stationid", "left")
        .groupBy("prefecture_en", "from_label", "to_label")
        .agg(count("*").alias("transitions"))
        .withColumn("probability", col("transitions") / from_label_total)
    )


def build_monthly_sketches(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a mergeable KLL ``sketch`` and count ``n`` of PM2.5 values per prefecture and month."""
    valid_readings = readings.filter(isnotnull("obsdate") & is_finite("pm25"))
    return (
        Lookup(get_station_prefectures(stations), ["stationid"])
        .attach(valid_readings)
        .groupBy("prefecture_en", month_start("obsdate").alias("month_start"))
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("pm25", SKETCH_SIZE).alias("sketch"),
        )
    )


def estimate_yearly_percentiles(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate yearly percentiles per prefecture and for the network."""
    keys = ["prefecture_en", "year"]
    area_level = when(grouping("prefecture_en") == 1, "network").otherwise("prefecture")
    merged = (
        sketches.withColumn("year", year("month_start"))
        .groupingSets([keys, ["year"]], *keys)
        .agg(
            area_level.alias("area_level"),
            F.sum("n").alias("n"),
            kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )
    percentiles = (
        kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
        for name, rank in PERCENTILES.items()
    )
    return merged.select("area_level", *keys, "n", *percentiles)


def _summarise_days(readings: DataFrame, period: Column) -> DataFrame:
    """Aggregate daily PM2.5 per station and period: days measured, exceedance days and mean."""
    return (
        daily_means(readings, "pm25")
        .groupBy("stationid", period)
        .agg(
            count("*").alias("days_measured"),
            count_if(exceeds("pm25", DAILY_LIMITS["pm25"])).alias("days_over"),
            avg("pm25").alias("pm25_mean"),
        )
    )
