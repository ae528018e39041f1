"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from airloom.reports import areas, compliance, label_patterns, time_patterns, weather
from airloom.sources.scratch import new_scratch_path
from airloom.sources.tables import read_table, read_tables, write_parquet


def annual_guideline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every station and year against the six guidelines, each on its averaging period."""
    return compliance.annual_guideline_report(
        read_table(spark, data_dir, "observations")
    )


def oxidant_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duration, peak and severity for each run of hours above the oxidant guideline."""
    return compliance.oxidant_episodes(read_table(spark, data_dir, "observations"))


def diurnal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean NO2, oxidant and PM2.5 by hour, for weekdays and weekends."""
    return time_patterns.diurnal_profiles(read_table(spark, data_dir, "observations"))


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pollution on weekends, holidays and peak hours with pollution at other times."""
    return time_patterns.calendar_effects(
        *read_tables(spark, data_dir, "observations", "holidays")
    )


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate robust multi-year NO2, oxidant and PM2.5 trends for stations with enough history."""
    return time_patterns.station_trends(read_table(spark, data_dir, "observations"))


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and mean pollutant concentrations per station and compass sector."""
    return weather.pollution_rose(read_table(spark, data_dir, "observations"))


def wind_variability_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day's wind direction variability using per-station percentiles."""
    return weather.wind_variability_labels(read_table(spark, data_dir, "observations"))


def pollutant_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pollutant with four weather measures at each station."""
    return weather.pollutant_weather_correlation(
        read_table(spark, data_dir, "observations")
    )


def area_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily PM2.5 by month at the city, prefecture and network levels."""
    return areas.area_monthly_rollup(
        *read_tables(spark, data_dir, "observations", "stations")
    )


def worst_stations_by_prefecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stations by days above the PM2.5 guideline, per prefecture and year."""
    readings, stations = read_tables(spark, data_dir, "observations", "stations")
    return areas.worst_stations_by_prefecture(readings, stations)


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day PM2.5 level transition counts and probabilities per prefecture."""
    return areas.label_transitions(
        *read_tables(spark, data_dir, "observations", "stations")
    )


def approx_area_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate yearly PM2.5 percentiles by area from monthly sketches written to ``output``."""
    output = output or new_scratch_path(spark, "sketches")
    sketches = areas.build_monthly_sketches(
        *read_tables(spark, data_dir, "observations", "stations")
    )
    write_parquet(sketches, output)
    return areas.estimate_yearly_percentiles(
        spark.read.schema(sketches.schema).parquet(output)
    )
