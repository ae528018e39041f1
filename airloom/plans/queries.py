"""Queries that run individual steps of the feature pipeline against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airloom.plans import (
    conversion,
    geocoding,
    guideline_labels,
    relative_labels,
    station_files,
)
from airloom.sources.tables import read_table, read_tables

FEATURE_INPUTS = ("observations", "stations", "holidays")


def hourly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label hourly SO2, oxidant and SPM against their guidelines and add the wind direction."""
    return guideline_labels.hourly_labels(read_table(spark, data_dir, "observations"))


def co_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's trailing 8-hour CO mean and label it against the guideline."""
    return guideline_labels.co_rolling_mean(read_table(spark, data_dir, "observations"))


def daily_mean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PM2.5 and NO2 means per station and label them against their guidelines."""
    return guideline_labels.daily_mean_labels(
        read_table(spark, data_dir, "observations")
    )


def trailing_daily_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label PM2.5 and NO2 by trailing 24-hour means, which do not depend on later readings."""
    return guideline_labels.trailing_daily_labels(
        read_table(spark, data_dir, "observations")
    )


def station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's four exact cut points for the nine measures without a guideline."""
    return relative_labels.station_quantiles(
        read_table(spark, data_dir, "observations")
    )


def quantile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label nine measures of each reading by quintile of the station's history."""
    return relative_labels.quantile_labels(read_table(spark, data_dir, "observations"))


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's cut points in one pass, with at most 1% rank error."""
    return relative_labels.approx_station_quantiles(
        read_table(spark, data_dir, "observations")
    )


def approx_quantile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's nine station-relative labels from approximate cut points."""
    return relative_labels.approx_quantile_labels(
        read_table(spark, data_dir, "observations")
    )


def observation_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the raw observation CSV that would fail a strict cast."""
    raw_df = read_table(spark, data_dir, "observation_csv")
    return conversion.get_cast_errors(conversion.validate_records(raw_df))


def station_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the normalised header, status and record counts of each uploaded station list."""
    uploads = read_table(spark, data_dir, "station_files")
    return station_files.summarise_uploads(station_files.parse_uploads(uploads))


def parse_station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse latitude and longitude from each listed station's free-text geolocation."""
    station_list = read_table(spark, data_dir, "station_info")
    return geocoding.with_coordinates(station_list.select("stationid", "geolocation"))


def lookup_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each listed station in the geocoding cache, without geocoding new positions."""
    coordinates_df = parse_station_coordinates(spark, data_dir).drop("geolocation")
    return geocoding.lookup_resolved(
        coordinates_df, read_table(spark, data_dir, "geocache")
    )


def place_address_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prefecture, city, street and postcode of every gazetteer place."""
    return geocoding.extract_place_addresses(read_table(spark, data_dir, "places"))


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest gazetteer place within 15 km of each distinct station position."""
    stations, places = read_tables(spark, data_dir, "stations", "places")
    return geocoding.nearest_place(geocoding.get_distinct_positions(stations), places)
