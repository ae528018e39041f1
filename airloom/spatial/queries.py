"""Spatial queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from airloom.sources.tables import read_table, read_tables
from airloom.spatial import clusters, grid, neighbours

NETWORK_INPUTS = ("observations", "stations")


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate PM2.5 between stations within 10 km to find redundant or faulty sensors."""
    return neighbours.neighbour_correlation(
        *read_tables(spark, data_dir, *NETWORK_INPUTS)
    )


def nearest_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures from the nearest station with a value for the same hour."""
    return neighbours.nearest_station_weather(
        *read_tables(spark, data_dir, *NETWORK_INPUTS)
    )


def daily_pm25_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily PM2.5 onto a 0.1-degree grid using inverse squared distance weighting."""
    return grid.daily_grid(*read_tables(spark, data_dir, *NETWORK_INPUTS))


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations within 1 km of each other, directly or transitively, into sites."""
    return clusters.colocated_station_groups(read_table(spark, data_dir, "stations"))


def regional_pm25_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster station-days above the PM2.5 guideline into events across neighbours and days."""
    return clusters.regional_pm25_events(*read_tables(spark, data_dir, *NETWORK_INPUTS))
