"""Validation, joins and upserts for the station dimension.

A duplicate station ID would fan out its readings in a join, and there is no way to tell which row
is correct. Duplicate IDs are therefore rejected and reported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from airloom import schema
from airloom.functions.coordinates import is_valid_coordinate
from airloom.functions.text import empty_to_null
from airloom.operators.joins import Lookup, salted_left_join


def filter_unique_stations(stations: DataFrame) -> DataFrame:
    """Keep rows whose station ID is non-null and occurs exactly once."""
    attributes = [name for name in stations.columns if name != "stationid"]
    return (
        stations.filter(isnotnull("stationid"))
        .groupBy("stationid")
        .agg(
            count("*").alias("listings"),
            *(F.min(name).alias(name) for name in attributes)
        )
        .filter(col("listings") == 1)
        .drop("listings")
    )


def find_duplicate_station_ids(stations: DataFrame) -> DataFrame:
    """Return each duplicate station ID with its row count as ``listings``."""
    return (
        stations.filter(isnotnull("stationid"))
        .groupBy("stationid")
        .agg(count("*").alias("listings"))
        .filter(col("listings") > 1)
    )


def get_rejected_stations(stations: DataFrame) -> DataFrame:
    """Return the rows dropped by :func:`filter_unique_stations`, with a rejection ``reason``."""
    reason = when(isnull("stationid"), "no_stationid").when(
        col("listings") > 1, "repeated"
    )
    return (
        salted_left_join(stations, find_duplicate_station_ids(stations), ["stationid"])
        .select(*stations.columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return the ID and position of each unique station with valid coordinates."""
    return filter_unique_stations(stations.select("stationid", "lat", "lon")).filter(
        is_valid_coordinate()
    )


def get_station_prefectures(stations: DataFrame) -> DataFrame:
    """Return the ID and prefecture of each unique station."""
    return filter_unique_stations(stations.select("stationid", "prefecture_en"))


def get_station_attributes(stations: DataFrame) -> DataFrame:
    """Return the unique stations for joining to readings, with empty strings converted to null."""
    columns = [
        (
            empty_to_null(field.name).alias(field.name)
            if field.dataType == schema.TEXT
            else field.name
        )
        for field in schema.STATIONS
    ]
    return filter_unique_stations(stations.select(*columns))


def join_station_attributes(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join station name, address and position to the readings, preserving the row count."""
    joined_df = Lookup(get_station_attributes(stations), ["stationid"]).attach(readings)
    return joined_df.select(*readings.columns, *schema.STATION_ATTRIBUTES)


def upsert_stations(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert stations by ID, ignoring rows whose ID is null or duplicated within their input.

    ``action`` records whether the station was ``inserted``, ``replaced`` or ``kept``.
    """

    def pack_attributes(stations: DataFrame, struct_name: str) -> DataFrame:
        attributes = struct(*schema.STATION_ATTRIBUTES).alias(struct_name)
        return filter_unique_stations(stations).select("stationid", attributes)

    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .otherwise("replaced")
    )
    return (
        pack_attributes(existing_df, "old")
        .join(pack_attributes(updates_df, "new"), "stationid", "full")
        .select(
            "stationid", coalesce("new", "old").alias("current"), action.alias("action")
        )
        .select("stationid", "current.*", "action")
    )
