"""Reverse geocoding against a gazetteer, with a cache of previous results.

The cache is keyed by exact position. An entry with all four address fields null is a negative
result (no place found), which counts as a cache hit and is not geocoded again.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    equal_null,
    explode,
    isnotnull,
    lit,
    when,
)

from airloom import schema
from airloom.functions.coordinates import (
    AxisOrder,
    resolve_axis_order,
    parse_coordinates,
)
from airloom.functions.text import extract_address_fields
from airloom.operators.joins import salted_left_join
from airloom.operators.proximity import join_nearest

MAX_PLACE_DISTANCE_M = 15_000.0

POSITION_COLUMNS = ["lat", "lon"]


def with_coordinates(
    station_list: DataFrame, axis_order: AxisOrder = "auto"
) -> DataFrame:
    """Add ``lat`` and ``lon`` parsed from free-text ``geolocation``, or nulls if parsing fails."""
    # The explode blocks predicate pushdown, which would repeat the parsing dozens of times.
    parsed_df = station_list.withColumn(
        "_pair", explode(array(parse_coordinates("geolocation")))
    )
    return parsed_df.withColumns(resolve_axis_order("_pair", axis_order)).drop("_pair")


def get_distinct_positions(df: DataFrame) -> DataFrame:
    """Return the distinct positions where both coordinates are non-null."""
    return (
        df.filter(isnotnull("lat") & isnotnull("lon"))
        .select(*POSITION_COLUMNS)
        .distinct()
    )


def extract_place_addresses(places: DataFrame) -> DataFrame:
    """Return each place's ID and its four address fields."""
    fields = extract_address_fields("address")
    return places.select(
        "place_id", *(value.alias(name) for name, value in fields.items())
    )


def nearest_place(
    positions: DataFrame,
    places: DataFrame,
    max_distance_m: float = MAX_PLACE_DISTANCE_M,
) -> DataFrame:
    """Add the nearest ``place_id`` and its ``distance_m`` to each of the distinct ``positions``.

    Both are null if no place is within ``max_distance_m``.
    """
    return positions.join(
        join_nearest(positions, places, "place_id", max_distance_m),
        POSITION_COLUMNS,
        "left",
    )


def reverse_geocode(
    positions: DataFrame,
    places: DataFrame,
    max_distance_m: float = MAX_PLACE_DISTANCE_M,
) -> DataFrame:
    """Build a cache entry for each of the distinct ``positions``, with nulls if unmatched."""
    matched_df = join_nearest(positions, places, "place_id", max_distance_m).join(
        extract_place_addresses(places), "place_id"
    )
    return positions.join(matched_df, POSITION_COLUMNS, "left").select(
        *schema.GEOCACHE.names
    )


def find_uncached_positions(df: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the distinct positions in ``df`` that have no cache entry."""
    return get_distinct_positions(df).join(cache, POSITION_COLUMNS, "left_anti")


def lookup_resolved(df: DataFrame, cache: DataFrame) -> DataFrame:
    """Add cached address fields; ``cached`` distinguishes a negative result from a cache miss."""
    joined_df = salted_left_join(
        df, cache.withColumn("cached", lit(True)), POSITION_COLUMNS
    )
    return joined_df.select(
        *df.columns, *schema.ADDRESS_FIELDS, isnotnull("cached").alias("cached")
    )


def upsert_geocache(cache: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into the cache, keyed by position."""
    return cache.join(entries, POSITION_COLUMNS, "left_anti").unionByName(entries)


def build_station_dimension(station_list: DataFrame, cache: DataFrame) -> DataFrame:
    """Build the eight dimension columns from a station list with parsed coordinates."""
    column_renames = {name: f"{name}_en" for name in ("prefecture", "city", "street")}
    geocoded_df = lookup_resolved(station_list, cache).withColumnsRenamed(
        column_renames
    )
    return geocoded_df.select(*schema.STATIONS.names)


def compare_caches(old_cache: DataFrame, new_cache: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each new entry: ``same``, ``found``, ``lost`` or ``changed``."""
    old_names = {name: f"old_{name}" for name in schema.ADDRESS_FIELDS}
    is_unchanged = reduce(
        and_, (equal_null(name, old_name) for name, old_name in old_names.items())
    )
    outcome = (
        when(is_unchanged, "same")
        .when(coalesce(*old_names.values()).isNull(), "found")
        .when(coalesce(*old_names).isNull(), "lost")
        .otherwise("changed")
    )
    joined_df = new_cache.join(
        old_cache.withColumnsRenamed(old_names), POSITION_COLUMNS, "left"
    )
    return joined_df.select(*schema.GEOCACHE.names, outcome.alias("outcome"))
