"""Interpolate daily PM2.5 onto a regular grid using inverse-distance weighting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from airloom.functions.coordinates import metres_to_latitude_degrees, great_circle_m
from airloom.plans.readings import daily_means
from airloom.plans.stations import get_station_positions

NODES_PER_DEGREE = 10
MAX_DISTANCE_M = 15_000.0
# Station-to-node distances are clamped to this minimum to cap a station's weight.
MIN_DISTANCE_M = 100.0


def find_nearby_grid_nodes(
    positions: DataFrame, max_distance_m: float = MAX_DISTANCE_M
) -> DataFrame:
    """Explode each position into one row per grid node within ``max_distance_m``.

    Adds ``lat_index``, ``lon_index`` and ``distance_m``. Nodes are enumerated from the position's
    bounding box, so the full grid is never built. The box wraps at the antimeridian and spans all
    longitudes when a pole is in range.
    """
    lat_radius = metres_to_latitude_degrees(max_distance_m)
    nodes_per_180_deg = 180 * NODES_PER_DEGREE
    lat, lon = col("lat"), col("lon")

    def get_index_range(centre: Column, radius_deg: Column | float) -> Column:
        low = (centre - radius_deg) * NODES_PER_DEGREE
        high = (centre + radius_deg) * NODES_PER_DEGREE
        return sequence(floor(low).cast("int"), floor(high).cast("int"))

    lon_radius = degrees(asin(math.sin(math.radians(lat_radius)) / cos(radians(lat))))
    lon_indexes = when(
        F.abs(lat) + lat_radius < 90 - 1e-6, get_index_range(lon, lon_radius)
    ).otherwise(sequence(lit(-nodes_per_180_deg), lit(nodes_per_180_deg - 1)))
    node_coords = (
        col("lat_index") / NODES_PER_DEGREE,
        col("lon_index") / NODES_PER_DEGREE,
    )
    return (
        positions.withColumn("lat_index", explode(get_index_range(lat, lat_radius)))
        .filter(F.abs("lat_index") <= nodes_per_180_deg // 2)
        .withColumn("lon_index", explode(lon_indexes))
        .withColumn(
            "lon_index",
            pmod(col("lon_index") + nodes_per_180_deg, 2 * nodes_per_180_deg)
            - nodes_per_180_deg,
        )
        .withColumn("distance_m", great_circle_m(lat, lon, *node_coords))
        .filter(col("distance_m") <= max_distance_m)
    )


def daily_grid(
    readings: DataFrame,
    stations: DataFrame,
    measure: str = "pm25",
    max_distance_m: float = MAX_DISTANCE_M,
) -> DataFrame:
    """Return the inverse-distance weighted daily mean at each grid node with a station in range."""
    daily_df = daily_means(readings, measure).join(
        get_station_positions(stations), "stationid"
    )
    distance = greatest("distance_m", lit(MIN_DISTANCE_M))
    weight = 1 / (distance * distance)
    return (
        find_nearby_grid_nodes(daily_df, max_distance_m)
        .groupBy("date", "lat_index", "lon_index")
        .agg(
            count("*").alias("station_count"),
            (F.sum(weight * col(measure)) / F.sum(weight)).alias(measure),
        )
    )
