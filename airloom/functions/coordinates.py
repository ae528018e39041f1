"""Parse coordinates from free text and compute distances between them."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    least,
    lit,
    radians,
    regexp_extract,
    sin,
    sqrt,
    struct,
    translate,
    when,
)

from airloom.functions.numeric import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_008.8

AxisOrder = Literal["auto", "lat_lon", "lon_lat"]

# Matches an optional parenthesis and two comma-separated numbers at the start of the text.
# (?U) makes \s match all Unicode whitespace, such as the ideographic space.
_COORDINATE_PAIR_PATTERN = r"(?U)^\s*+\(?\s*+([0-9.-]++)\s*+,\s*+([0-9.-]++)"


def parse_coordinates(text: ColumnOrName) -> Column:
    """Parse a leading coordinate pair into a struct ``(a, b)``, or null unless both are numeric.

    Full-width digits are supported, and any text after the pair is ignored.
    """
    normalized = translate(text, "０１２３４５６７８９", "0123456789")
    a, b = (
        regexp_extract(normalized, _COORDINATE_PAIR_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return when(a.isNotNull() & b.isNotNull(), struct(a.alias("a"), b.alias("b")))


def resolve_axis_order(
    pair: ColumnOrName, order: AxisOrder = "auto"
) -> dict[str, Column]:
    """Return the ``lat`` and ``lon`` columns of a parsed coordinate pair.

    ``auto`` treats the first number as the longitude when only the second is a valid latitude.
    Longitude-first networks between 90 degrees west and east must specify ``lon_lat``.
    """
    a, b = as_column(pair)["a"], as_column(pair)["b"]
    is_lon_first = {
        "auto": (F.abs(a) > 90) & (F.abs(b) <= 90),
        "lat_lon": lit(False),
        "lon_lat": lit(True),
    }[order]
    return {
        "lat": when(is_lon_first, b).otherwise(a),
        "lon": when(is_lon_first, a).otherwise(b),
    }


def is_valid_coordinate(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return whether latitude and longitude are both within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in metres."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return [
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_M,
    ]


def length(vector: list[Column]) -> Column:
    """Return the Euclidean norm of a three-dimensional vector."""
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)


def chord_to_arc_length(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0))) * (2 * EARTH_RADIUS_M)


def great_circle_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres between two non-null positions."""
    component_pairs = zip(to_cartesian(lat_a, lon_a), to_cartesian(lat_b, lon_b))
    return chord_to_arc_length(length([a - b for a, b in component_pairs]))


def metres_to_latitude_degrees(distance_m: float) -> float:
    """Convert a distance to degrees of latitude, adding a margin for rounding error."""
    return math.degrees(distance_m / EARTH_RADIUS_M) + 1e-9
