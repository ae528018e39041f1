"""Classify readings into five severity levels and wind directions into eight compass sectors.

Only null is treated as missing. NaN compares greater than every number, as is standard in Spark.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, get, lit, transform, when

from airloom.functions.numeric import ColumnOrName, as_column, rounding_upper_bound
from airloom.guidelines import LEVELS, RATIO_BOUNDS

# Compass sectors, clockwise. Each is centred on its direction.
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def threshold_label(value: ColumnOrName, bounds: Sequence[float | Column]) -> Column:
    """Assign a severity level using four inclusive upper bounds.

    Values above the last bound get the most severe level. A null value or null bounds yield null.
    """
    if len(bounds) != len(LEVELS) - 1:
        raise ValueError(
            f"{len(LEVELS)} levels need {len(LEVELS) - 1} bounds, not {len(bounds)}"
        )
    value = as_column(value)
    label = when(value <= bounds[0], LEVELS[0])
    for bound, level in zip(bounds[1:], LEVELS[1:]):
        label = label.when(value <= bound, level)
    return label.when(value > bounds[-1], LEVELS[-1])


def ratio_label(value: ColumnOrName, guideline: float) -> Column:
    """Classify a reading by its ratio to the guideline value."""
    return threshold_label(as_column(value) / guideline, RATIO_BOUNDS)


def mean_label(mean: ColumnOrName, bounds: Sequence[float]) -> Column:
    """Classify a mean as if rounded to nine decimals, to ignore floating-point summation error."""
    return threshold_label(mean, [rounding_upper_bound(bound) for bound in bounds])


def quantile_label(value: ColumnOrName, cutoffs: ColumnOrName) -> Column:
    """Classify a reading using four inclusive quantile cutoffs. Null cutoffs yield null.

    With chained ``when`` conditions, nine of these labels would make the whole-stage codegen
    method too large for the JVM to compile, making the stage two to three times slower.
    """
    value = as_column(value)
    match_position = array_position(
        transform(cutoffs, lambda cutoff: value <= cutoff), True
    )
    levels_by_position = lit([LEVELS[-1], *LEVELS[:-1]])
    return when(value.isNotNull(), get(levels_by_position, match_position.cast("int")))


def compass_direction(degrees: ColumnOrName) -> Column:
    """Map the direction the wind comes from to a compass sector, lower bound inclusive.

    Negative values yield null. Values beyond the last sector map to north, with no wrap at 360.
    """
    degrees = as_column(degrees)
    sector_width = 360 / len(COMPASS_POINTS)
    sector = when(degrees.isNull() | (degrees < 0), None)
    for index, point in enumerate(COMPASS_POINTS):
        sector = sector.when(degrees < (index + 0.5) * sector_width, point)
    return sector.otherwise(COMPASS_POINTS[0])
