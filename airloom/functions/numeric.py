"""Helpers for handling non-finite values and floating-point error in measurements."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, least, stddev_pop, try_divide, when

ColumnOrName = Column | str

# Sums of doubles accumulate rounding error: 24 readings of 0.04 average to
# 0.040000000000000015. Computed values are therefore compared at nine decimal places.
DECIMALS = 9
ZERO_TOLERANCE = 1e-9


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column, given either a Column or a column name."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    value = as_column(value)
    return when(is_finite(value), value)


def snap_to_zero(value: ColumnOrName, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace values within ``tolerance`` of zero (inclusive) with exactly 0."""
    value = as_column(value)
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def rounding_upper_bound(bound: float, decimals: int = DECIMALS) -> float:
    """Return the largest double that rounds to at most ``bound``, which must be positive.

    ``x <= rounding_upper_bound(b)`` is equivalent to ``round(x, decimals) <= b`` but avoids the
    per-row conversion to arbitrary-precision decimals in Spark's ``round``.
    """
    midpoint = Decimal(str(bound)) + Decimal(5).scaleb(-decimals - 1)
    return math.nextafter(float(midpoint), -math.inf)


def exceeds(value: ColumnOrName, limit: float, decimals: int = DECIMALS) -> Column:
    """Return whether the value, rounded to ``decimals``, exceeds the positive ``limit``."""
    return as_column(value) > rounding_upper_bound(limit, decimals)


def pearson(x: Column, y: Column, min_span: float = 0.0) -> Column:
    """Return a Pearson correlation aggregate. Both columns must be null on the same rows.

    The result is null unless both have a non-zero range of at least ``min_span``. The check uses
    the range because the computed variance of a constant column may not be exactly zero.
    """
    span = least(F.max(x) - F.min(x), F.max(y) - F.min(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when((span > 0) & (span >= min_span), snap_to_zero(correlation))
