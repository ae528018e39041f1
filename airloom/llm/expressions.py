"""Column expression helpers that supplement Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, shiftrightunsigned, transform, xxhash64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def deterministic_uniform(*cols: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived from a hash of ``cols``."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2.0**53
