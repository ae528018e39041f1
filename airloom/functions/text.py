"""Strict timestamp and number parsing, and address field extraction with fallbacks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    to_timestamp_ntz,
    transform,
    trim,
    try_element_at,
    try_to_timestamp,
    when,
)

from airloom.functions.numeric import ColumnOrName, as_column

# Spark's casts are too permissive for data files, accepting values like "2020-10" and "0.012F".
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\z"
)
_NUMBER_PATTERN = r"^(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"
# For strings limited to these characters, the cast accepts only valid decimal numbers.
_PLAIN_NUMERIC_PATTERN = r"^[0-9.-]*+\z"

# Candidate address keys for each field, in priority order.
ADDRESS_KEYS = {
    "prefecture": ("state", "province", "region"),
    "city": ("city", "town", "village", "municipality", "county"),
    "street": ("road", "neighbourhood", "suburb"),
    "pincode": ("postcode",),
}


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def is_non_blank(cell: ColumnOrName) -> Column:
    """Return whether a cell contains anything other than spaces, or null if it is null."""
    return trim(cell) != ""


def parse_time(cell: ColumnOrName, time_format: str | None = None) -> Column:
    """Parse a cell as ``timestamp_ntz``, returning null if it is blank or invalid.

    Without ``time_format`` (a Spark datetime pattern) the cell must be an ISO date and time with
    optional seconds. Surrounding spaces are ignored.
    """
    text = trim(cell)
    if time_format is None:
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    pattern = lit(time_format)
    return when(
        try_to_timestamp(text, pattern).isNotNull(), to_timestamp_ntz(text, pattern)
    )


def parse_number(cell: ColumnOrName) -> Column:
    """Parse a decimal number or ``NaN`` as a double, returning null for anything else."""
    text = trim(cell)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_numbers(cells: Sequence[ColumnOrName]) -> Column:
    """Return an array of :func:`parse_number` results, using one regex check if all are plain.

    One column per cell would make the whole-stage codegen method too large for the JVM to compile.
    """
    string_cols = [as_column(cell).cast("string") for cell in cells]
    fast_path = array(*(empty_to_null(text).try_cast("double") for text in string_cols))
    validated = transform(array(*string_cols), parse_number)
    return when(
        concat_ws("", *string_cols).rlike(_PLAIN_NUMERIC_PATTERN), fast_path
    ).otherwise(validated)


def extract_address_fields(address: ColumnOrName) -> dict[str, Column]:
    """Extract prefecture, city, street and postcode, each from its first non-empty candidate."""
    return {
        field: coalesce(
            *(empty_to_null(try_element_at(address, lit(key))) for key in keys)
        )
        for field, keys in ADDRESS_KEYS.items()
    }
