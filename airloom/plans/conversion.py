"""Parse and validate raw observation CSV records into typed readings.

A record is rejected if any of its non-blank cells is invalid. All transformations are narrow, so
they support both batch and streaming input and need no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from airloom import schema
from airloom.functions.text import (
    empty_to_null,
    is_non_blank,
    parse_numbers,
    parse_time,
)
from airloom.sources.csv import MALFORMED_COLUMN
from airloom.sources.tables import require_columns

ACCEPTED_SCHEMA = schema.table(
    record_no=schema.LONG, **schema.get_column_types(schema.OBSERVATIONS)
)
REJECTED_SCHEMA = schema.table(
    record_no=schema.LONG,
    errors=ArrayType(schema.table(column_name=schema.TEXT, cell=schema.TEXT)),
    cells=schema.TEXT,
)


def validate_records(raw_df: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse every record, returning its ``record_no``, typed columns and ``errors``.

    ``errors`` lists the invalid cells as ``(column_name, cell)`` and is null for a valid record.
    An invalid record also retains its raw values as JSON in ``cells``.
    """
    input_cols = require_columns(
        raw_df, schema.OBSERVATIONS.names, "the observation CSV"
    ).columns
    record_no = col("record_no") if "record_no" in input_cols else lit(None)
    parsed_df = raw_df.select(
        record_no.try_cast("long").alias("record_no"),
        empty_to_null("stationid").alias("stationid"),
        parse_time("obsdate", time_format).alias("obsdate"),
        parse_numbers(schema.MEASURES).alias("numbers"),
        struct("*").alias("cells"),
    ).select(
        "record_no",
        *schema.READING_KEY,
        *(
            get("numbers", index).alias(name)
            for index, name in enumerate(schema.MEASURES)
        ),
        "cells",
    )

    invalid_cells = {
        name: when(isnull(name) & is_non_blank(f"cells.{name}"), col(f"cells.{name}"))
        for name in ("obsdate", *schema.MEASURES)
    }
    if MALFORMED_COLUMN in input_cols:
        invalid_cells[MALFORMED_COLUMN] = col(f"cells.{MALFORMED_COLUMN}")
    cell_errors = arrays_zip(
        lit(list(invalid_cells)).alias("column_name"),
        array(*invalid_cells.values()).alias("cell"),
    )
    has_errors = coalesce(*invalid_cells.values()).isNotNull()
    return parsed_df.withColumns(
        {
            "errors": when(
                has_errors,
                F.filter(cell_errors, lambda error: error["cell"].isNotNull()),
            ),
            "cells": when(has_errors, to_json("cells")),
        }
    )


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records with ``record_no`` and the 18 typed columns."""
    return validated_df.filter(isnull("errors")).select(*ACCEPTED_SCHEMA.names)


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records with ``record_no``, ``errors`` and the raw ``cells``."""
    return validated_df.filter(isnotnull("errors")).select(*REJECTED_SCHEMA.names)


def get_cast_errors(validated_df: DataFrame) -> DataFrame:
    """Return ``record_no``, ``column_name`` and the untrimmed ``cell`` for each invalid cell."""
    return validated_df.select("record_no", inline_outer("errors")).filter(
        isnotnull("cell")
    )
