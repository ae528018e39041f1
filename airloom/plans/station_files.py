"""Parse and validate station list CSV files uploaded by local offices, each with its own header.

``uploads`` has one row per file, with ``file_name`` and ``content``. ``content`` is null if the
file could not be read because its name marks it as hidden.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_size,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    posexplode_outer,
    when,
)

from airloom import schema
from airloom.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    parse_header_names,
)
from airloom.functions.text import empty_to_null

STATUS_OK = "ok"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per record with its ``fields`` and its file's ``header`` and ``status``.

    The header is record 0. Every file produces this row, even an empty one.
    """
    header = col("header")
    status = (
        when(isnull("records"), "hidden_name")
        .when(header.isNull(), "empty")
        .when(~array_contains(header, "geolocation"), "no_geolocation")
        .when(~array_contains(header, "stationid"), "no_stationid")
        .otherwise(STATUS_OK)
    )
    records = (
        uploads.select("file_name", split_csv_records("content").alias("records"))
        .withColumn("header", parse_header_names(get("records", 0)))
        .withColumn("status", status)
        .select("file_name", "header", "status", posexplode_outer("records"))
        .withColumnsRenamed({"pos": "record_no", "col": "record"})
        .fillna({"record_no": 0})
    )
    # Repartition before parsing fields to avoid skew, since one upload may hold most records.
    return records.repartition("file_name", "record_no").withColumn(
        "fields", parse_csv_fields("record")
    )


def summarise_uploads(records: DataFrame) -> DataFrame:
    """Return each file's header, status, and total and malformed record counts."""
    header = array_join("header", ",").alias("header")
    return records.groupBy("file_name", header, "status").agg(
        count_if(_is_data_record()).alias("records"),
        count_if(_is_malformed()).alias("malformed"),
    )


def get_accepted_stations(records: DataFrame) -> DataFrame:
    """Return well-formed records from valid files, resolving columns by each file's header."""

    def get_field(name: str) -> Column:
        index = array_position("header", name).cast("int") - 1
        return empty_to_null(get("fields", index)).alias(name)

    valid_df = records.filter(
        (col("status") == STATUS_OK) & _is_data_record() & ~_is_malformed()
    )
    return valid_df.select(
        "file_name", *(get_field(name) for name in schema.STATION_LIST.names)
    )


def get_rejected_uploads(records: DataFrame) -> DataFrame:
    """Return malformed records and all records from invalid files, with a rejection ``reason``."""
    status = col("status")
    reason = when(status != STATUS_OK, status).when(_is_malformed(), "field_count")
    flagged_df = records.select(
        "file_name", "record_no", "record", reason.alias("reason")
    )
    return flagged_df.filter(isnotnull("reason"))


def _is_data_record() -> Column:
    return col("record_no") > 0


def _is_malformed() -> Column:
    return array_size("fields") != array_size("header")
