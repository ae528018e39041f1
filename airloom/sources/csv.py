"""Read and write CSV files with headers. Columns are read as strings and resolved by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    replace,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from airloom import schema
from airloom.functions.csv_text import parse_csv_fields, parse_header_names
from airloom.operators.joins import Lookup
from airloom.sources import files
from airloom.sources.large_csv import scan_records
from airloom.sources.tables import (
    conform_to_schema,
    create_local_table,
    replace_output,
    require_columns,
)

# Holds the raw text of a record whose field count differs from its header's.
MALFORMED_COLUMN = "malformed_record"

# Schema of Spark's binaryFile data source.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_NAMES_SCHEMA = schema.table(file_name=schema.TEXT)

# Quotes are escaped by doubling, as in RFC 4180. A file with a mismatched header raises an
# error instead of being read into the wrong columns.
DIALECT = {"header": True, "escape": '"', "enforceSchema": False}

# Using a Unicode noncharacter as the null marker makes the reader keep "" as an empty string,
# while an unquoted empty field is still null.
_KEEP_EMPTY_TEXT = {"nullValue": "\uffff"}

# Multiline CSV files are not splittable, so cap the file size regardless of the table size.
ROWS_PER_FILE = 100_000


def write_csv(df: DataFrame, path: str, *, keep_empty_text: bool = True) -> int:
    """Write CSV files with headers, overwriting any previous output, and return the row count.

    Nulls become empty fields. Empty strings become ``""``, or empty fields if ``keep_empty_text``
    is false. Surrounding whitespace is preserved. Each file has at most ``ROWS_PER_FILE`` rows.
    """
    return replace_output(
        df,
        path,
        "csv",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue='""' if keep_empty_text else "",
        maxRecordsPerFile=ROWS_PER_FILE,
        **DIALECT,
    )


def scan_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a CSV file or folder as strings, named by the header.

    Fields may contain any character, including line breaks, but Spark's parser can drop a NUL.
    """
    return spark.read.options(**DIALECT, **_KEEP_EMPTY_TEXT).csv(path, multiLine=True)


def scan_csv(spark: SparkSession, path: str, target_schema: StructType) -> DataFrame:
    """Read a CSV file or folder and cast it to ``target_schema``, matching columns by name."""
    return conform_to_schema(scan_cells(spark, path), target_schema, path)


def scan_observation_cells(
    spark: SparkSession, *paths: str, delimiter: str = ","
) -> DataFrame:
    """Read raw observation CSV into ``record_no``, the 18 fields and the raw ``record`` text.

    Files of any size are read the same way. Each has its own header, matched case-insensitively.
    ``MALFORMED_COLUMN`` holds a copy of any record whose field count differs from its header's.
    """
    splits, records = scan_records(spark, paths, delimiter)
    headers = splits.withColumn("names", parse_header_names("header", delimiter))
    missing = array_except(lit(schema.OBSERVATIONS.names), "names")
    column_names = ["record_no", *schema.OBSERVATIONS.names]
    positions = transform(
        lit(column_names), lambda name: array_position("names", name).cast("int")
    )
    header_lookup = Lookup(
        headers.select(
            "split",
            positions.alias("places"),
            size("names").alias("width"),
            when(size(missing) > 0, struct("file", missing.alias("names"))).alias(
                "lacking"
            ),
        ),
        ["split"],
    )
    if (
        invalid_header := header_lookup.rows.filter(isnotnull("lacking"))
        .select("lacking.*")
        .first()
    ):
        raise ValueError(
            f"the header of {invalid_header.file} lacks {', '.join(invalid_header.names)}"
        )

    parsed_df = header_lookup.attach(records).withColumn(
        "fields", parse_csv_fields("record", delimiter)
    )
    cells = (
        get("fields", get("places", index) - 1) for index in range(len(column_names))
    )
    malformed = when(size("fields") != col("width"), col("record"))
    return parsed_df.select(*cells, "record", malformed).toDF(
        *column_names, "record", MALFORMED_COLUMN
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, keeping the first column if names collide."""
    names = [name.strip().lower() for name in df.columns]
    indexed_df = df.toDF(*(f"column_{index}" for index in range(len(names))))
    return indexed_df.select(
        *(
            col(f"column_{names.index(name)}").alias(name)
            for name in dict.fromkeys(names)
        )
    )


def scan_station_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw station list. Ids and geolocations are required; names and addresses are not."""
    raw_df = normalize_headers(scan_cells(spark, path))
    require_columns(raw_df, ("geolocation", "stationid"), path)
    null_columns = {
        name: lit(None)
        for name in schema.STATION_LIST.names
        if name not in raw_df.columns
    }
    return conform_to_schema(raw_df.withColumns(null_columns), schema.STATION_LIST)


def scan_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with ``file_name`` and ``content`` for each file in a folder.

    Content is decoded as UTF-8 regardless of the file extension. Spark skips files that it treats
    as hidden or incomplete, such as ``_a`` and ``.b``, so their content is null.
    """
    binary_df = spark.read.format("binaryFile").load(folder)
    content = make_valid_utf8(col("content").cast("string"))
    content_df = binary_df.select(
        _file_name(col("_metadata.file_path")), content.alias("content")
    )
    # Spark lists zero-byte files but returns no rows for them.
    listed_df = files.input_files(binary_df).select(
        _file_name(col("uri")), lit("").alias("empty")
    )
    hidden_files = list(zip(files.list_hidden_names(spark, folder)))
    names_df = listed_df.join(
        create_local_table(spark, hidden_files, _FILE_NAMES_SCHEMA), "file_name", "full"
    )
    content = coalesce("content", "empty").alias("content")
    return names_df.join(content_df, "file_name", "left").select("file_name", content)


def _file_name(uri: Column) -> Column:
    encoded_name = replace(substring_index(uri, "/", -1), lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("file_name")
