"""Read and write Parquet tables: the network's source data and job outputs."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom import schema
from airloom.sources import files

TABLE_SCHEMAS = {
    "observations": schema.OBSERVATIONS,
    "observation_feed": schema.FEED,
    "observation_csv": schema.OBSERVATION_CELLS,
    "stations": schema.STATIONS,
    "station_info": schema.STATION_LIST,
    "station_files": schema.STATION_FILES,
    "places": schema.PLACES,
    "geocache": schema.GEOCACHE,
    "holiday_rules": schema.HOLIDAY_RULES,
    "holidays": schema.HOLIDAYS,
}

# Number of partitions a task writes concurrently before it falls back to sorting remaining rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16

_running_writes: Counter[str] = Counter()
_running_writes_lock = Lock()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], target_schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples. Using Arrow avoids starting a job or Python worker."""
    records = [dict(zip(target_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(target_schema)), target_schema
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], target_schema: StructType, **options
) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return create_local_table(spark, [], target_schema)
    return spark.read.schema(target_schema).options(**options).parquet(*folders)


def require_columns(
    rows: DataFrame, names: Iterable[str], source_name: str = "the input"
) -> DataFrame:
    """Return ``rows``, or fail fast with ``ValueError`` if any column in ``names`` is missing."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"{source_name} lacks the column(s) {', '.join(missing)}")
    return rows


def require_partitioned_by(spark: SparkSession, path: str, column: str) -> None:
    """Raise ``ValueError`` if the table at ``path`` has data not partitioned by ``column``."""
    if not files.contains_only(spark, path, f"{column}=*", "_*", ".*"):
        raise ValueError(f"{path} is not stored by {column}")


def conform_to_schema(
    rows: DataFrame, target_schema: StructType, source_name: str = "the input"
) -> DataFrame:
    """Select the columns of ``target_schema`` by name and cast them. Other columns are dropped."""
    require_columns(rows, target_schema.names, source_name)
    source_types = {field.name: field.dataType for field in rows.schema}
    return rows.select(
        *(
            (
                f"`{field.name}`"
                if source_types[field.name] == field.dataType
                else col(f"`{field.name}`").cast(field.dataType).alias(field.name)
            )
            for field in target_schema
        )
    )


def scan_parquet(
    spark: SparkSession, path: str, target_schema: StructType
) -> DataFrame:
    """Read Parquet from any writer, validate its columns and cast them to ``target_schema``."""
    return conform_to_schema(spark.read.parquet(path), target_schema, path)


def measure(rows: DataFrame, /, **metrics: Column) -> dict:
    """Compute global aggregates as observed metrics, avoiding a shuffle to a single partition."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.format("noop").mode("overwrite").save()
    return observation.get


def count_rows(rows: DataFrame) -> int:
    """Count rows using :func:`measure`, without reading any columns."""
    return measure(rows.select(lit(0)), rows=count("*"))["rows"]


def replace_output(rows: DataFrame, path: str, file_format: str, **options) -> int:
    """Overwrite any previous output with ``rows`` and return the row count without a second scan.

    Spark's overwrite mode deletes everything at the path, so this raises ``ValueError`` if the
    path contains anything other than the output of a previous Spark write.
    """
    if not files.contains_only(
        rows.sparkSession, path, "part-*", "*=*", "_*", ".*.crc"
    ):
        raise ValueError(f"{path} holds something other than an earlier output")
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("rows")).write
    writer.save(
        path, file_format, "overwrite", partitionOverwriteMode="static", **options
    )
    return observation.get["rows"]


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ZSTD-compressed Parquet, overwriting any previous output, and return the row count."""
    options = {"partitionBy": list(partition_by), "compression": "zstd"}
    if not partition_by:
        return replace_output(rows, path, "parquet", **options)
    with _enable_concurrent_writers(rows.sparkSession):
        return replace_output(rows, path, "parquet", **options)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers, unless already configured, to skip a partitioned write's sort.

    A write planned without the sort fails if the setting is unset when it runs, so the setting
    is reference-counted and kept until the session's last concurrent write finishes.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _running_writes_lock:
        owns_setting = (
            session_id in _running_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _running_writes[session_id] += 1
    try:
        yield
    finally:
        with _running_writes_lock:
            if owns_setting:
                _running_writes[session_id] -= 1
                if not _running_writes[session_id]:
                    del _running_writes[session_id]
                    spark.conf.unset(OPEN_FILES_SETTING)
