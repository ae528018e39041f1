"""Test helpers for building small tables, running SQL definitions, and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom import schema
from airloom.functions.coordinates import EARTH_RADIUS_M
from airloom.sources.tables import TABLE_SCHEMAS, table_path

NAN, INF = math.nan, math.inf

# The test session uses New York time, where the DST transition skips 02:00 to 03:00 on this day.
DAY = datetime(2024, 3, 10)


def timestamp_at(hours: float) -> datetime:
    """Return the wall-clock time ``hours`` hours after the start of ``DAY``."""
    return DAY + timedelta(hours=hours)


def make_arrow_table(table_schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, filling columns missing from a row with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession, table_schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table_schema, rows), table_schema)


def readings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build an observations DataFrame with ``stationid`` defaulting to ``A``."""
    return make_df(
        spark, schema.OBSERVATIONS, ({"stationid": "A", **row} for row in rows)
    )


def load_finite_readings(data_dir: str) -> pd.DataFrame:
    """Load the observations in ``data_dir`` into pandas, replacing infinite values with NaN."""
    return pd.read_parquet(table_path(data_dir, "observations")).replace(
        [INF, -INF], NAN
    )


def load_station_prefectures(data_dir: str) -> dict[str, str | None]:
    """Map each station ID to its prefecture, excluding null and duplicated IDs."""
    stations = pd.read_parquet(table_path(data_dir, "stations")).dropna(
        subset="stationid"
    )
    unique_stations = stations.drop_duplicates("stationid", keep=False)
    return dict(zip(unique_stations.stationid, unique_stations.prefecture_en))


def haversine_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres between two (lat, lon) pairs."""
    delta_lat = math.radians(b[0] - a[0])
    delta_lon = math.radians(b[1] - a[1])
    cos_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    half_chord = math.sqrt(
        math.sin(delta_lat / 2) ** 2 + cos_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(min(half_chord, 1.0))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared with a tolerance. Null, NaN and numbers are all treated as distinct.
    """
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-8,
                1e-8,
                equal_nan=True,
            )
        nulls = actual_col.is_null().to_numpy(), expected_col.is_null().to_numpy()
        mismatches = np.flatnonzero(
            np.where(nulls[0] | nulls[1], nulls[0] != nulls[1], ~is_equal)
        )[:2]
        examples = [table.take(mismatches).to_pylist() for table in (actual, expected)]
        assert not mismatches.size, f"{name}: {examples[0]} != {examples[1]}"


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats, first as float32 to mask rounding error."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    exact_cols = [col for col in table.columns if not pa.types.is_floating(col.type)]
    float_cols = [col for col in table.columns if pa.types.is_floating(col.type)]
    float32_cols = [col.cast(pa.float32()) for col in float_cols]
    keys = pa.table(
        {str(i): col for i, col in enumerate(exact_cols + float32_cols + float_cols)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
