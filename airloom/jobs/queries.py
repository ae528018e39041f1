"""Queries that run a job on the tables in a data directory and return its output table.

The data directory is never modified. Without ``output``, the job does a dry run that writes to a
scratch directory kept for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from airloom import schema
from airloom.jobs import geocache, holidays
from airloom.plans import geocoding
from airloom.plans import stations as station_plans
from airloom.sources.csv import scan_csv
from airloom.sources.scratch import new_scratch_path
from airloom.sources.tables import read_tables, table_path


def geocache_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the geocoding cache from the current gazetteer and report each entry's outcome."""
    cache = geocache.open_geocache(spark, output or new_scratch_path(spark, "geocache"))
    geocache.import_geocache(spark, table_path(data_dir, "geocache"), cache.path)
    previous_df = cache.read()
    geocache.rebuild_geocache(spark, cache.path, table_path(data_dir, "places"))
    return geocoding.compare_caches(previous_df, cache.read())
