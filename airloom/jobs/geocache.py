"""Maintain the persistent geocoding cache through incremental updates or a full rebuild."""

import logging
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airloom import schema
from airloom.functions.coordinates import metres_to_latitude_degrees
from airloom.plans import geocoding
from airloom.sources.scratch import materialize_with_metrics
from airloom.sources.snapshots import SnapshotTable
from airloom.sources.tables import scan_parquet

log = logging.getLogger(__name__)

POSITIONS_PER_SAVE = 5_000_000


def open_geocache(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the cache at ``path``. It is empty if nothing has been saved there yet."""
    return SnapshotTable(spark, path, schema.GEOCACHE)


def import_geocache(spark: SparkSession, entries: str, cache: str) -> int:
    """Upsert geocoding results from a Parquet table into the cache, keyed by position."""
    table = open_geocache(spark, cache)
    entries_df = scan_parquet(spark, entries, schema.GEOCACHE)
    return table.replace(
        geocoding.upsert_geocache(table.read(), entries_df)
        if table.exists()
        else entries_df
    )


def populate_geocache(
    cache: SnapshotTable, positions_df: DataFrame, places: DataFrame, min_saves: int = 1
) -> Iterator[int]:
    """Reverse geocode the uncached positions in ``positions_df``, yielding each save's row count.

    Latitude bands are processed from south to north and saved one at a time, so an interrupted
    run loses at most one band. Each band reads only the matching latitude range of the gazetteer.
    """
    uncached_df, metrics = materialize_with_metrics(
        geocoding.find_uncached_positions(positions_df, cache.read())
    )
    if not metrics["rows"]:
        return
    num_bands = max(min_saves, math.ceil(metrics["rows"] / POSITIONS_PER_SAVE))
    probabilities = [i / num_bands for i in range(1, num_bands)]
    boundaries = (
        sorted(set(uncached_df.approxQuantile("lat", probabilities, 0.1 / num_bands)))
        if probabilities
        else []
    )
    margin = metres_to_latitude_degrees(geocoding.MAX_PLACE_DISTANCE_M)
    lat = col("lat")
    for min_lat, max_lat in zip([None, *boundaries], [*boundaries, None]):
        band_df, band_places_df = uncached_df, places
        if min_lat is not None:
            band_df = band_df.filter(lat > min_lat)
            band_places_df = band_places_df.filter(lat >= min_lat - margin)
        if max_lat is not None:
            band_df = band_df.filter(lat <= max_lat)
            band_places_df = band_places_df.filter(lat <= max_lat + margin)
        row_count = cache.append(geocoding.reverse_geocode(band_df, band_places_df))
        log.info(
            "%d of %d new positions saved to %s", row_count, metrics["rows"], cache.path
        )
        yield row_count


def rebuild_geocache(spark: SparkSession, cache: str, places: str) -> int:
    """Reverse geocode all cached positions, including misses, against an updated gazetteer."""
    table = open_geocache(spark, cache)
    positions_df = table.read().select(*geocoding.POSITION_COLUMNS)
    row_count = table.replace(
        geocoding.reverse_geocode(
            positions_df, scan_parquet(spark, places, schema.PLACES)
        )
    )
    log.info("%d cached positions resolved again in %s", row_count, cache)
    return row_count
