"""Resumable end-to-end pipeline from raw files to the exported feature table.

Each stage records a checkpoint with its input and output fingerprints. A restart skips stages
whose fingerprints still match and reruns those with partial or stale output.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from airloom.jobs.features import build_featured_table, export_feature_table
from airloom.jobs.geocache import import_geocache, open_geocache
from airloom.jobs.holidays import write_holiday_calendar
from airloom.jobs.observations import convert_observations
from airloom.jobs.stations import enrich_stations
from airloom.plans.holidays import FIRST_YEAR, LAST_YEAR
from airloom.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawInputs:
    """Raw input paths and the holiday calendar's year range; see :func:`raw_to_feature_table`."""

    observations: str
    station_list: str
    places: str
    geocache: str | None = None
    holiday_rules: str | None = None
    years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR)


@dataclass(frozen=True)
class StageReport:
    """Result of a pipeline stage. ``name`` is also the name of its output directory."""

    name: str
    rows: int
    reused: bool


def raw_to_feature_table(
    spark: SparkSession,
    observations: str,
    station_list: str,
    places: str,
    output: str,
    geocache: str | None = None,
    holiday_rules: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> list[StageReport]:
    """Run or resume all stages, from the raw CSV files to ``<output>/feature_table``.

    ``geocache`` is a Parquet table of previous geocoding results used to seed the run's cache.
    ``first_year`` and ``last_year`` set the range of the holiday calendar.
    """
    years = (first_year, last_year)
    raw = RawInputs(observations, station_list, places, geocache, holiday_rules, years)
    return list(run_stages(spark, raw, output))


def run_stages(
    spark: SparkSession, raw: RawInputs, output: str
) -> Iterator[StageReport]:
    """Run the stages in order, yielding a report as each one completes or is skipped."""
    output = output.rstrip("/")
    holidays_path, stations_path, observations_path, featured_path, cache_path = (
        f"{output}/{name}"
        for name in ("holidays", "stations", "observations", "featured", "geocache")
    )
    run_stage = partial(_run_stage, spark, output)

    def geocode_stations(target: str) -> int:
        if raw.geocache and not open_geocache(spark, cache_path).exists():
            import_geocache(spark, raw.geocache, cache_path)
        return enrich_stations(spark, raw.station_list, raw.places, cache_path, target)

    yield run_stage(
        "holidays",
        lambda target: write_holiday_calendar(
            spark, *raw.years, target, raw.holiday_rules
        ),
        reads=[raw.holiday_rules] if raw.holiday_rules else [],
        settings=raw.years,
    )
    yield run_stage("stations", geocode_stations, reads=[raw.station_list, raw.places])
    yield run_stage(
        "observations",
        lambda target: convert_observations(
            spark, raw.observations, target, f"{output}/rejected"
        ),
        reads=[raw.observations],
    )
    yield run_stage(
        "featured",
        lambda target: build_featured_table(
            spark, observations_path, stations_path, holidays_path, target
        ),
        reads=[observations_path, stations_path, holidays_path],
    )
    yield run_stage(
        "feature_table",
        lambda target: export_feature_table(spark, featured_path, target),
        reads=[featured_path],
    )


def _run_stage(
    spark: SparkSession,
    output: str,
    name: str,
    write: Callable[[str], int],
    reads: Sequence[str],
    settings: Sequence = (),
) -> StageReport:
    target = f"{output}/{name}"
    journal = files.Journal(spark, f"{output}/receipts/{name}")
    inputs = [*settings, *(files.fingerprint(spark, path) for path in reads)]
    checkpoint = journal.latest()
    reused = (
        checkpoint.get("inputs") == inputs
        and files.exists(spark, target)
        and checkpoint["output"] == files.fingerprint(spark, target)
    )
    if not reused:
        row_count = write(target)
        checkpoint = {
            "inputs": inputs,
            "output": files.fingerprint(spark, target),
            "rows": row_count,
        }
        journal.add(checkpoint)
    log.info(
        "stage %s: %d rows%s", name, checkpoint["rows"], " (reused)" if reused else ""
    )
    return StageReport(name, checkpoint["rows"], reused)
