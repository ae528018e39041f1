"""Data quality queries over the archive tables in a data directory.

Queries that also write files use ``output`` if given, or a scratch directory otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from airloom.quality import coverage, records, values
from airloom.sources.scratch import new_scratch_path
from airloom.sources.tables import read_table, read_tables, write_parquet


def station_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unlisted, idle and duplicate station ids, and ids missing their leading zeros."""
    return records.station_id_audit(
        *read_tables(spark, data_dir, "observations", "stations")
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 readings per station for manual review."""
    return records.spot_check_sample(read_table(spark, data_dir, "observations"))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, non-finite and negative counts and summary statistics per year and measure."""
    return values.measure_profile(read_table(spark, data_dir, "observations"))


def implausible_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count physically implausible readings per station and write those rows to Parquet."""
    readings = read_table(spark, data_dir, "observations")
    write_parquet(
        values.find_rule_violations(readings),
        output or new_scratch_path(spark, "breaches"),
    )
    return values.implausible_readings(readings)


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers per station using the median absolute deviation, which is robust to spikes."""
    return values.reading_outliers(read_table(spark, data_dir, "observations"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor reported the same value for six hours or more."""
    return values.stuck_sensor_runs(read_table(spark, data_dir, "observations"))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours reported per station and month, overall and for each guideline pollutant."""
    return coverage.station_completeness(read_table(spark, data_dir, "observations"))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of consecutive hours in which a station has no readings."""
    return coverage.observation_gaps(read_table(spark, data_dir, "observations"))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's PM2.5 to an hourly grid, interpolating gaps of up to three hours."""
    return coverage.hourly_gap_fill(read_table(spark, data_dir, "observations"))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-hour counts per measure, by year and overall."""
    return coverage.approx_network_coverage(read_table(spark, data_dir, "observations"))
