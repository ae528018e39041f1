"""Write the public holiday calendar as a lookup file."""

import logging

from pyspark.sql import SparkSession

from airloom import schema
from airloom.plans.holidays import holiday_calendar, japan_holiday_rules
from airloom.sources.csv import write_csv
from airloom.sources.tables import scan_parquet

log = logging.getLogger(__name__)


def write_holiday_calendar(
    spark: SparkSession,
    first_year: int,
    last_year: int,
    output: str,
    rules: str | None = None,
) -> int:
    """Write the holidays for a year range to a single CSV file with a header, sorted by date.

    ``rules`` is a Parquet table of holiday rules. Japan's rules are used by default.
    """
    if rules is None:
        rules_df = japan_holiday_rules(spark, first_year, last_year)
    else:
        rules_df = scan_parquet(spark, rules, schema.HOLIDAY_RULES)
    # There are at most 366 rows per year, so coalescing to one partition is safe.
    row_count = write_csv(
        holiday_calendar(rules_df, first_year, last_year).coalesce(1), output
    )
    log.info("%d holidays written to %s", row_count, output)
    return row_count
