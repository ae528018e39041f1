"""Label live readings on arrival using cut points precomputed from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from airloom import schema
from airloom.functions.numeric import DECIMALS
from airloom.guidelines import HOURLY_LIMITS
from airloom.plans.features import (
    calendar_name_columns,
    station_lookup,
    with_calendar_fields,
)
from airloom.plans.guideline_labels import hourly_label_columns
from airloom.plans.relative_labels import (
    CUT_POINTS_SCHEMA,
    compute_exact_cut_points,
    relative_label_columns,
)
from airloom.sources.snapshots import SnapshotTable
from airloom.streaming.base import BatchLog
from airloom.streaming.feed import FeedJob


class LiveLabels(FeedJob):
    """Enrich each message once with location, calendar names and labels that need no averaging.

    Cut points are computed from ``archive`` and saved in the job folder on first setup. They stay
    fixed across batches and restarts, so equal values always get the same label.
    """

    TABLE = schema.table(
        message_id=schema.LONG,
        **schema.get_column_types(
            schema.FEATURED,
            *schema.READING_KEY,
            *(
                "prefecture_en",
                "city_en",
                "tid",
                "dayType",
                "workType",
                "tHT",
                "wd_dir",
            ),
            *(f"{name}_label" for name in (*HOURLY_LIMITS, *schema.RELATIVE_MEASURES)),
        ),
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: DataFrame,
        stations: DataFrame,
        holidays: DataFrame,
    ):
        super().__init__(spark, folder)
        self.table = BatchLog(spark, f"{folder}/labelled", self.TABLE)
        cut_points = SnapshotTable(spark, f"{folder}/cut_points", CUT_POINTS_SCHEMA)
        if not cut_points.exists():
            cut_points.replace(_round_cut_points(compute_exact_cut_points(archive)))
        self._lookup = station_lookup(stations, cut_points.read())
        self._holidays = holidays
        self._labels = (
            calendar_name_columns() | hourly_label_columns() | relative_label_columns()
        )

    def reason_to_set_aside(self) -> None:
        return None

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        enriched = with_calendar_fields(self._lookup.attach(messages), self._holidays)
        self.table.append(enriched.withColumns(self._labels), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _round_cut_points(cut_points: DataFrame) -> DataFrame:
    """Round interpolated cut points so floating-point error cannot put one below an equal value."""
    _, *array_cols = CUT_POINTS_SCHEMA.names
    return cut_points.withColumns(
        {
            name: transform(name, lambda cut: F.round(cut, DECIMALS))
            for name in array_cols
        }
    )
