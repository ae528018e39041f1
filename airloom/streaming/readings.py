"""Maintain current readings and their means, with corrections replacing earlier values.

Corrections go back years, so rewriting the affected partitions would rewrite nearly the whole
table. The jobs use merge-on-read instead: micro-batches only append, reads select the latest row
per key, and the appended folders are compacted as they accumulate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, max_by, struct
from pyspark.sql.types import DataType

from airloom import schema
from airloom.functions.clock import HOUR, to_calendar_date
from airloom.functions.numeric import finite
from airloom.guidelines import CO_WINDOW_HOURS, DAILY_BOUNDS
from airloom.operators.windows import compute_window_means
from airloom.plans.feed import latest_messages
from airloom.plans.guideline_labels import (
    co_label_column,
    co_trailing_window,
    daily_label_columns,
)
from airloom.plans.readings import finite_means
from airloom.sources.snapshots import Period, SnapshotTable, period_partition_name
from airloom.streaming.feed import FeedJob, missing_key_or_late_reason


def _message_columns(measures: Sequence[str] = ()) -> dict[str, DataType]:
    cols = (*schema.READING_KEY, "message_id", "received_at", *measures)
    return schema.get_column_types(schema.FEED, *cols)


def _merge_latest_messages(
    existing: DataFrame, messages: DataFrame, measures: Sequence[str]
) -> DataFrame:
    cols = list(_message_columns(measures))
    return latest_messages(
        existing.select(cols).unionByName(messages.select(cols)), measures
    )


class CurrentReadings(FeedJob):
    """Maintain the latest message and a ``versions`` count per station and observation time."""

    TABLE = schema.table(
        **_message_columns(),
        versions=schema.LONG,
        **dict.fromkeys(schema.MEASURES, schema.DOUBLE),
    )

    def __init__(self, spark: SparkSession, folder: str, period: Period = "month"):
        super().__init__(spark, folder)
        self.table = SnapshotTable(
            spark, f"{folder}/readings", self.TABLE, ("obsdate", period)
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        self.table.append(
            self._current(messages.withColumn("versions", lit(1))), batch_id
        )
        self.table.compact(self._current)

    def result(self) -> DataFrame:
        return self._current(self.table.read()).select(*self.TABLE.names)

    @staticmethod
    def _current(df: DataFrame) -> DataFrame:
        return latest_messages(df, schema.MEASURES, F.sum("versions").alias("versions"))


class DailyMeans(FeedJob):
    """Maintain daily PM2.5 and NO2 means and labels per station, updated as corrections arrive.

    A correction must retract the value it replaces, so hourly values are stored with the means.
    """

    MEASURES = tuple(DAILY_BOUNDS)
    DAY = ["stationid", "date"]
    HOURS = schema.table(**_message_columns(MEASURES))
    DAYS = schema.table(
        stationid=schema.TEXT,
        date=schema.DATE,
        readings=schema.LONG,
        **schema.get_column_types(
            schema.FEATURED,
            "pm25_daily_mean",
            "no2_daily_mean",
            "pm25_label",
            "no2_label",
        ),
    )

    def __init__(self, spark: SparkSession, folder: str, period: Period = "month"):
        super().__init__(spark, folder)
        self.hours = SnapshotTable(
            spark, f"{folder}/readings", self.HOURS, ("obsdate", period)
        )
        daily_schema = schema.table(
            **schema.get_column_types(self.DAYS), batch=schema.LONG
        )
        self.days = SnapshotTable(
            spark, f"{folder}/station_days", daily_schema, ("date", period)
        )

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        self.hours.append(self._current_hours(messages), batch_id)
        date = to_calendar_date("obsdate").alias("date")
        existing = self.hours.read(self.hours.partitions_of(messages)).withColumn(
            "date", date
        )
        affected = existing.join(
            messages.select("stationid", date).distinct(), self.DAY, "semi"
        )
        daily_means = (
            self._current_hours(affected)
            .groupBy("stationid", date)
            .agg(
                count("*").alias("readings"),
                *finite_means(self.MEASURES, "_daily_mean"),
            )
            .withColumns({**daily_label_columns(), "batch": lit(batch_id)})
        )
        self.days.append(daily_means, batch_id)
        self.hours.compact(self._current_hours)
        self.days.compact(self._current_days)

    def result(self) -> DataFrame:
        return self._current_days(self.days.read()).drop("batch")

    def _current_hours(self, df: DataFrame) -> DataFrame:
        return latest_messages(df, self.MEASURES)

    def _current_days(self, df: DataFrame) -> DataFrame:
        latest = max_by(struct(*df.columns), "batch").alias("latest")
        return df.groupBy(*self.DAY).agg(latest).select("latest.*")


class RollingCo(FeedJob):
    """Maintain each reading's trailing 8-hour CO mean and label, revised on out-of-order data."""

    TABLE = schema.table(
        **_message_columns(["co"]), co_roll8h=schema.DOUBLE, co_label=schema.TEXT
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = SnapshotTable(
            spark, f"{folder}/co_means", self.TABLE, ("obsdate", "day")
        )

    def reason_to_set_aside(self) -> Column:
        return missing_key_or_late_reason()

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        # A reading affects the next 8 hours of means, and recomputing a day needs the previous day.
        affected_partitions = self._days(messages, 0, CO_WINDOW_HOURS)
        input_partitions = self._days(messages, -24, 0, CO_WINDOW_HOURS)
        readings = _merge_latest_messages(
            self.table.read(input_partitions), messages, ["co"]
        )
        means = compute_window_means(
            readings, *schema.READING_KEY, co_trailing_window(finite("co"))
        )
        is_affected = period_partition_name("obsdate", "day").isin(affected_partitions)
        updated = readings.join(means, list(schema.READING_KEY)).filter(is_affected)
        self.table.replace(updated.withColumns(co_label_column()), affected_partitions)

    def result(self) -> DataFrame:
        return self.table.read().drop("message_id", "received_at")

    def _days(self, messages: DataFrame, *hour_offsets: int) -> list[str]:
        timestamps = array(*(col("obsdate") + offset * HOUR for offset in hour_offsets))
        return self.table.partitions_of(
            messages.select(explode(timestamps).alias("obsdate"))
        )
