"""Live air quality monitoring: hourly statistics per prefecture and oxidant alerts.

These jobs count a correction as an additional message and do not retract earlier values.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from airloom import schema
from airloom.functions.clock import to_epoch_hour, hour_start
from airloom.functions.numeric import finite
from airloom.guidelines import HOURLY_LIMITS
from airloom.operators.spans import merge_intervals
from airloom.plans.stations import get_station_prefectures
from airloom.sources.snapshots import SnapshotTable
from airloom.streaming.feed import FeedJob, missing_key_or_late_reason

ALERT_GAP = timedelta(hours=2)


class PrefectureHourlyStats(FeedJob):
    """Aggregate message and station counts, PM2.5 and oxidant exceedances by prefecture and hour.

    Distinct station counts are not additive across batches, so totals are stored per station-hour.
    """

    STATION_HOURS = schema.table(
        stationid=schema.TEXT,
        hour_start=schema.TIMESTAMP_NTZ,
        messages=schema.LONG,
        pm25_sum=schema.DOUBLE,
        pm25_count=schema.LONG,
        ox_max=schema.DOUBLE,
    )
    TABLE = schema.table(
        prefecture_en=schema.TEXT,
        hour_start=schema.TIMESTAMP_NTZ,
        messages=schema.LONG,
        station_count=schema.LONG,
        pm25_mean=schema.DOUBLE,
        ox_max=schema.DOUBLE,
        stations_over=schema.LONG,
    )

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame):
        super().__init__(spark, folder)
        by_day = ("hour_start", "day")
        self.totals = SnapshotTable(
            spark, f"{folder}/station_hours", self.STATION_HOURS, by_day
        )
        self.table = SnapshotTable(
            spark, f"{folder}/prefecture_hours", self.TABLE, by_day
        )
        self._prefectures = get_station_prefectures(stations)

    def reason_to_set_aside(self) -> Column:
        return missing_key_or_late_reason()

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        updates = messages.select(
            "stationid",
            hour_start("obsdate").alias("hour_start"),
            lit(1).alias("messages"),
            finite("pm25").alias("pm25_sum"),
            finite("pm25").isNotNull().cast("long").alias("pm25_count"),
            finite("ox").alias("ox_max"),
        )
        affected_partitions = self.totals.merge(updates, self._add_up, batch_id)
        hourly_stats = (
            self.totals.read(affected_partitions)
            .join(self._prefectures, "stationid", "left")
            .groupBy("prefecture_en", "hour_start")
            .agg(
                F.sum("messages").alias("messages"),
                count("*").alias("station_count"),
                try_divide(F.sum("pm25_sum"), F.sum("pm25_count")).alias("pm25_mean"),
                F.max("ox_max").alias("ox_max"),
                count_if(col("ox_max") > HOURLY_LIMITS["ox"]).alias("stations_over"),
            )
        )
        self.table.replace(hourly_stats, affected_partitions)

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _add_up(existing: DataFrame, updates: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("messages", "pm25_sum", "pm25_count")
        )
        grouped = existing.unionByName(updates).groupBy("stationid", "hour_start")
        return grouped.agg(*sum_exprs, F.max("ox_max").alias("ox_max"))


class OxidantAlerts(FeedJob):
    """Sessionize each station's oxidant exceedances into alerts, with a maximum gap of two hours.

    An alert is written on the first exceedance and extended as more arrive. An out-of-order
    message can merge two alerts into one.
    """

    TABLE = schema.table(
        stationid=schema.TEXT,
        first_obsdate=schema.TIMESTAMP_NTZ,
        last_obsdate=schema.TIMESTAMP_NTZ,
        messages=schema.LONG,
        peak_ox=schema.DOUBLE,
        raised_at=schema.TIMESTAMP_NTZ,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = SnapshotTable(
            spark, f"{folder}/alerts", self.TABLE, ("last_obsdate", "day")
        )

    def reason_to_set_aside(self) -> Column:
        return missing_key_or_late_reason()

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        exceedances = messages.filter(finite("ox") > HOURLY_LIMITS["ox"])
        # Messages in one hour share an alert, so pre-aggregate to at most 24 spans per station-day.
        new_spans = exceedances.groupBy(
            "stationid", to_epoch_hour("obsdate").alias("hour")
        ).agg(
            F.min("obsdate").alias("first"),
            F.max("obsdate").alias("last"),
            count("*").alias("messages"),
            F.max("ox").alias("peak_ox"),
            F.min("received_at").alias("raised_at"),
        )
        affected_partitions = self.table.partitions_since(
            exceedances, col("obsdate") - ALERT_GAP
        )
        existing = self.table.read(affected_partitions).withColumnsRenamed(
            {"first_obsdate": "first", "last_obsdate": "last"}
        )
        aggs = {
            "messages": F.sum("messages"),
            "peak_ox": F.max("peak_ox"),
            "raised_at": F.min("raised_at"),
        }
        alerts = merge_intervals(
            existing.unionByName(new_spans.drop("hour")), ["stationid"], ALERT_GAP, aggs
        )
        renamed = alerts.withColumnsRenamed(
            {"first": "first_obsdate", "last": "last_obsdate"}
        )
        self.table.replace(renamed, affected_partitions, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
