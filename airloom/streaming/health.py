"""Live network health monitoring: latest station status and outage detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lead, lit, struct, when

from airloom import schema
from airloom.functions.clock import to_epoch_hour, seconds_between
from airloom.functions.numeric import is_finite
from airloom.operators.spans import merge_intervals
from airloom.sources.snapshots import SnapshotTable
from airloom.streaming.feed import MAX_DELAY, FeedJob

OUTAGE_THRESHOLD = timedelta(hours=3)


class StationStatus(FeedJob):
    """Track message counts, delays and the latest PM2.5 reading, with one row per station."""

    # Structs compare field by field, so this order determines the latest reading.
    NEWEST = ("obsdate", "received_at", "message_id", "pm25")
    TABLE = schema.table(
        stationid=schema.TEXT,
        messages=schema.LONG,
        late_messages=schema.LONG,
        max_delay_s=schema.LONG,
        last_obsdate=schema.TIMESTAMP_NTZ,
        last_received_at=schema.TIMESTAMP_NTZ,
        newest=schema.table(**schema.get_column_types(schema.FEED, *NEWEST)),
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = SnapshotTable(spark, f"{folder}/status", self.TABLE)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        with_delay = messages.withColumn(
            "max_delay_s", seconds_between("obsdate", "received_at")
        )
        updates = with_delay.select(
            "stationid",
            lit(1).alias("messages"),
            (col("max_delay_s") > MAX_DELAY.total_seconds())
            .cast("long")
            .alias("late_messages"),
            "max_delay_s",
            col("obsdate").alias("last_obsdate"),
            col("received_at").alias("last_received_at"),
            when(is_finite("pm25"), struct(*self.NEWEST)).alias("newest"),
        )
        self.table.merge(updates, self._add_up, batch_id)

    def result(self) -> DataFrame:
        latest_cols = {
            "pm25": col("newest.pm25"),
            "pm25_obsdate": col("newest.obsdate"),
        }
        return self.table.read().withColumns(latest_cols).drop("newest")

    @staticmethod
    def _add_up(existing: DataFrame, updates: DataFrame) -> DataFrame:
        sum_cols = ("messages", "late_messages")
        max_cols = ("max_delay_s", "last_obsdate", "last_received_at", "newest")
        grouped = existing.unionByName(updates).groupBy("stationid")
        return grouped.agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            *(F.max(name).alias(name) for name in max_cols),
        )


class StationOutages(FeedJob):
    """Detect station outages (no messages for more than three hours), including ongoing ones.

    Gaps are measured on ``received_at``, and its maximum in the feed serves as the current time.
    The table stores activity sessions per station, partitioned by the next session's start date.
    A batch therefore reads only each station's last session and those whose gap it could shorten.
    """

    SPELLS = schema.table(
        stationid=schema.TEXT,
        first=schema.TIMESTAMP_NTZ,
        last=schema.TIMESTAMP_NTZ,
        resumed_at=schema.TIMESTAMP_NTZ,
        silent_s=schema.LONG,
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.spells = SnapshotTable(
            spark, f"{folder}/spells", self.SPELLS, ("resumed_at", "day")
        )

    def reason_to_set_aside(self) -> None:
        """Accept every message as a heartbeat; one without a station still advances the clock."""
        return None

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        # An outage cannot fit within an hour, so pre-aggregate to at most 24 spans per station-day.
        new_spans = messages.groupBy("stationid", to_epoch_hour("received_at")).agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last")
        )
        affected_partitions = self.spells.partitions_since(messages, col("received_at"))
        cols = ["stationid", "first", "last"]
        spans = (
            self.spells.read(affected_partitions)
            .select(cols)
            .unionByName(new_spans.select(cols))
        )

        resumed_at = lead("first").over(
            Window.partitionBy("stationid").orderBy("first")
        )
        gap_end = coalesce("resumed_at", spans.agg(F.max("last")).scalar())
        is_outage = col("until") > col("last") + OUTAGE_THRESHOLD
        sessions = (
            merge_intervals(spans, ["stationid"], OUTAGE_THRESHOLD)
            .withColumn("resumed_at", resumed_at)
            .withColumn("until", gap_end)
            .withColumn("silent_s", when(is_outage, seconds_between("last", "until")))
        )
        self.spells.replace(sessions, affected_partitions)

    def result(self) -> DataFrame:
        outages = self.spells.read().filter(
            isnotnull("stationid") & isnotnull("silent_s")
        )
        return outages.select(
            "stationid", col("last").alias("silent_from"), "resumed_at", "silent_s"
        )
