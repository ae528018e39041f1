"""Exactly-once processing of the live feed, regardless of duplicate or late deliveries.

Spark's stateful operators need a watermark to bound their state, and silently drop data older
than it. This feed includes corrections going back years and is only roughly ordered. The jobs
therefore store state in time-partitioned tables, and each micro-batch touches only the partitions
its messages belong to. Results are independent of arrival order and batch boundaries, no message
is lost, and executors hold no state between batches.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from airloom import schema
from airloom.plans.readings import has_reading_key
from airloom.sources import files
from airloom.sources.snapshots import period_partition_name
from airloom.sources.tables import read_folders
from airloom.streaming.base import BatchLog, StreamJob

# A message is late if it was received more than this long after its observation time.
MAX_DELAY = timedelta(hours=24)

QUARANTINE_SCHEMA = schema.table(
    **schema.get_column_types(schema.FEED), reason=schema.TEXT
)
_RECEIVED_SCHEMA = schema.table(
    **schema.get_column_types(schema.FEED), day=schema.TEXT, batch=schema.LONG
)


def stream_feed(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream messages from Parquet files in ``folder``, up to ``max_files`` files per micro-batch.

    The jobs also accept any other stream with the same schema.
    """
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.schema(schema.FEED).options(**options).parquet(folder)


def missing_key_reason() -> Column:
    """Return the quarantine reason for a message with no station or timestamp, otherwise null."""
    return when(~has_reading_key(), "no_key")


def missing_key_or_late_reason() -> Column:
    """Extend :func:`missing_key_reason` to late messages. Lateness ignores wall-clock time."""
    return missing_key_reason().when(
        col("received_at") > col("obsdate") + MAX_DELAY, "late"
    )


class FeedJob(StreamJob):
    """Pass each message to :meth:`apply` once, or quarantine it in ``set_aside`` with a reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.set_aside = BatchLog(spark, f"{folder}/set_aside", QUARANTINE_SCHEMA)
        self._received = f"{folder}/received"

    def reason_to_set_aside(self) -> Column | None:
        """Return the quarantine reason column, or ``None`` if the job accepts every message."""
        return missing_key_reason()

    @abstractmethod
    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Update the job's tables with messages not seen in any earlier batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        messages = self._first_deliveries(batch, batch_id)
        reason = self.reason_to_set_aside()
        if reason is not None:
            quarantined = messages.withColumn("reason", reason).filter(
                reason.isNotNull()
            )
            self.set_aside.append(quarantined, batch_id)
            messages = messages.filter(reason.isNull())
        self.apply(messages, batch_id)

    def _first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch, log the new messages by receipt date, and return them.

        Redeliveries keep the original ``received_at``, so only the batch's days are scanned.
        """
        with_day = batch.withColumn("day", period_partition_name("received_at", "day"))
        days = [day for (day,) in with_day.select("day").distinct().collect()]
        seen_ids = (
            self._logged(days).filter(col("batch") < batch_id).select("message_id")
        )
        deduped = with_day.dropDuplicates(["message_id"]).join(
            seen_ids, "message_id", "left_anti"
        )
        writer = deduped.withColumn("batch", lit(batch_id)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._received,
            mode="overwrite",
            partitionBy=["day", "batch"],
            compression="zstd",
        )
        return (
            self._logged(days)
            .filter(col("batch") == batch_id)
            .select(*schema.FEED.names)
        )

    def _logged(self, days: list[str]) -> DataFrame:
        partition_paths = (f"{self._received}/day={day}" for day in days)
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        return read_folders(
            self.spark, existing_paths, _RECEIVED_SCHEMA, basePath=self._received
        )
