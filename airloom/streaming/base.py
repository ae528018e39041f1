"""Shared streaming components: job folder, checkpointing and idempotent micro-batch writes.

On restart, Spark replays the last micro-batch with the same id and rows. Every write here is
keyed by batch id, so replays are idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airloom.sources import files
from airloom.sources.tables import read_folders, write_parquet


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and all its tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"5 minutes"``).

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""


class BatchLog:
    """An append-only ZSTD Parquet table with one folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> int:
        """Write a micro-batch, overwriting any earlier attempt with the same batch id."""
        return write_parquet(
            df.select(*self.schema.names), f"{self.path}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read the rows from all micro-batches."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return read_folders(self.spark, paths, self.schema, recursiveFileLookup=True)
