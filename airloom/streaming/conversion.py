"""Convert observation CSV files to Parquet as they arrive in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from airloom.plans import conversion
from airloom.sources.csv import FILE_LISTING_SCHEMA, scan_observation_cells
from airloom.streaming.base import BatchLog, StreamJob


def stream_csv_files(
    spark: SparkSession, folder: str, max_files: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each new file in ``folder``, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA)
    return reader.option("maxFilesPerTrigger", max_files).load(folder).select("path")


class ObservationConversion(StreamJob):
    """Append valid records to the typed table and quarantine invalid ones, exactly once.

    Files are read as in the batch conversion, so each may have its own header and large files
    are split across tasks. A file missing any of the 18 columns fails the stream.
    """

    def __init__(self, spark: SparkSession, folder: str, delimiter: str = ","):
        super().__init__(spark, folder)
        self.delimiter = delimiter
        self.accepted = BatchLog(
            spark, f"{folder}/observations", conversion.ACCEPTED_SCHEMA
        )
        self.rejected = BatchLog(
            spark, f"{folder}/rejected", conversion.REJECTED_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Escape glob metacharacters, since Spark readers treat paths as glob patterns.
        escaped_path = regexp_replace("path", r"[*?{}\[\]\\]", r"\\$0")
        paths = [path for (path,) in batch.select(escaped_path).collect()]
        cells = scan_observation_cells(self.spark, *paths, delimiter=self.delimiter)
        validated = conversion.validate_records(cells).persist()
        try:
            self.accepted.append(conversion.accepted_records(validated), batch_id)
            self.rejected.append(conversion.get_rejected_records(validated), batch_id)
        finally:
            validated.unpersist()

    def result(self) -> DataFrame:
        return self.accepted.read()
