"""Launch a streaming job by name on an input folder."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from airloom.sources.tables import read_tables
from airloom.streaming.conversion import ObservationConversion, stream_csv_files
from airloom.streaming.feed import stream_feed
from airloom.streaming.health import StationOutages, StationStatus
from airloom.streaming.labelling import LiveLabels
from airloom.streaming.monitoring import OxidantAlerts, PrefectureHourlyStats
from airloom.streaming.readings import CurrentReadings, DailyMeans, RollingCo

StreamName = Literal[
    "convert",
    "readings",
    "labels",
    "co",
    "daily",
    "prefectures",
    "alerts",
    "status",
    "silences",
]

# Stream name -> (job class, source reader, required tables from the data directory).
STREAMS = {
    "convert": (ObservationConversion, stream_csv_files, ()),
    "readings": (CurrentReadings, stream_feed, ()),
    "labels": (LiveLabels, stream_feed, ("observations", "stations", "holidays")),
    "co": (RollingCo, stream_feed, ()),
    "daily": (DailyMeans, stream_feed, ()),
    "prefectures": (PrefectureHourlyStats, stream_feed, ("stations",)),
    "alerts": (OxidantAlerts, stream_feed, ()),
    "status": (StationStatus, stream_feed, ()),
    "silences": (StationOutages, stream_feed, ()),
}


def run_stream(
    spark: SparkSession,
    name: StreamName,
    inbox: str,
    folder: str,
    data_dir: str | None = None,
    interval: str | None = None,
    max_files: int = 1000,
    delimiter: str = ",",
) -> DataFrame:
    """Start or resume a streaming job that reads from ``inbox`` and stores tables in ``folder``.

    The job triggers every ``interval`` (e.g. ``"5 minutes"``). Without one, it processes all
    available files and stops. Each micro-batch reads at most ``max_files`` files. ``delimiter``
    applies only to CSV conversion.
    """
    job_cls, read_stream, table_names = STREAMS[name]
    if table_names and data_dir is None:
        raise ValueError(
            f"the stream {name} needs a data folder with {', '.join(table_names)}"
        )
    job_kwargs = {"delimiter": delimiter} if job_cls is ObservationConversion else {}
    job = job_cls(
        spark, folder, *read_tables(spark, data_dir, *table_names), **job_kwargs
    )
    job.start(
        read_stream(spark, inbox, max_files=max_files), interval
    ).awaitTermination()
    return job.result()
