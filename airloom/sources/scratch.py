"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
the optimizer an actual size instead of an estimate.
"""

import tempfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from airloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local mode falls back to the system temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of the shared folder."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _run_folders:
        _run_folders[shared_folder] = files.make_temporary_folder(spark, shared_folder)
    return f"{_run_folders[shared_folder]}/{prefix}-{uuid4().hex}"


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the metrics observed during the write.

    The metrics always include ``rows``, the row count.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    observation = Observation()
    metric_columns = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    writer = rows.observe(observation, *metric_columns).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return materialize_with_metrics(rows)[0]
