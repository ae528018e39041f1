"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import airloom
from airloom.llm.arrays import byte_view, split_balanced_ranges
from airloom.sources import files
from airloom.sources.scratch import new_scratch_path

ColumnBatch = dict[str, np.ndarray | pa.Array | list]

# Bytes of text that a task processes at a time. Intermediate arrays are about ten times as large.
SLICE_BYTES = 2 * 1024 * 1024

# Several copies of each batch are held off-heap, so Spark's 64 MB default is too large for
# long texts. This limit applies unless the session already configures one.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * 1024 * 1024


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the column dicts it yields to ``schema``."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(batches):
        with _release_memory_on_exit():
            for columns in func(batches):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of whole rows that hold about ``SLICE_BYTES`` of ``text``."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        with _release_memory_on_exit():
            return pa.Table.from_pydict(
                func(pa.concat_batches(group.to_batches())), arrow_schema
            )

    return df.groupBy(key).applyInArrow(process_group, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so a slice exceeds ``max_bytes`` by at most one text."""
    for batch in batches:
        _, offsets = byte_view(batch["text"])
        for start, stop in split_balanced_ranges(offsets, max_bytes):
            yield batch.slice(start, stop - start)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition small but expensive rows round-robin, as Spark cannot infer cost from size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release unused memory, so reused Python workers do not retain earlier tasks' peak usage.

    With Arrow on the same allocator as NumPy, one call returns all free memory to the OS.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors, unless it runs from an archive and so is already shipped."""
    package_dir = Path(airloom.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = new_scratch_path(spark, "package") + ".zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
