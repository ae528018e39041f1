"""Repartitioning helpers that size shuffle partitions by row count.

Adaptive query execution sizes partitions by compressed bytes. Readings compress so well that such
a partition holds millions of rows, causing every sort and aggregation to spill to disk.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from airloom.sources.tables import count_rows

# Column holding each row's target partition ID.
TASK_COLUMN = "_task"

# Minimum, target and maximum rows per task. Smaller tasks are not worth the overhead.
MIN_TASK_ROWS = 1000
USUAL_TASK_ROWS = 400_000
MAX_TASK_ROWS = 2_000_000

# Above this many partitions, Spark defaults to a sort-based shuffle, which may spill.
_UNSORTED_SHUFFLE_TASKS = 200
_SAMPLED_PER_FREQUENT_VALUE = 200


def choose_task_count(spark: SparkSession, rows: int) -> int:
    """Choose a task count that keeps the cores busy and bounds rows per task at any input size."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS + 1)
    target_tasks = min(
        ceil(rows / USUAL_TASK_ROWS / parallelism) * parallelism,
        _UNSORTED_SHUFFLE_TASKS,
    )
    return max(parallelism, target_tasks, ceil(rows / MAX_TASK_ROWS))


def repartition_by_task(rows: DataFrame, partition_id: Column, tasks: int) -> DataFrame:
    """Repartition by ``partition_id``, storing it in ``TASK_COLUMN``.

    Downstream operations whose keys include ``TASK_COLUMN`` need no further shuffle.
    """
    return rows.withColumn(TASK_COLUMN, partition_id).repartitionById(
        tasks, TASK_COLUMN
    )


def split_by_group_size(
    rows: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into groups that fit in one partition and skewed groups.

    The former are repartitioned with :func:`repartition_by_task`. Skewed groups keep their
    partitioning, so that partial aggregation can reduce them before the shuffle.
    """
    key_hash = xxhash64(*keys)
    row_count = count_rows(rows)
    tasks = choose_task_count(rows.sparkSession, row_count)
    partition_id = pmod(key_hash, tasks).cast("int")
    is_hot = (
        key_hash.isin(hot_keys)
        if (hot_keys := find_skewed_values(rows, key_hash, row_count, tasks))
        else lit(False)
    )
    return repartition_by_task(rows.filter(~is_hot), partition_id, tasks), rows.filter(
        is_hot
    ).withColumn(TASK_COLUMN, partition_id)


def find_frequent_values(rows: DataFrame, value: Column, threshold: float) -> list:
    """Estimate which values occur in more than ``threshold`` rows, for query planning.

    A sample is counted with a grouped aggregation, which distributes the values across tasks. At
    most about row count / ``threshold`` values are collected to the driver.
    """
    fraction = _SAMPLED_PER_FREQUENT_VALUE / max(threshold, _SAMPLED_PER_FREQUENT_VALUE)
    counts = rows.sample(fraction, seed=0).groupBy(value.alias("value")).count()
    return [
        row.value
        for row in counts.filter(col("count") > threshold * fraction).collect()
    ]


def find_skewed_values(rows: DataFrame, value: Column, total: int, tasks: int) -> list:
    """Find values that would fill over half an average partition of ``total / tasks`` rows."""
    return find_frequent_values(rows, value, max(total / tasks / 2, MIN_TASK_ROWS))
