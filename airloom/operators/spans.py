"""Gaps-and-islands operators that find runs of nearby timestamps and the gaps between them.

Each time series is partitioned into time blocks that are processed independently. Only rows at
block boundaries, at most two per block, are merged afterwards.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, when

from airloom.functions.clock import time_bucket_index

BLOCK_HOURS = 720


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge each key's intervals (``first`` to ``last``) that overlap or are within ``max_gap``.

    ``aggregates`` are computed over each set of merged intervals. All intervals for a key are
    sorted in one partition, so use :func:`find_runs` for raw timestamps.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(
        previous_max_end.isNull() | (col("first") > previous_max_end + max_gap),
        col("first"),
    )
    return (
        intervals.withColumn("_opens", run_start)
        .withColumn("_first", F.max("_opens").over(window))
        .groupBy(*keys, col("_first").alias("first"))
        .agg(
            F.max("last").alias("last"),
            *(expr.alias(name) for name, expr in (aggregates or {}).items()),
        )
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    max_gap: timedelta,
    aggregates: Mapping[str, Column] | None = None,
    *,
    min_length: timedelta = timedelta(0),
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Find each key's maximal runs (``first`` to ``last``) with no gap longer than ``max_gap``.

    Each entry in ``aggregates`` must aggregate the column of the same name and be safe to reapply
    to partial results, like sum, min or max. Runs shorter than ``min_length`` are dropped.
    """
    block_keys = [*keys, "_block"]
    intervals = df.withColumns(
        {
            "first": col(time_column),
            "last": col(time_column),
            "_block": time_bucket_index(time_column, block_hours),
        }
    )
    first, last = col("first"), col("last")
    is_within_block = time_bucket_index(
        first - max_gap, block_hours
    ) == time_bucket_index(last + max_gap, block_hours)
    meets_min_length = last >= first + min_length
    partial_runs = (
        merge_intervals(intervals, block_keys, max_gap, aggregates)
        .withColumn("_block", when(is_within_block, col("_block")))
        .filter(isnull("_block") | meets_min_length)
    )
    return (
        merge_intervals(partial_runs, block_keys, max_gap, aggregates)
        .filter(meets_min_length)
        .drop("_block")
    )


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    max_gap: timedelta,
    *,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Find each key's consecutive timestamps (``before``, ``after``) over ``max_gap`` apart."""
    bucketed_df = df.withColumn("_block", time_bucket_index(time_column, block_hours))
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_column)
    within_block_pairs = bucketed_df.select(
        *keys,
        col(time_column).alias("before"),
        lead(time_column).over(block_window).alias("after"),
    )
    block_bounds = bucketed_df.groupBy(*keys, "_block").agg(
        F.min(time_column).alias("first"), F.max(time_column).alias("before")
    )
    next_block_start = lead("first").over(Window.partitionBy(*keys).orderBy("_block"))
    cross_block_pairs = block_bounds.select(
        *keys, "before", next_block_start.alias("after")
    )
    return within_block_pairs.unionByName(cross_block_pairs).filter(
        col("after") > col("before") + max_gap
    )
