"""Trailing and daily means of a time series, without sorting a whole series in one task.

A window partitioned by station would send all rows of the largest station to one task. Instead,
each series is split into slabs (time ranges of a few days), each with a copy of the preceding
lookback hours, so the means need only one shuffle. Lookup rows are co-partitioned with the slabs.

Spark recomputes a sliding frame for every row, which is too expensive for a skewed slab. Its rows
are pre-aggregated by timestamp and split into blocks as long as the window. A trailing window then
consists of a prefix of its own block and a suffix of the previous block, and both parts are
running sums. The cost is linear regardless of reading density, and since nothing is ever
subtracted, a NaN or an outlier affects only the means that include it.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airloom.functions.clock import (
    HOUR,
    HOURS_PER_DAY,
    time_bucket_index,
    to_calendar_date,
    to_epoch_hour,
)
from airloom.operators.joins import Lookup, salted_left_join
from airloom.operators.placement import (
    TASK_COLUMN,
    repartition_by_task,
    choose_task_count,
)
from airloom.sources.scratch import materialize_with_metrics

SLAB_DAYS = 4

# A slab with more rows than this is treated as skewed. Small tables use a lower threshold: a slab
# is skewed if it has more than half-hourly readings and exceeds its share of a task's rows.
MAX_SLAB_ROWS = 3000
_EXPECTED_SLAB_ROWS = 2 * HOURS_PER_DAY * SLAB_DAYS
_SLABS_PER_TASK = 4
# Consecutive slabs of a series are co-located in runs, with at least this many runs per task.
_RUNS_PER_TASK = 8


@dataclass(frozen=True)
class TrailingWindow:
    """A trailing window of ``hours``; ``values`` maps output names to the columns to average.

    The end of the window is always inclusive. The start is inclusive if ``closed`` is true.
    """

    values: Mapping[str, Column]
    hours: int
    closed: bool = True

    def __post_init__(self):
        if self.hours < 1:
            raise ValueError(
                f"a trailing span lasts at least one hour, not {self.hours}"
            )


def compute_window_means(
    rows: DataFrame,
    key: str,
    time: str,
    trailing: TrailingWindow,
    daily: Mapping[str, Column] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the ``trailing`` and ``daily`` means for each distinct key and timestamp.

    Null values are ignored. Null keys form one series, and rows of a series with a null timestamp
    are averaged only with each other. ``tasks`` optionally sets the partition count for the sort.
    """
    daily = daily or {}
    totals_df = _aggregate_by_timestamp(rows, key, time, trailing, daily).withColumns(
        {
            "_day": to_calendar_date(time),
            "_block": time_bucket_index(time, trailing.hours),
        }
    )
    block_window = Window.partitionBy(key, "_block")
    if daily and HOURS_PER_DAY % trailing.hours == 0:
        # When blocks divide a day evenly, the daily means need no extra shuffle or sort.
        day_keys = [key, "_day"]
        totals_df = (
            totals_df.repartition(tasks, *day_keys)
            if tasks
            else totals_df.repartition(*day_keys)
        )
        block_window = Window.partitionBy(*day_keys, "_block")
    elif tasks:
        totals_df = totals_df.repartition(tasks, key, "_block")
    since_block_start = block_window.orderBy(time).rowsBetween(
        Window.unboundedPreceding, 0
    )
    until_block_end = block_window.orderBy(desc(time)).rowsBetween(
        Window.unboundedPreceding, 0 if trailing.closed else -1
    )

    def sum_over_window(column: str) -> Column:
        current_sum = F.sum(column).over(since_block_start)
        previous_sum = F.sum(f"{column}_carried").over(until_block_end)
        return coalesce(current_sum + previous_sum, current_sum, previous_sum)

    def sum_over_day(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(key, "_day"))

    def build_means(
        names: Iterable[str], sum_fn: Callable[[str], Column]
    ) -> dict[str, Column]:
        return {
            name: try_divide(sum_fn(f"{name}_sum"), sum_fn(f"{name}_count"))
            for name in names
        }

    return (
        totals_df.withColumns(build_means(trailing.values, sum_over_window))
        .filter("_observed")
        .withColumns(build_means(daily, sum_over_day))
        .select(key, time, *trailing.values, *daily)
    )


def with_window_means(
    rows: DataFrame,
    key: str,
    time: str,
    trailing: TrailingWindow,
    daily: Mapping[str, Column] | None = None,
    lookup: Lookup | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add the means defined by :func:`compute_window_means` to every row.

    Each slab is emitted by one task in time order, so the output compresses well when written.
    Skewed slabs are spread across tasks, even if many of their rows share one timestamp.

    ``lookup`` is joined on ``key`` without reshuffling the rows, regardless of its size.
    ``bucket`` is a small integer derived from the key; if given, each task holds few buckets.
    """
    spark, daily = rows.sparkSession, daily or {}
    lookup_cols = lookup.rows.drop(key).columns if lookup else []
    slab_keys = [key, "_slab"]
    output_cols = [*rows.columns, *trailing.values, *daily, *lookup_cols]
    slabs_df = _assign_slabs(rows, time, trailing.hours)
    slab_sizes, metrics = materialize_with_metrics(
        slabs_df.groupBy(*slab_keys).agg(count("*").alias("_rows")),
        total=F.sum("_rows"),
        largest=F.max("_rows"),
    )
    total_rows = metrics["total"] or 1
    largest_slab_rows = metrics["largest"] or 1
    rows_per_task = total_rows / spark.sparkContext.defaultParallelism
    skew_threshold = min(
        max(rows_per_task / _SLABS_PER_TASK, _EXPECTED_SLAB_ROWS), MAX_SLAB_ROWS
    )
    unskewed_sizes = slab_sizes.filter(col("_rows") <= skew_threshold)
    tasks = choose_task_count(spark, total_rows)
    slabs_per_run = max(
        int(
            total_rows / tasks / _RUNS_PER_TASK / min(largest_slab_rows, skew_threshold)
        ),
        1,
    )
    run_index = F.hash(key) + coalesce(floor(col("_slab") / slabs_per_run), lit(0))
    first_task, task_count = (
        (0, tasks)
        if bucket is None
        else _get_bucket_task_range(unskewed_sizes, bucket, tasks)
    )
    task_id = (first_task + pmod(run_index, task_count)).cast("int")

    def compute_unskewed_means(df: DataFrame) -> DataFrame:
        means_df = _compute_slab_means(
            repartition_by_task(df, task_id, tasks), key, time, trailing, daily
        )
        if lookup:
            means_df = lookup.attach_in_tasks(
                means_df, unskewed_sizes.select(key, task_id.alias(TASK_COLUMN)), tasks
            )
        return means_df.select(*output_cols)

    if largest_slab_rows <= skew_threshold:
        return compute_unskewed_means(slabs_df)

    skew_lookup = Lookup(
        slab_sizes.filter(col("_rows") > skew_threshold), slab_keys, null_safe=True
    )
    flagged_df = skew_lookup.attach(slabs_df)
    skewed_df, skewed_metrics = materialize_with_metrics(
        flagged_df.filter(isnotnull("_rows")).withColumn("_series", struct(*slab_keys))
    )
    skewed_tasks = choose_task_count(spark, skewed_metrics["rows"])
    means_df = compute_window_means(
        skewed_df, "_series", time, trailing, daily, skewed_tasks
    )
    joined_df = salted_left_join(
        skewed_df.filter("_own"),
        means_df,
        ["_series", time],
        null_safe=[time],
        tasks=skewed_tasks,
    )
    if lookup:
        joined_df = lookup.narrowed_to(skew_lookup.rows).attach(
            joined_df, key_source=skewed_df
        )
    return compute_unskewed_means(flagged_df.filter(isnull("_rows"))).union(
        joined_df.select(*output_cols)
    )


def _get_bucket_task_range(
    slab_sizes: DataFrame, bucket: Column, tasks: int
) -> tuple[Column, Column]:
    """Return the first task and task count of a row's bucket, allocating tasks by row count."""
    bucket_rows = dict(slab_sizes.groupBy(bucket).agg(F.sum("_rows")).collect()) or {
        0: 1
    }
    row_offsets = [
        0,
        *accumulate(
            bucket_rows.get(bucket_id, 0) for bucket_id in range(max(bucket_rows) + 1)
        ),
    ]
    boundaries = [round(tasks * offset / row_offsets[-1]) for offset in row_offsets]
    first_tasks = [min(boundary, tasks - 1) for boundary in boundaries]
    task_counts = [max(end - start, 1) for start, end in pairwise(boundaries)]
    return get(lit(first_tasks), bucket.cast("int")), get(
        lit(task_counts), bucket.cast("int")
    )


def _assign_slabs(rows: DataFrame, time: str, hours: int) -> DataFrame:
    """Assign each row a ``_slab`` and copy lookback rows to the next slab with ``_own`` false."""
    slab_hours = HOURS_PER_DAY * max(SLAB_DAYS, -(-hours // HOURS_PER_DAY))
    slab_index = time_bucket_index(time, slab_hours)
    overlaps_next = pmod(to_epoch_hour(time), slab_hours) >= slab_hours - hours
    own_flags = when(overlaps_next, lit([True, False])).otherwise(lit([True]))
    exploded_df = rows.withColumn("_own", explode_outer(own_flags))
    return exploded_df.withColumn(
        "_slab", when(col("_own"), slab_index).otherwise(slab_index + 1)
    )


def _compute_slab_means(
    slabs_df: DataFrame,
    key: str,
    time: str,
    trailing: TrailingWindow,
    daily: Mapping[str, Column],
) -> DataFrame:
    # The leading hash lets Spark distinguish slabs by the 8-byte sort prefix alone.
    slab_keys = ["_hash", key, "_slab", TASK_COLUMN]
    lookback_micros = trailing.hours * HOUR // timedelta(microseconds=1) - (
        not trailing.closed
    )
    window_sql = (
        f"PARTITION BY _hash, `{key}`, _slab, {TASK_COLUMN} ORDER BY `{time}` "
        f"RANGE BETWEEN INTERVAL {lookback_micros} MICROSECONDS PRECEDING AND CURRENT ROW"
    )
    day_window = Window.partitionBy(*slab_keys, "_day")
    return (
        slabs_df.withColumn("_hash", xxhash64(key, "_slab"))
        .withColumns(dict(trailing.values))
        .withColumns(
            {
                name: expr(f"avg(`{name}`) OVER ({window_sql})")
                for name in trailing.values
            }
        )
        .filter("_own")
        .withColumn("_day", to_calendar_date(time))
        .withColumns(
            {name: avg(value).over(day_window) for name, value in daily.items()}
        )
    )


def _aggregate_by_timestamp(
    rows: DataFrame,
    key: str,
    time: str,
    trailing: TrailingWindow,
    daily: Mapping[str, Column],
) -> DataFrame:
    """Compute sums and counts per key and timestamp, plus those from one window length earlier."""
    values = {**trailing.values, **daily}
    is_carried = col("_carried")
    exploded_df = rows.select(
        key,
        time,
        *(value.alias(name) for name, value in values.items()),
        explode(lit([False, True])).alias("_carried"),
    ).filter(~is_carried | isnotnull(time))
    timestamp = when(is_carried, col(time) + timedelta(hours=trailing.hours)).otherwise(
        col(time)
    )

    aggregates = [bool_or(~is_carried).alias("_observed")]
    for names, condition, suffix in (
        (values, ~is_carried, ""),
        (trailing.values, is_carried, "_carried"),
    ):
        for name in names:
            value = when(condition, col(name))
            aggregates.append(F.sum(value).alias(f"{name}_sum{suffix}"))
            aggregates.append(count(value).alias(f"{name}_count{suffix}"))
    return exploded_df.groupBy(key, timestamp.alias(time)).agg(*aggregates)
