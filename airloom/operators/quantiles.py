"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. This module
counts equal values before the shuffle, which reduces sensor readings to a small histogram, and
derives ranks from its cumulative sums. Groups that still have too many distinct values are
range-partitioned and ranked across multiple tasks.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from airloom.operators.joins import join_on
from airloom.sources.scratch import materialize, materialize_with_metrics

# Maximum number of distinct values per group to rank in a single task.
VALUES_PER_TASK = 500_000
# Number of hash buckets per task's worth of values when checking for oversized groups.
_BUCKETS_PER_TASK = 16


def histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences (``weight``) of each ``value`` per group. Null is kept with weight 0."""
    return df.groupBy(*keys, "value").agg(count("value").alias("weight"))


class Distribution:
    """A materialized histogram of ``keys``, ``value`` and ``weight`` for computing quantiles.

    ``rows`` holds the histogram. A value may appear in several rows of its group if additional
    columns distinguish them.
    """

    def __init__(
        self,
        histogram_df: DataFrame,
        keys: Sequence[str],
        values_per_task: int = VALUES_PER_TASK,
    ):
        self.keys = list(keys)
        self.rows, metrics = materialize_with_metrics(histogram_df)
        self._size = metrics["rows"]
        self._values_per_task = values_per_task

    def quantiles(
        self, probabilities: Sequence[float], *aggregates: Column
    ) -> DataFrame:
        """Return one row per group with its total weight ``n`` and a ``quantiles`` array.

        The quantile at ``p`` is the value at position ``p * (n - 1)`` in ascending order, with NaN
        sorted last. The array is null for a group without values. Additional ``aggregates`` over
        ``value`` and ``weight`` are computed in the same pass.
        """
        if not all(0 <= probability <= 1 for probability in probabilities):
            raise ValueError(
                f"probabilities lie between 0 and 1, unlike {probabilities}"
            )
        quantile_array = array(
            *(_interpolate_quantile(Fraction(str(p))) for p in probabilities)
        )
        return (
            self._ranked()
            .groupBy(*self.keys, "n")
            .agg(when(col("n") > 0, quantile_array).alias("quantiles"), *aggregates)
        )

    def _ranked(self) -> DataFrame:
        """Add the group's total weight ``n`` and the inclusive cumulative weight ``_through``."""
        if not self._may_have_crowded_group():
            cumulative_weight, total_weight = _cumulative_weights(self.keys, "value")
            return self.rows.withColumns(
                {"_through": cumulative_weight, "n": total_weight}
            )

        # Range boundaries are sampled, so materialize the slices before reading them twice.
        num_partitions = ceil(2 * self._size / self._values_per_task)
        sort_columns = dict.fromkeys([*self.keys, "value", *self.rows.columns])
        partitioned_df = self.rows.repartitionByRange(num_partitions, *sort_columns)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        slice_keys = [*self.keys, "_slice"]
        slice_totals = sliced_df.groupBy(*slice_keys).agg(
            F.sum("weight").alias("weight")
        )
        cumulative_weight, total_weight = _cumulative_weights(self.keys, "_slice")
        preceding_weight = (cumulative_weight - col("weight")).alias("_before")
        offsets = slice_totals.select(
            *slice_keys, preceding_weight, total_weight.alias("n")
        )
        slice_cumulative_weight, _ = _cumulative_weights(slice_keys, "value")
        joined_df = join_on(
            sliced_df, offsets, slice_keys, "inner", null_safe=self.keys
        )
        return joined_df.withColumn(
            "_through", col("_before") + slice_cumulative_weight
        )

    def _may_have_crowded_group(self) -> bool:
        """Check for oversized groups, using hash bucket sizes as an upper bound on group size.

        A group's values span all files, so counting by group would shuffle nearly a row per value.
        """
        if self._size <= self._values_per_task:
            return False
        num_buckets = ceil(_BUCKETS_PER_TASK * self._size / self._values_per_task)
        bucket_sizes = self.rows.groupBy(
            pmod(xxhash64(struct(*self.keys)), num_buckets)
        ).count()
        return not bucket_sizes.filter(col("count") > self._values_per_task).isEmpty()


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute :meth:`Distribution.quantiles` for the ``value`` column, ignoring nulls."""
    return Distribution(histogram(df, keys), keys).quantiles(probabilities)


def _cumulative_weights(keys: Sequence[str], sort_column: str) -> tuple[Column, Column]:
    """Return the inclusive cumulative weight and total weight per group, using a single sort."""
    window = Window.partitionBy(*keys).orderBy(sort_column)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum("weight").over(running_window), F.sum("weight").over(full_window)


def _interpolate_quantile(probability: Fraction) -> Column:
    """Build an aggregate expression that interpolates one quantile from ranked rows.

    Positions are scaled to integers so that floating-point error cannot shift a position that
    falls exactly on a value.
    """
    numerator, scale = probability.limit_denominator(100_000).as_integer_ratio()
    position = (col("n") - 1) * numerator
    cumulative_weight = col("_through") * scale
    lower = F.min(when(cumulative_weight > position, col("value")))
    upper = F.min(when(cumulative_weight - scale >= position, col("value")))
    fraction = pmod(position, scale) / scale
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
