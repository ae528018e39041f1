"""Deterministic stratified sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from airloom.operators.joins import Lookup


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, numbered by ``draw_no``.

    Each row gets a pseudorandom sort key (an exponential arrival time) derived from its content and
    ``seed``, and the lowest are selected. The sample is therefore independent of input order and
    partitioning. Only the group keys and a row hash are ranked, and no task processes a whole
    group. The full rows are joined back afterwards.
    """
    if size < 1:
        raise ValueError(f"a sample holds at least one row, not {size}")
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(lit(seed), *df.columns, *(isnull(name) for name in df.columns))
    hashed_df = df.withColumn("_content", row_hash)
    row_keys = [*keys, "_content"]
    candidates = (
        hashed_df.groupBy(*row_keys)
        .agg(count("*").alias("_copies"))
        .withColumn("_copy", explode(sequence(lit(0), least("_copies", lit(size)) - 1)))
    )
    rank_window = Window.partitionBy(*keys).orderBy("_arrival", "_content", "_copy")
    draws = (
        candidates.withColumn("_arrival", _arrival_time())
        .withColumn("draw_no", row_number().over(rank_window))
        .filter(col("draw_no") <= size)
        .groupBy(*row_keys)
        .agg(sort_array(collect_list("draw_no")).alias("_draws"))
    )
    sampled_df = Lookup(draws, row_keys, null_safe=True).matching(hashed_df)
    return sampled_df.distinct().select(*df.columns, explode("_draws").alias("draw_no"))


def _arrival_time() -> Column:
    """Return the sort key for the duplicate at index ``_copy`` among ``_copies`` identical rows.

    Duplicates are separate candidates, but only those with the lowest sort keys can be sampled.
    These are exponential order statistics and can be generated directly: with ``k`` duplicates
    remaining, the next interarrival time is an exponential variate divided by ``k``.
    """

    def draw_interarrival_time(index: Column) -> Column:
        random_bits = shiftrightunsigned(xxhash64("_content", index), 11)
        return -log((random_bits + 0.5) / 2**53) / (col("_copies") - index)

    indices = sequence(lit(0), col("_copy"))
    return aggregate(
        indices, lit(0.0), lambda acc, index: acc + draw_interarrival_time(index)
    )
