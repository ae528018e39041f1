"""Frequent itemset mining over a small, fixed vocabulary of items.

Each basket is encoded as a 64-bit bitmask with one bit per item. Itemsets are mined level-wise,
with one scan per itemset size in which every task counts all candidates in its own partition
(Agrawal and Shafer, "Parallel mining of association rules", 1996). Only the counts are shuffled.
MLlib's FP-growth would instead send all baskets containing a given item to one task, which causes
skew here because an item appears in a fifth of the baskets.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    getbit,
    lit,
    map_from_arrays,
    try_element_at,
)

from airloom import schema
from airloom.sources.tables import create_local_table

MAX_ITEMS = 63


class Vocabulary:
    """Maps the possible values of categorical columns to ``name=value`` items, one bit each."""

    def __init__(self, values: Mapping[str, Sequence[str]]):
        self._values = values
        self.items = sorted(
            f"{name}={value}" for name in values for value in values[name]
        )
        if len(self.items) > MAX_ITEMS:
            raise ValueError(
                f"a basket holds {MAX_ITEMS} items at most, not {len(self.items)}"
            )

    def bits_of(self, name: str) -> list[int]:
        """Return the bitmask for each value of the given column."""
        return [
            1 << self.items.index(f"{name}={value}") for value in self._values[name]
        ]

    def basket(self) -> Column:
        """Encode a row as a basket bitmask, ignoring nulls and out-of-vocabulary values."""

        def encode_column(name: str) -> Column:
            masks = lit(self.bits_of(name)).cast("array<long>")
            mask_by_value = map_from_arrays(lit(list(self._values[name])), masks)
            return coalesce(try_element_at(mask_by_value, name), lit(0))

        return sum(encode_column(name) for name in self._values)

    def describe(self, basket: Column) -> Column:
        """Decode a basket into a comma-separated string of its items in ascending order."""
        basket_items = F.filter(
            lit(self.items), lambda _, index: getbit(basket, index) == 1
        )
        return array_join(basket_items, ",")


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return each non-empty itemset (``basket``) with a ``support`` of at least ``min_count`` rows.

    ``baskets`` is scanned once per itemset size, so it should be materialized. The number of
    candidates depends on the vocabulary and the relative minimum support, not on the row count.
    """
    support_by_mask: dict[int, int] = {}
    candidates = [(item,) for item in range(MAX_ITEMS)]
    while candidates:
        frequent = _count_support(baskets, candidates, max(min_count, 1))
        support_by_mask |= {
            sum(1 << item for item in items): count for items, count in frequent.items()
        }
        candidates = _generate_candidates(frequent)
    result_schema = schema.table(basket=schema.LONG, support=schema.LONG)
    return create_local_table(
        baskets.sparkSession, list(support_by_mask.items()), result_schema
    )


def _generate_candidates(frequent: Mapping[tuple, int]) -> list[tuple]:
    """Generate Apriori candidates: the (k + 1)-itemsets whose k-subsets are all frequent."""
    suffixes_by_prefix = defaultdict(list)
    for items in sorted(frequent):
        suffixes_by_prefix[items[:-1]].append(items[-1])
    candidates = (
        prefix + pair
        for prefix, suffixes in suffixes_by_prefix.items()
        for pair in combinations(suffixes, 2)
    )
    return [
        items
        for items in candidates
        if all(subset in frequent for subset in combinations(items, len(items) - 1))
    ]


def _count_support(
    baskets: DataFrame, candidates: list[tuple], min_count: int
) -> dict[tuple, int]:
    itemsets = np.array(candidates, dtype=np.uint8)

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(itemsets), dtype=np.int64)
        for batch in batches:
            # Build a row bitmap per item; intersecting them gives the rows containing an itemset.
            masks = np.pad(batch["basket"].to_numpy(), (0, -len(batch) % 64))
            flags = np.stack([masks & (1 << item) != 0 for item in range(MAX_ITEMS)])
            bitmaps = np.packbits(flags, axis=1).view(np.uint64)
            for start in range(0, len(itemsets), 1024):
                matches = np.bitwise_and.reduce(
                    bitmaps[itemsets[start : start + 1024]], axis=1
                )
                counts[start : start + 1024] += np.bitwise_count(matches).sum(
                    axis=1, dtype=np.int64
                )
        yield pd.DataFrame(
            {"candidate": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    support_df = (
        baskets.mapInPandas(count_partition, "candidate long, rows long")
        .groupBy("candidate")
        .agg(F.sum("rows").alias("support"))
        .where(col("support") >= min_count)
    )
    return {candidates[index]: support for index, support in support_df.collect()}
