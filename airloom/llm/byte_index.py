"""Link near-duplicate 64-bit fingerprints using an inverted byte index with count filtering.

Fingerprints within Hamming distance d have equal bytes in at least 8 - d positions. The index
has a posting list for each (position, byte). Scanning a fingerprint's lists counts the bytes it
shares with each candidate, and only pairs that reach the minimum are compared bit by bit.

In a corpus-wide index, each posting list would hold 1/256 of the corpus, so the index is sharded.
The bits are split into d + 1 blocks, and near-duplicates match in at least one. A shard holds the
fingerprints that match in a block. Oversized shards are split recursively on the bits that still
vary until all shards are within the size limit. Sharding introduces no false negatives.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from airloom.llm.arrays import lengths_to_offsets, split_balanced_ranges, concat_ranges
from airloom.llm.tasks import (
    ColumnBatch,
    map_batches,
    map_groups,
    get_shuffle_partitions,
)
from airloom.operators.joins import Lookup
from airloom.sources.scratch import materialize, materialize_with_metrics
from airloom.sources.tables import count_rows

MAX_SHARD_SIZE = 4096

_FINGERPRINT_BYTES = 8
_BIT_MASKS = 1 << np.arange(64)
_SHARD_KEY = ["mask", "value"]
_ENTRIES_PER_CALL = 200_000
_POSTINGS_PER_BATCH = 1_000_000


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, max_shard: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct near-duplicate ``fingerprint`` values.

    Each shard's pairs are reduced to a spanning forest, which preserves the connected components
    while producing few edges for dense clusters.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or max_shard < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 7, and max_shard at least 2^max_distance"
        )
    entries_df = _shard_fingerprints(fingerprints_df, max_distance + 1, max_shard)
    num_buckets = max(
        count_rows(entries_df) // _ENTRIES_PER_CALL,
        get_shuffle_partitions(entries_df.sparkSession),
    )

    def build_edges(batch: pa.RecordBatch) -> ColumnBatch:
        values = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy()
        roots = np.arange(len(values))
        for left, right in find_close_pairs(values, masks, max_distance):
            roots = _union_components(roots, left, right)
        is_non_root = values != values[roots]
        return {"a": values[is_non_root], "b": values[roots[is_non_root]]}

    bucket = pmod(xxhash64(*_SHARD_KEY), num_buckets).alias("call")
    return map_groups(
        entries_df.select("fingerprint", "mask", bucket),
        "call",
        build_edges,
        "a long, b long",
    )


def find_close_pairs(
    values: np.ndarray, masks: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for same-shard entries within the given Hamming distance."""
    num_entries = len(values)
    min_matches = _FINGERPRINT_BYTES - max_distance
    shard_ids = pd.factorize(masks)[0] * num_entries + pd.factorize(values & masks)[0]
    # Bytes common to a whole shard count as matches without a posting list scan. Cap them so
    # that a pair still has to match in at least one list.
    is_common = _to_byte_matrix(masks) == 0xFF
    is_common &= is_common.cumsum(axis=1) < min_matches
    common_counts = is_common.sum(axis=1)

    # For each byte position: the entries in posting list order, and the start and length of the
    # remainder of the list after each entry.
    postings, tail_starts, tail_lengths = np.zeros(
        (3, _FINGERPRINT_BYTES, num_entries), np.int64
    )
    for position, byte_values in enumerate(_to_byte_matrix(values).T):
        terms = shard_ids * 256 + byte_values
        order = postings[position] = np.argsort(terms, kind="stable")
        list_ends = np.searchsorted(terms[order], terms[order], "right")
        tail_starts[position, order] = np.arange(1, num_entries + 1)
        tail_lengths[position, order] = list_ends - np.arange(1, num_entries + 1)
    tail_lengths[is_common.T] = 0

    for start, stop in split_balanced_ranges(
        lengths_to_offsets(tail_lengths.sum(axis=0)), _POSTINGS_PER_BATCH
    ):
        probes = np.arange(start, stop)
        candidates = [
            np.repeat(probes * num_entries, lengths)
            + entry_ids[concat_ranges(starts, lengths)]
            for entry_ids, starts, lengths in zip(
                postings, tail_starts[:, probes], tail_lengths[:, probes]
            )
        ]
        pairs, match_counts = np.unique(np.concatenate(candidates), return_counts=True)
        left, right = np.divmod(
            pairs[match_counts + common_counts[pairs // num_entries] >= min_matches],
            num_entries,
        )
        is_close = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_close], right[is_close]


def _shard_fingerprints(
    fingerprints_df: DataFrame, num_blocks: int, max_shard: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and shard, keyed by ``mask`` and the masked ``value``."""

    def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            refined_masks = [
                _refine_masks(varying_mask, num_blocks)
                for varying_mask in batch["varying"].to_pylist()
            ]
            yield {
                "mask": batch["mask"],
                "value": batch["value"],
                "finer": refined_masks,
            }

    initial_masks = [
        int(block.sum()) for block in np.array_split(_BIT_MASKS, num_blocks)
    ]
    mask = explode(lit(initial_masks).cast("array<long>")).alias("mask")
    entries_df = fingerprints_df.select("fingerprint", mask)
    completed_dfs = []
    while True:
        entries_df = entries_df.withColumn(
            "value", col("fingerprint").bitwiseAND(col("mask"))
        )
        shard_stats_df = entries_df.groupBy(*_SHARD_KEY).agg(
            count("*").alias("size"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        oversized_df, metrics = materialize_with_metrics(
            shard_stats_df.where(col("size") > max_shard)
        )
        if not metrics["rows"]:
            return reduce(DataFrame.unionByName, completed_dfs, entries_df)
        splits_df = map_batches(
            oversized_df, split_shards, "mask long, value long, finer array<long>"
        )
        joined_df = Lookup(splits_df, _SHARD_KEY).attach(entries_df)
        completed_dfs.append(joined_df.where(isnull("finer")).drop("finer"))
        entries_df = joined_df.select("fingerprint", explode("finer").alias("mask"))
        entries_df = materialize(entries_df.distinct())


def _refine_masks(varying_mask: int, num_blocks: int) -> list[int]:
    """Return masks that each cover the shard's constant bits and one block of its varying bits."""
    bits = _BIT_MASKS[_BIT_MASKS & varying_mask != 0]
    return [
        int(bits[block::num_blocks].sum()) | ~varying_mask
        for block in range(num_blocks)
    ]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair's components (union-find) and return every entry's root (lowest index)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
