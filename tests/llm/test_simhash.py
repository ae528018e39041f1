"""Tests for SimHash fingerprints and groups against a Python reference and all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from airloom.llm.byte_index import find_close_pairs, link_fingerprints
from airloom.llm.simhash import drop_near_duplicates, group_near_duplicates
from airloom.operators.joins import BROADCAST_SETTING
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    table,
    split_words,
)


def compute_reference_simhash(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def all_close_pairs(fingerprints, max_distance):
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    return np.argwhere(np.triu(distances <= max_distance, 1))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def make_clustered_fingerprints():
    """Generate random walks of a few bits per step, a dense cluster, and single-byte variants."""
    rng = np.random.default_rng(0)

    def make_masks(*shape):
        return np.bitwise_xor.reduce(1 << rng.integers(0, 64, shape), axis=-1)

    steps = np.where(
        rng.random((30, 20)) < 0.7, make_masks(30, 20, 3), make_masks(30, 20, 4)
    )
    walks = make_masks(30, 1, 99) ^ np.bitwise_xor.accumulate(steps, axis=1)
    return np.unique(
        np.concatenate([walks.ravel(), -1 ^ make_masks(400, 3), np.arange(256) << 56])
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 7])
def test_close_pairs_match_brute_force(max_distance):
    fingerprints = make_clustered_fingerprints()
    batches = find_close_pairs(fingerprints, np.zeros_like(fingerprints), max_distance)
    actual = np.concatenate([np.column_stack(batch) for batch in batches])
    assert actual.tolist() == all_close_pairs(fingerprints, max_distance).tolist()


@pytest.mark.parametrize("max_shard", [200, 10_000])
def test_splitting_oversized_shards_preserves_components(spark, max_shard):
    fingerprints = make_clustered_fingerprints()
    df = table(spark, zip(fingerprints.tolist()), "fingerprint long")
    edges = link_fingerprints(df, 3, max_shard).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, fingerprints[all_close_pairs(fingerprints, 3)]
    )


@pytest.mark.parametrize("broadcast", [10**8, -1])
def test_groups_match_brute_force(spark, configure, broadcast):
    configure({BROADCAST_SETTING: str(broadcast)})
    near_duplicates = [make_random_text(i % 4, 900)[3 * i :] for i in range(120)]
    rows = [*make_edge_case_rows(), *zip(range(400, 0, -3), near_duplicates)]
    fingerprints = np.array(
        [compute_reference_simhash(text) for _, text in rows], np.uint64
    ).view(np.int64)
    groups = find_connected_components(
        range(len(rows)), all_close_pairs(fingerprints, 3)
    )
    assert max(len(set(fingerprints[list(group)])) for group in groups.values()) > 5

    def make_expected_row(i):
        ids = {rows[member][0] for member in groups[i]} - {None}
        return rows[i][0], fingerprints[i], min(ids, default=None), len(groups[i])

    actual = group_near_duplicates(make_documents_df(spark, rows))
    actual = actual.select(
        "doc_id", "fingerprint", "component_id", "group_size"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        map(make_expected_row, range(len(rows)))
    )


def test_keeps_one_row_per_group(spark):
    text = make_random_text(1, 300)
    other_text = make_random_text(2, 300)
    unique_rows = [
        (2, text),
        (7, other_text),
        (8, None),
        (None, "alone"),
        (2, "the same id"),
    ]
    duplicate_rows = [
        (2, text),
        (None, text),
        (5, text.upper()),
        (9, " "),
        *enumerate([other_text] * 2000, 10),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, unique_rows + duplicate_rows)
    )
    assert Counter(deduplicated_df.collect()) == Counter(
        make_documents_df(spark, unique_rows).collect()
    )
    assert deduplicated_df.columns == make_documents_df(spark, []).columns


def test_handles_empty_input_and_null_text(spark):
    for rows in ([], [(1, None)]):
        assert [
            row[:2]
            for row in drop_near_duplicates(make_documents_df(spark, rows)).collect()
        ] == rows
