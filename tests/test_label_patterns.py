"""Tests for frequent label sets, checked against brute-force subset enumeration."""

from itertools import combinations

import pytest

from airloom import schema
from airloom.reports import label_patterns
from tests.support import make_df


def enumerate_subsets(items):
    sizes = range(1, len(items) + 1)
    return [
        ",".join(subset)
        for size in sizes
        for subset in combinations(sorted(items), size)
    ]


def test_min_support_threshold_is_inclusive(spark):
    rows = [{"ox_label": "moderate", "ws_label": "very_unhealthy"}] * 7
    rows += [{"co_label": "unhealthy"}] * 6 + [{"no_label": "safe"}] * 686 + [{}]
    itemsets = label_patterns.frequent_label_sets(
        make_df(spark, schema.FEATURED, rows)
    ).collect()
    assert sorted(row[0] for row in itemsets) == sorted(
        enumerate_subsets(["ox=moderate", "ws=very_unhealthy"])
    )
