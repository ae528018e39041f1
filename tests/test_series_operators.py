"""Tests for rolling means, quantiles, runs and gaps, checked against brute-force implementations."""

import math
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airloom import schema
from airloom.functions.clock import HOUR
from airloom.operators.quantiles import Distribution, exact_quantiles, histogram
from airloom.operators.spans import find_gaps, find_runs, merge_intervals
from airloom.operators.windows import TrailingWindow, with_window_means
from tests.support import INF, NAN, timestamp_at, make_df, readings

VALUES_SCHEMA = schema.table(key=schema.TEXT, value=schema.DOUBLE)


def collect_rolling_means(spark, rows, hours=8, closed=True):
    window = TrailingWindow({"trailing": col("co")}, hours, closed)
    means_df = with_window_means(
        readings(spark, rows), *schema.READING_KEY, window, {"daily": col("co")}
    )
    return means_df.orderBy("obsdate").collect()


@pytest.mark.parametrize("hours, closed", [(8, True), (24, False), (100, True)])
def test_skew_handling_does_not_change_window_means(spark, monkeypatch, hours, closed):
    rng = Random(1)
    timestamps = [
        None,
        *(timestamp_at(half_hours / 2) for half_hours in range(-100, 700)),
    ]
    rows = [
        {
            "stationid": rng.choice(["A", "A", None]),
            "obsdate": timestamp,
            "co": rng.randint(0, 9),
        }
        for timestamp in rng.choices(timestamps, k=600) + [None] * 200
    ]
    expected = collect_rolling_means(spark, rows, hours, closed)
    monkeypatch.setattr("airloom.operators.windows.MAX_SLAB_ROWS", 100)
    assert Counter(collect_rolling_means(spark, rows, hours, closed)) == Counter(
        expected
    )


def test_rolling_mean_uses_time_based_window(spark):
    series = [(0, 10), (1, None), (8, 30), (9, 50), (9, 70), (20, None)]
    rows = collect_rolling_means(
        spark, [{"obsdate": timestamp_at(hour), "co": co} for hour, co in series]
    )
    assert [row.trailing for row in rows] == [10, 10, 20, 50, 50, None]
    assert {row.daily for row in rows} == {40}


def test_spike_or_nan_does_not_affect_means_after_leaving_window(spark):
    series = [(0, 1e300), (1, NAN), (7, 0.25), (9, 0.5), (10, 0.75)]
    rows = collect_rolling_means(
        spark, [{"obsdate": timestamp_at(hour), "co": co} for hour, co in series]
    )
    assert [math.isnan(row.trailing) for row in rows] == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert rows[-1].trailing == 0.5


READING_STRATEGY = st.fixed_dictionaries(
    {
        "stationid": st.sampled_from(["A", None]),
        "obsdate": st.none()
        | st.integers(-40, 80).map(lambda half_hours: timestamp_at(half_hours / 2)),
        "co": st.none() | st.integers(-5, 100),
    }
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(READING_STRATEGY, min_size=60, max_size=120),
    hours=st.sampled_from([1, 5, 8, 24, 30]),
    closed=st.booleans(),
)
def test_window_means_match_brute_force(spark, rows, hours, closed):
    def is_in_window(other_time, current_time):
        if None in (other_time, current_time):
            return other_time == current_time
        window_start = current_time - hours * HOUR
        return window_start < other_time <= current_time or (
            closed and other_time == window_start
        )

    def is_same_day(other_time, current_time):
        return (other_time and other_time.date()) == (
            current_time and current_time.date()
        )

    def compute_mean(row, time_predicate):
        values = [
            other_row["co"]
            for other_row in rows
            if other_row["stationid"] == row.stationid and other_row["co"] is not None
            if time_predicate(other_row["obsdate"], row.obsdate)
        ]
        return sum(values) / len(values) if values else None

    actual = collect_rolling_means(spark, rows, hours, closed)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.trailing, row.daily) == (
            compute_mean(row, is_in_window),
            compute_mean(row, is_same_day),
        )


def test_quantiles_handle_edge_cases(spark):
    groups = {
        "plain": ([1, 2, 3, 4, 5, None], [1.8, 2.6, 3.4, 4.2]),
        "constant": ([0.1] * 7, [0.1] * 4),
        "on a value": ([0, 1, 2, 3, 4, NAN], [1, 2, 3, 4]),
        "towards nan": ([1, 2, NAN], [1.4, 1.8, NAN, NAN]),
        "infinite": ([-INF, 0, 0, INF], [-INF, 0, 0, INF]),
        "empty": ([None], None),
    }
    rows = [
        {"key": key, "value": value}
        for key, (values, _) in groups.items()
        for value in values
    ]
    actual = exact_quantiles(
        make_df(spark, VALUES_SCHEMA, rows), ["key"], [0.2, 0.4, 0.6, 0.8]
    ).collect()
    quantiles = {row.key: row.quantiles for row in actual}
    assert quantiles == {
        key: pytest.approx(expected, nan_ok=True)
        for key, (_, expected) in groups.items()
    }
    assert quantiles["constant"] == [0.1] * 4


@pytest.mark.parametrize("values_per_task", [300, 1_000_000])
def test_quantiles_are_exact_regardless_of_partitioning(spark, values_per_task):
    rng = Random(1)
    groups = {
        "busy": [rng.gauss(0, 1) for _ in range(3000)],
        "tied": [rng.choice([0.0, 0.0, rng.random()]) for _ in range(1500)],
        None: [rng.random() for _ in range(7)],
    }
    rows = [
        {"key": key, "value": value} for key in groups for value in [*groups[key], None]
    ]
    histogram_df = histogram(make_df(spark, VALUES_SCHEMA, rows), ["key"])
    probabilities = [0, 0.2, 0.5, 0.98, 1]
    actual = (
        Distribution(histogram_df, ["key"], values_per_task)
        .quantiles(probabilities)
        .collect()
    )
    assert {row.key: (row.n, row.quantiles) for row in actual} == {
        key: (
            len(values),
            pytest.approx(np.quantile(values, probabilities).tolist(), abs=1e-12),
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("block_hours", [1, 7, 720])
def test_runs_and_gaps_span_block_boundaries(spark, block_hours):
    hours = sorted({*Random(2).sample(range(300), 120), *range(100, 140)})
    df = readings(spark, ({"obsdate": timestamp_at(hour), "co": 1} for hour in hours))
    expected_gaps = [(start, end) for start, end in pairwise(hours) if end - start > 2]
    run_bounds = [
        hours[0],
        *(bound for gap in expected_gaps for bound in gap),
        hours[-1],
    ]
    expected_runs = [
        (
            timestamp_at(start),
            timestamp_at(end),
            sum(start <= hour <= end for hour in hours),
        )
        for start, end in zip(run_bounds[::2], run_bounds[1::2])
        if end - start >= 3
    ]

    common_args = (df, ["stationid"], "obsdate", 2 * HOUR)
    result_df = find_runs(
        *common_args, {"co": F.sum("co")}, min_length=3 * HOUR, block_hours=block_hours
    )
    assert sorted(row[1:] for row in result_df.collect()) == expected_runs
    result_df = find_gaps(*common_args, block_hours=block_hours)
    assert sorted(row[1:] for row in result_df.collect()) == [
        (timestamp_at(a), timestamp_at(b)) for a, b in expected_gaps
    ]


def test_merge_intervals_combines_nested_and_touching_intervals(spark):
    interval_schema = schema.table(
        key=schema.TEXT, first=schema.TIMESTAMP_NTZ, last=schema.TIMESTAMP_NTZ
    )
    intervals = [(0, 1), (0, 10), (2, 3), (8, 9), (10, 11), (12, 12)]
    df = make_df(
        spark,
        interval_schema,
        ({"first": timestamp_at(a), "last": timestamp_at(b)} for a, b in intervals),
    )
    merged = merge_intervals(df, ["key"], timedelta(0)).collect()
    assert sorted(row[1:] for row in merged) == [
        (timestamp_at(0), timestamp_at(11)),
        (timestamp_at(12), timestamp_at(12)),
    ]
