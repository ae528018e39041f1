"""Tests that estimates stay within their error bounds and samples are unbiased and deterministic."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, when

from airloom import schema
from airloom.guidelines import QUANTILE_PROBABILITIES, LEVELS
from airloom.operators.sampling import sample_per_group
from airloom.plans.queries import approx_quantile_labels, approx_station_quantiles
from airloom.quality import coverage, records
from airloom.quality.queries import approx_network_coverage
from airloom.reports.areas import PERCENTILES, estimate_yearly_percentiles
from airloom.reports.queries import approx_area_percentiles
from airloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    load_finite_readings,
    load_station_prefectures,
)


@pytest.fixture(params=["awkward_dir", "network_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_quantile_bounds(values, probability):
    """Return the lowest and highest values within 1% rank error of a quantile."""
    sorted_values, n = np.sort(values), len(values)
    ranks = (
        math.floor((probability - 0.01) * n),
        math.ceil((probability + 0.01) * n) + 1,
    )
    return [sorted_values[min(max(rank, 1), n) - 1] for rank in ranks]


def assert_within_rank_error(row, values, probabilities):
    assert row.n == len(values)
    for name, probability in probabilities.items():
        low, high = get_quantile_bounds(values, probability)
        assert low <= row[name] <= high


def test_approx_station_quantiles_are_within_rank_error(spark, data_dir):
    values = (
        load_finite_readings(data_dir)
        .melt("stationid", schema.RELATIVE_MEASURES)
        .dropna()
    )
    groups = values.groupby(["stationid", "variable"])["value"]
    actual = approx_station_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        assert_within_rank_error(row, groups.get_group(row[:2]), QUANTILE_PROBABILITIES)


def test_approx_labels_differ_only_near_cut_points(spark, data_dir):
    actual = approx_quantile_labels(spark, data_dir).toArrow().to_pandas()
    assert len(actual) == len(load_finite_readings(data_dir))
    for name in schema.RELATIVE_MEASURES:
        is_valid = actual.stationid.notna() & np.isfinite(actual[name])
        assert (actual[f"{name}_label"].notna() == is_valid).all()
        for _, station in actual[is_valid].groupby("stationid"):
            values = station[name].values
            levels = station[f"{name}_label"].map(LEVELS.index).values
            for level, probability in enumerate(QUANTILE_PROBABILITIES.values()):
                low, high = get_quantile_bounds(values, probability)
                assert (values[levels <= level] <= high).all()
                assert (values[levels > level] > low).all()


def test_area_percentiles_can_be_computed_from_saved_sketches(
    spark, data_dir, tmp_path
):
    values = load_finite_readings(data_dir).dropna(subset=["obsdate", "pm25"])
    prefectures = load_station_prefectures(data_dir)
    groups = {}
    for stationid, year, pm25 in zip(
        values.stationid, values.obsdate.dt.year, values.pm25
    ):
        for key in (
            ("prefecture", prefectures.get(stationid), year),
            ("network", None, year),
        ):
            groups.setdefault(key, []).append(pm25)

    direct_df = approx_area_percentiles(spark, data_dir, f"{tmp_path}/sketches")
    for percentiles_df in (
        direct_df,
        estimate_yearly_percentiles(spark.read.parquet(f"{tmp_path}/sketches")),
    ):
        actual = percentiles_df.collect()
        assert len(actual) == len(groups)
        for row in actual:
            assert_within_rank_error(row, groups[row[:3]], PERCENTILES)


def test_approx_network_coverage_is_within_tolerance(spark, data_dir):
    values = load_finite_readings(data_dir).melt(["stationid", "obsdate"]).dropna()
    values = values.assign(
        hour=values.obsdate.dt.floor("h"), year=values.obsdate.dt.year
    )
    groups = pd.concat([values, values.assign(year=0)]).groupby(["variable", "year"])
    actual = approx_network_coverage(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group = groups.get_group((row.measure, row.year or 0))
        station_hours = len(group.drop_duplicates(["stationid", "hour"]))
        assert (row.readings, row.station_count) == (
            len(group),
            group.stationid.nunique(),
        )
        assert row.station_hours == pytest.approx(station_hours, rel=0.05)


def test_coverage_estimates_ignore_duplicates_and_row_order(spark, network_dir):
    readings_df = read_table(spark, network_dir, "observations")
    duplicated_df = readings_df.union(readings_df).repartition(5)
    estimates = (
        coverage.approx_network_coverage(df).drop("readings")
        for df in (readings_df, duplicated_df)
    )
    assert_same_rows(*estimates)


def test_sample_is_deterministic_and_unbiased_over_time(spark, data_dir):
    readings_df = read_table(spark, data_dir, "observations")
    sample_df = records.spot_check_sample(readings_df)
    assert_same_rows(sample_df, records.spot_check_sample(readings_df.repartition(5)))
    assert sample_df.select(readings_df.columns).exceptAll(readings_df).isEmpty()

    readings_pdf = load_finite_readings(data_dir).fillna(
        {"obsdate": pd.Timestamp(1900, 1, 1)}
    )
    times = dict(list(readings_pdf.groupby("stationid").obsdate))
    sample_pdf = (
        sample_df.toArrow().to_pandas().fillna({"obsdate": pd.Timestamp(1900, 1, 1)})
    )
    draw_numbers = sample_pdf.groupby(["stationid", "readings"]).draw_no
    assert {key: sorted(group) for key, group in draw_numbers} == {
        (key, len(group)): list(range(1, min(len(group), 20) + 1))
        for key, group in times.items()
    }
    ranks = [
        ((times[stationid] < time).mean() + (times[stationid] <= time).mean()) / 2
        for stationid, time in zip(sample_pdf.stationid, sample_pdf.obsdate)
    ]
    assert np.mean(ranks) == pytest.approx(0.5, abs=1.5 / math.sqrt(len(ranks)))


def test_duplicate_and_distinct_rows_are_sampled_at_same_rate(spark):
    index_in_group = col("id") % 100
    value = when(index_in_group >= 60, index_in_group).alias("value")
    df = spark.range(100_000).select(floor(col("id") / 100).alias("group"), value)
    sampled_rows = sample_per_group(df, ["group"], 10).collect()
    duplicates_by_group = Counter(
        row.group for row in sampled_rows if row.value is None
    )
    counts = [duplicates_by_group[group] for group in range(1000)]
    # Hypergeometric: ten draws without replacement from 60 duplicates and 40 distinct rows.
    assert np.mean(counts) == pytest.approx(6, abs=0.15)
    assert np.var(counts) == pytest.approx(10 * 0.6 * 0.4 * 90 / 99, rel=0.15)
