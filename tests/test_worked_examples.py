"""Test quality checks and reports on small inputs against hand-calculated results."""

from datetime import date, datetime

import pytest

from airloom import schema
from airloom.quality import coverage
from airloom.reports import compliance, time_patterns, weather
from airloom.spatial import clusters, grid
from tests.support import NAN, timestamp_at, make_df, readings


def make_series_df(spark, measure, values):
    """Build a DataFrame of readings for one measure from (hour, value) pairs."""
    return readings(
        spark,
        ({"obsdate": timestamp_at(hour), measure: value} for hour, value in values),
    )


def make_stations_df(spark, **latitudes):
    rows = (
        {"stationid": station_id, "lat": lat, "lon": 0.0}
        for station_id, lat in latitudes.items()
    )
    return make_df(spark, schema.STATIONS, rows)


def collect_sorted_rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_annual_guideline_report(spark):
    rows = [
        {"obsdate": datetime(2023, 12, 31, 20), "co": 40},
        {"obsdate": datetime(2024, 1, 1, 4), "co": 10, "so2": 0.1, "pm25": 30},
        {"obsdate": datetime(2024, 1, 1, 5), "co": 0, "so2": 0.2, "pm25": 40},
        {"obsdate": datetime(2024, 1, 2), "so2": NAN, "pm25": 45},
    ]
    report_df = compliance.annual_guideline_report(readings(spark, rows))
    assert collect_sorted_rows(
        report_df, "year", "pollutant", "assessed", "exceedances", "max_value", "p98"
    ) == [
        (2023, "co", 1, 1, 40, 40),
        (2024, "co", 2, 1, 25, pytest.approx(24.6)),
        (2024, "pm25", 2, 1, 45, pytest.approx(44.8)),
        (2024, "so2", 2, 1, 0.2, pytest.approx(0.198)),
    ]


def test_oxidant_episodes(spark):
    values = [
        (22, 0.07),
        (23, 0.01),
        (23.5, 0.13),
        (24, 0.13),
        (25, 0.06),
        (26, 0.3),
        (28, 0.12),
    ]
    episodes_df = compliance.oxidant_episodes(make_series_df(spark, "ox", values))
    assert collect_sorted_rows(episodes_df, *episodes_df.columns[1:]) == [
        (
            timestamp_at(22),
            timestamp_at(24),
            3,
            0.13,
            timestamp_at(23),
            "slightly_unhealthy",
        ),
        (
            timestamp_at(26),
            timestamp_at(26),
            1,
            0.3,
            timestamp_at(26),
            "very_unhealthy",
        ),
        (timestamp_at(28), timestamp_at(28), 1, 0.12, timestamp_at(28), "moderate"),
    ]


def test_hourly_gap_fill(spark):
    values = [(0, 1), (0.5, 3), (2, NAN), (4, 10), (9, 5)]
    filled_df = coverage.hourly_gap_fill(make_series_df(spark, "pm25", values))
    assert collect_sorted_rows(filled_df, "hour_start", "pm25", "filled") == [
        (timestamp_at(0), 2, False),
        *((timestamp_at(hour), 2 + 2 * hour, True) for hour in (1, 2, 3)),
        (timestamp_at(4), 10, False),
        (timestamp_at(9), 5, False),
    ]


def test_station_trends(spark):
    # Ten month pairs have a slope of 1 per month; the five pairs with June have negative slopes.
    rows = [{"obsdate": datetime(2024, m, 9), "pm25": m, "ox": m} for m in range(1, 6)]
    rows += [{"obsdate": datetime(2024, 6, day), "pm25": day - 2} for day in (1, 3)]
    trends_df = time_patterns.station_trends(readings(spark, rows))
    assert trends_df.collect() == [("A", "pm25", 6, 12, 5)]


def test_wind_variability_labels(spark):
    # The circular variance of two directions separated by an angle is 1 - cos(angle / 2).
    angles = [360, 60, 90, 120, 180, 361, -1]
    values = [(24 * day, wd) for day, angle in enumerate(angles) for wd in (0, angle)]
    labels_df = weather.wind_variability_labels(make_series_df(spark, "wd", values))
    assert collect_sorted_rows(labels_df, "wd_variance", "readings", "wd_label") == [
        (0, 2, "safe"),
        (pytest.approx(1 - 3**0.5 / 2), 2, "moderate"),
        (pytest.approx(1 - 2**0.5 / 2), 2, "slightly_unhealthy"),
        (pytest.approx(0.5), 2, "unhealthy"),
        (pytest.approx(1), 2, "very_unhealthy"),
    ]


def test_daily_pm25_grid(spark):
    # At the equator, adjacent grid nodes are 11.1 km apart and diagonal ones are 15.7 km apart.
    values = (("A", 5), ("A", 15), ("B", 40))
    readings_df = readings(
        spark,
        ({"stationid": s, "obsdate": timestamp_at(0), "pm25": v} for s, v in values),
    )
    grid_df = grid.daily_grid(readings_df, make_stations_df(spark, A=0.0, B=0.2))
    only_a = [
        (lat, lon, 1, pytest.approx(10))
        for lat, lon in ((-1, 0), (0, -1), (0, 0), (0, 1))
    ]
    only_b = [
        (lat, lon, 1, pytest.approx(40))
        for lat, lon in ((2, -1), (2, 0), (2, 1), (3, 0))
    ]
    actual = collect_sorted_rows(
        grid_df, "lat_index", "lon_index", "station_count", "pm25"
    )
    assert actual == [*only_a, (1, 0, 2, pytest.approx(25)), *only_b]


def test_regional_pm25_events(spark):
    # B is 22 km from both A and C.
    daily_values = [
        ("C", 1, 50),
        ("B", 2, 36),
        ("A", 2, 99),
        ("A", 3, 35),
        ("A", 4, 40),
        ("C", 4, 40),
    ]
    rows = (
        {"stationid": s, "obsdate": datetime(2024, 5, d), "pm25": v}
        for s, d, v in daily_values
    )
    stations_df = make_stations_df(spark, A=0.0, B=0.2, C=0.4)
    events_df = clusters.regional_pm25_events(readings(spark, rows), stations_df)
    may_1, may_2, may_4 = (date(2024, 5, day) for day in (1, 2, 4))
    multi_station_event = (may_1, "C", may_2, 3)
    assert collect_sorted_rows(events_df.drop("pm25_daily_mean"), "*") == [
        ("A", may_2, *multi_station_event),
        ("A", may_4, may_4, "A", may_4, 1),
        ("B", may_2, *multi_station_event),
        ("C", may_1, *multi_station_event),
        ("C", may_4, may_4, "C", may_4, 1),
    ]
