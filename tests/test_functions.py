"""Tests for column expressions at and near their boundary values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airloom import schema
from airloom.functions import clock, labels, text
from airloom.functions.numeric import exceeds
from airloom.guidelines import DAILY_BOUNDS, LEVELS
from airloom.plans.geocoding import with_coordinates
from tests.support import INF, NAN, timestamp_at, make_df, readings


def evaluate_expression(spark, expression, values, data_type=schema.DOUBLE):
    """Evaluate the expression for each input value, supplied as column ``x``."""
    df = make_df(spark, schema.table(x=data_type), ({"x": value} for value in values))
    return [result for (result,) in df.select(expression).collect()]


def to_level_names(*level_numbers):
    return [number and LEVELS[number - 1] for number in level_numbers]


def test_ratio_label_upper_bounds_are_inclusive(spark):
    values = [None, -1, 20, 20.5, 40, 60, 80, 80.5, NAN, -INF]
    actual = evaluate_expression(spark, labels.ratio_label("x", 20.0), values)
    assert actual == to_level_names(None, 1, 1, 2, 2, 3, 4, 5, 5, 1)


def test_ratio_label_divides_before_comparing(spark):
    assert evaluate_expression(
        spark, labels.ratio_label("x", 0.1), [0.3, 3 * 0.1]
    ) == to_level_names(3, 4)


def test_mean_label_ignores_floating_point_error(spark):
    values = [None, 0.040000000000000015, 0.040000001, 0.06, 0.12, 0.18, 0.181, NAN]
    actual = evaluate_expression(
        spark, labels.mean_label("x", DAILY_BOUNDS["no2"]), values
    )
    assert actual == to_level_names(None, 1, 2, 2, 3, 4, 5, 5)


@pytest.mark.parametrize("limit", [0.002, 0.04, 0.18, 20.0, 35.0, 140.0])
def test_exceeds_matches_rounded_comparison_exactly(spark, limit):
    values = [
        math.nextafter(limit + 5e-10, toward, steps=n)
        for toward in (0, INF)
        for n in range(4)
    ]
    assert all(
        evaluate_expression(
            spark, exceeds("x", limit) == (F.round("x", 9) > limit), values
        )
    )


def test_threshold_label_requires_four_bounds(spark):
    with pytest.raises(ValueError, match="4 bounds"):
        labels.threshold_label("x", [1, 2, 3])


@pytest.mark.parametrize(
    ("cuts", "expected"),
    [
        ([1.8, 2.6, 3.4, 4.2], to_level_names(None, 1, 2, 4, 5, 5)),
        ([7.0, 7.0, 7.0, 7.0], to_level_names(None, 1, 1, 1, 1, 5)),
        ([1.0, 2.0, NAN, NAN], to_level_names(None, 1, 2, 3, 3, 3)),
        (None, [None] * 6),
    ],
)
def test_quantile_label_uses_first_matching_cut_point(spark, cuts, expected):
    label = labels.quantile_label("x", lit(cuts).cast("array<double>"))
    assert evaluate_expression(spark, label, [None, 1, 2, 4, 7, NAN]) == expected


def test_compass_sector_lower_bounds_are_inclusive(spark):
    bounds = [22.5 + 45 * step for step in range(8)]
    sectors = ["NE", "E", "SE", "S", "SW", "W", "NW"]
    direction = labels.compass_direction("x")
    assert evaluate_expression(spark, direction, bounds) == [*sectors, "N"]
    just_below = [math.nextafter(bound, 0) for bound in bounds]
    assert evaluate_expression(spark, direction, just_below) == ["N", *sectors]
    assert evaluate_expression(spark, direction, [None, -1, 0, 360, 999, NAN]) == [
        None,
        None,
        *"NNNN",
    ]


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    times = [
        timestamp_at(2.5),
        datetime(2024, 11, 3, 1, 59),
        datetime(1969, 12, 31, 23, 30),
    ]
    truncated = evaluate_expression(
        spark, clock.hour_start("x"), times, schema.TIMESTAMP_NTZ
    )
    assert truncated == [time.replace(minute=0) for time in times]
    midnight = lit("2024-03-10").cast(schema.TIMESTAMP_NTZ)
    elapsed = clock.seconds_between(midnight, "x")
    assert evaluate_expression(
        spark,
        elapsed,
        [timestamp_at(24), timestamp_at(-0.5 / 3600)],
        schema.TIMESTAMP_NTZ,
    ) == [86_400, -1]


def collect_coordinates(spark, geolocations, order="auto"):
    df = make_df(
        spark, schema.STATION_LIST, ({"geolocation": value} for value in geolocations)
    )
    return [(row.lat, row.lon) for row in with_coordinates(df, order).collect()]


def test_coordinates_are_parsed_in_either_order(spark):
    geolocations = [
        "(139.75,35.5)",
        "35.5, 139.75",
        " ( 139.75 , 35.5 ) roof",
        "\u3000１３９.７５,３５.５,9",
    ]
    assert collect_coordinates(spark, geolocations) == [(35.5, 139.75)] * len(
        geolocations
    )


def test_invalid_geolocations_return_null_coordinates(spark):
    geolocations = [
        None,
        "",
        "n/a",
        "at (139.75,35.5)",
        "+35.5,139.75",
        "1.2.3,4",
        "4,-",
        "35.5 139.75",
    ]
    assert collect_coordinates(spark, geolocations) == [(None, None)] * len(
        geolocations
    )


def test_ambiguous_coordinates_use_specified_order(spark):
    assert collect_coordinates(spark, ["(2.25,48.75)"]) == [(2.25, 48.75)]
    assert collect_coordinates(spark, ["(2.25,48.75)"], "lon_lat") == [(48.75, 2.25)]


def test_address_fields_skip_empty_values_but_not_spaces(spark):
    addresses = [
        [("city", ""), ("town", None), ("village", "V")],
        [("town", " ")],
        [("City", "C")],
    ]
    data_type = schema.PLACES["address"].dataType
    actual = evaluate_expression(
        spark,
        text.extract_address_fields("x")["city"],
        [*addresses, [], None],
        data_type,
    )
    assert actual == ["V", " ", None, None, None]


def test_numbers_are_parsed_strictly(spark):
    values = [
        " +1.5 ",
        "5.",
        "-.5e1",
        "0.012F",
        "0,004",
        "１２",
        "Infinity",
        "1\n",
        " ",
        None,
    ]
    assert (
        evaluate_expression(spark, text.parse_number("x"), values, schema.TEXT)
        == [1.5, 5, -5] + [None] * 7
    )


def test_timestamps_are_parsed_strictly_or_with_custom_format(spark):
    values = ["2024-03-10T02:30", "2024/03/10 02:30"]
    values += ["2023/02/29 00:00", "2024-03-10 24:00", "2024-03"]
    assert (
        evaluate_expression(spark, text.parse_time("x"), values, schema.TEXT)
        == [timestamp_at(2.5)] + [None] * 4
    )
    custom_format_expr = text.parse_time("x", "yyyy/MM/dd HH:mm")
    assert (
        evaluate_expression(spark, custom_format_expr, values, schema.TEXT)
        == [None, timestamp_at(2.5)] + [None] * 3
    )
