"""Test the holiday calendar, station list uploads, geocoding and the station dimension."""

import csv
import io
from collections import Counter
from itertools import product

import pytest

from airloom import schema
from airloom.definitions import load_sql
from airloom.jobs import geocache
from airloom.jobs.holidays import write_holiday_calendar
from airloom.plans.geocoding import compare_caches, with_coordinates
from airloom.plans.queries import station_file_check
from airloom.plans.station_files import (
    get_accepted_stations,
    summarise_uploads,
    parse_uploads,
)
from airloom.sources.csv import write_csv
from airloom.sources.tables import read_table, read_tables, table_path
from tests.support import assert_same_rows, make_df, run_sql


def test_writes_built_in_holiday_calendar(spark, tmp_path):
    assert write_holiday_calendar(spark, 2018, 2025, f"{tmp_path}/holidays") == 150
    (csv_path,) = (tmp_path / "holidays").glob("*.csv")
    header, *records = csv.reader(csv_path.read_text().splitlines())
    dates = [day for day, _ in records]
    assert header == ["date", "holiday_name"] and dates == sorted(set(dates))
    assert list(Counter(day[:4] for day in dates).values()) == [
        20,
        22,
        18,
        17,
        16,
        17,
        21,
        19,
    ]
    assert {
        "2019-04-30",
        "2019-05-02",
        "2020-05-06",
        "2021-08-09",
        "2024-09-23",
    } <= set(dates)


@pytest.mark.parametrize("years", [(1990, 2020), (2025, 2018)])
def test_holiday_calendar_rejects_invalid_year_ranges(spark, tmp_path, years):
    with pytest.raises(ValueError):
        write_holiday_calendar(spark, *years, f"{tmp_path}/holidays")


def parse_upload(content):
    """Parse an upload with Python's CSV reader and return its header, status and records."""
    lines = [
        line
        for line in csv.reader(io.StringIO(content.removeprefix("\ufeff"), ""))
        if line
    ]
    if not lines:
        return [], "empty", []
    header = [name.strip().lower() for name in lines[0]]
    errors = [
        f"no_{name}" for name in ("geolocation", "stationid") if name not in header
    ]
    return header, [*errors, "ok"][0], lines[1:]


def accepted_records(uploads):
    accepted = Counter()
    for upload in uploads:
        header, status, records = parse_upload(upload["content"])
        for record in records:
            if status == "ok" and len(record) == len(header):
                fields = dict(reversed(list(zip(header, record))))
                values = (
                    fields.get(name) or None for name in schema.STATION_LIST.names
                )
                accepted[upload["file_name"], *values] += 1
    return accepted


@pytest.mark.parametrize("folder", ["awkward_dir", "network_dir"])
def test_station_file_check_matches_python_csv_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for name, content in read_table(spark, data_dir, "station_files").collect():
        header, status, records = parse_upload(content)
        malformed_count = sum(len(record) != len(header) for record in records)
        expected.append(
            (name, ",".join(header) or None, status, len(records), malformed_count)
        )
    assert sorted(map(tuple, station_file_check(spark, data_dir).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_special_character_combinations_round_trip_through_csv(spark, line_end):
    values = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product('",\n\r a', repeat=size)
    ]
    content = io.StringIO()
    records = [("stationid", "geolocation"), *zip(values, values)]
    csv.writer(content, lineterminator=line_end).writerows(records)
    uploads_df = make_df(spark, schema.STATION_FILES, [{"content": content.getvalue()}])
    actual = (
        get_accepted_stations(parse_uploads(uploads_df))
        .select("stationid", "geolocation")
        .collect()
    )
    assert sorted(actual) == sorted(records[1:])


def test_long_fields_and_malformed_quoting_do_not_affect_other_files(spark):
    # The malformed file is synthetic test data.
    contents = {
        "long": 'stationid,geolocation\n1,"' + 'a""\n' * 200_000 + '"\n2,3',
        "broken": 'stationid,geolocation\n1,"never closed\n2,3"4,"5\n',
    }
    rows = (
        {"file_name": name, "content": content} for name, content in contents.items()
    )
    summaries = summarise_uploads(
        parse_uploads(make_df(spark, schema.STATION_FILES, rows))
    ).collect()
    actual = {row.file_name: (row.records, row.malformed) for row in summaries}
    assert actual.keys() == contents.keys() and actual["long"] == (2, 0)


@pytest.fixture
def cache(spark, awkward_dir, tmp_path):
    geocache.import_geocache(
        spark, table_path(awkward_dir, "geocache"), f"{tmp_path}/cache"
    )
    return geocache.open_geocache(spark, f"{tmp_path}/cache")


def test_interrupted_geocoding_resumes_without_repeating_lookups(
    spark, awkward_dir, cache
):
    stations_df, places_df = read_tables(spark, awkward_dir, "station_info", "places")
    coordinates_df = with_coordinates(stations_df)
    expected = run_sql(load_sql("filled_geocache"), awkward_dir)
    missing_count = expected.num_rows - cache.read().count()

    saved_count = next(
        geocache.populate_geocache(cache, coordinates_df, places_df, min_saves=3)
    )
    assert 0 < saved_count < missing_count
    reopened = geocache.open_geocache(spark, cache.path)
    assert (
        sum(
            geocache.populate_geocache(reopened, coordinates_df, places_df, min_saves=2)
        )
        == missing_count - saved_count
    )
    assert_same_rows(reopened.read(), expected)
    assert list(geocache.populate_geocache(reopened, coordinates_df, places_df)) == []


def test_rebuild_geocache_is_idempotent(spark, awkward_dir, cache):
    outcomes = []
    for _ in range(2):
        before_df = cache.read()
        geocache.rebuild_geocache(spark, cache.path, table_path(awkward_dir, "places"))
        outcomes.append(
            {row.outcome for row in compare_caches(before_df, cache.read()).collect()}
        )
    assert outcomes[0] > {"same", "lost"} and outcomes[1] == {"same"}


def test_import_geocache_upserts_by_coordinates(spark, cache, tmp_path):
    entries = [{"lat": 35.0, "lon": 139.0, "city": "New"}, {"lat": 1.0, "lon": 2.0}]
    make_df(spark, schema.GEOCACHE, entries).write.parquet(f"{tmp_path}/entries")
    initial_count = cache.read().count()
    assert (
        geocache.import_geocache(spark, f"{tmp_path}/entries", cache.path)
        == initial_count + 1
    )
    assert cache.read().filter("lat = 35").collect() == [
        (35.0, 139.0, None, "New", None, None)
    ]
