"""Tests for CSV round trips, large CSV files and in-place updates to snapshot tables."""

import csv
from itertools import product
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from airloom import schema
from airloom.sources.csv import (
    MALFORMED_COLUMN,
    scan_csv,
    scan_observation_cells,
    scan_station_list,
    write_csv,
)
from airloom.sources.snapshots import SnapshotTable
from airloom.sources.tables import scan_parquet
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import INF, NAN, assert_same_rows, timestamp_at, make_df, readings


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    numbers = [None, NAN, INF, -INF, 1e-4, 0.1 + 0.2, 1e300, -0.0, 5e-324, 35.0]
    rows = [
        {"stationid": text, "pincode": text, "lat": x}
        for text, x in zip(EDGE_CASE_TEXTS, numbers)
    ]
    stations_df = make_df(spark, schema.STATIONS, rows)
    assert write_csv(stations_df, f"{tmp_path}/stations") == len(rows)
    assert_same_rows(
        scan_csv(spark, f"{tmp_path}/stations", schema.STATIONS), stations_df
    )


@pytest.mark.parametrize("keep_empty_text", [True, False])
def test_csv_round_trip_preserves_special_character_combinations(
    spark, tmp_path, keep_empty_text
):
    special_chars = ['"', ",", "\n", "\r", "\\", " ", "\t", "#", "a"]
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(special_chars, repeat=length)
    ]
    text_schema = schema.table(first=schema.TEXT, middle=schema.TEXT, last=schema.TEXT)
    df = make_df(
        spark, text_schema, (dict.fromkeys(text_schema.names, text) for text in texts)
    )
    write_csv(df, f"{tmp_path}/texts", keep_empty_text=keep_empty_text)
    assert_same_rows(scan_csv(spark, f"{tmp_path}/texts", text_schema), df)


def test_nul_characters_do_not_drop_records_or_other_characters(spark, tmp_path):
    texts = ["a" + "".join(chars) for chars in product('",\n\r\0', repeat=4)]
    rows = [
        {"stationid": str(index), "stationname": text}
        for index, text in enumerate(texts)
    ]
    write_csv(make_df(spark, schema.STATIONS, rows), f"{tmp_path}/stations")
    actual = scan_csv(spark, f"{tmp_path}/stations", schema.STATIONS).collect()
    assert {
        int(row.stationid): row.stationname.replace("\0", "") for row in actual
    } == {index: text.replace("\0", "") for index, text in enumerate(texts)}


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "holidays.csv").write_text("note,holiday_name,date\nx,007,2024-03-10\n")
    rows = scan_csv(spark, f"{tmp_path}/holidays.csv", schema.HOLIDAYS).collect()
    assert [tuple(row) for row in rows] == [(timestamp_at(0).date(), "007")]
    with pytest.raises(ValueError, match="stationid"):
        scan_csv(spark, f"{tmp_path}/holidays.csv", schema.STATIONS)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(ValueError, match="other than an earlier output"):
            write_csv(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_station_list_headers_are_normalised(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_bytes(
        '\ufeff GeoLocation ,StationID,stationid \r\n"(1,2)",007,8\r\n'.encode()
    )
    assert tuple(scan_station_list(spark, str(path)).first()) == (
        "007",
        None,
        None,
        "(1,2)",
    )


def test_external_parquet_is_cast_to_declared_schema(spark, tmp_path):
    readings(spark, [{"wd": 90}]).withColumn("wd", lit(90)).write.parquet(
        f"{tmp_path}/table"
    )
    result_df = scan_parquet(spark, f"{tmp_path}/table", schema.OBSERVATIONS)
    assert_same_rows(result_df, readings(spark, [{"wd": 90}]))


@pytest.mark.parametrize(
    "remarks",
    [["plain", 'a "b", c'], ["plain", "a\nb", '"\n\n"', "long\n" * 1500, '\n"x"\n,']],
    ids=["one line each", "line breaks"],
)
def test_large_csv_is_read_in_parallel(spark, configure, tmp_path, remarks):
    rng = Random(5)
    header = ["record_no", *schema.OBSERVATIONS.names]
    records = [
        [str(index), rng.choice(remarks), *["1"] * 16, rng.choice(remarks[:3])]
        for index in range(160)
    ]
    for filename, file_records in (("a.csv", records[:100]), ("b.csv", records[100:])):
        with open(tmp_path / filename, "w", newline="") as file:
            csv.writer(file).writerows([header, *file_records])
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )

    cells_df = scan_observation_cells(spark, str(tmp_path))
    actual = cells_df.select(
        *header, MALFORMED_COLUMN, spark_partition_id().alias("task")
    ).collect()
    assert sorted(list(row[:-2]) for row in actual) == sorted(records)
    assert {row[MALFORMED_COLUMN] for row in actual} == {None}
    assert len({row.task for row in actual}) > 2


@pytest.fixture
def table(spark, tmp_path):
    snapshot_table = SnapshotTable(
        spark, f"{tmp_path}/table", schema.OBSERVATIONS, ("obsdate", "day")
    )
    assert not snapshot_table.exists() and snapshot_table.read().isEmpty()
    snapshot_table.replace(
        readings(
            spark, [{"obsdate": timestamp_at(0)}, {"obsdate": timestamp_at(24)}, {}]
        )
    )
    return snapshot_table


def test_merge_rewrites_only_affected_partitions(spark, table):
    before_df = table.read()
    affected_partitions = table.merge(
        readings(spark, [{"obsdate": timestamp_at(25)}]),
        lambda old, new: old.union(new),
    )
    assert affected_partitions == ["2024-03-11"]
    assert table.partitions() == ["2024-03-10", "2024-03-11", "undated"]
    assert len(set(before_df.inputFiles()) & set(table.read().inputFiles())) == 2
    assert (before_df.count(), table.read().count()) == (3, 4)


def test_failed_update_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException, match="lost"):
        table.replace(table.read().withColumn("co", raise_error("lost")))
    assert SnapshotTable(spark, table.path, schema.OBSERVATIONS).read().count() == 3


def test_micro_batch_replay_is_idempotent(spark, table):
    for batch_id in (0, 0, 1):
        table.merge(readings(spark, [{}]), lambda old, new: old.union(new), batch_id)
    assert table.read().count() == 5


def test_superseded_folders_are_listed_but_not_deleted(spark, table):
    assert table.superseded_folders() == []
    table.replace(readings(spark, [{}]))
    (superseded_dir,) = table.superseded_folders()
    assert spark.read.parquet(superseded_dir).count() == 3


def test_snapshot_table_rejects_plain_parquet_directory(spark, tmp_path):
    readings(spark, [{}]).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="its own folder"):
        SnapshotTable(spark, f"{tmp_path}/plain", schema.OBSERVATIONS)


def test_replace_with_empty_dataframe_truncates_table(spark, table):
    table.replace(readings(spark, []))
    assert table.exists() and table.read().isEmpty()
