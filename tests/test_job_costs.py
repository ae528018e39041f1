"""Tests that jobs limit file and task sizes and minimise shuffled rows."""

from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64, year

from airloom import schema
from airloom.operators import joins, placement
from airloom.plans import queries as plans
from airloom.plans.guideline_labels import co_rolling_mean
from airloom.quality import records, values
from airloom.sources import csv
from airloom.sources.tables import (
    OPEN_FILES_SETTING,
    _enable_concurrent_writers,
    write_parquet,
)
from airloom.spatial.neighbours import nearest_station_weather
from tests.costs import ROW_COUNT, STATIONS, measure_cost, make_hourly_readings
from tests.support import assert_same_rows, timestamp_at, make_df, readings


@pytest.fixture(scope="module")
def stations(spark):
    rows = (
        {
            "stationid": str(n),
            "prefecture_en": f"P{n % 2}",
            "lat": 35 + n * n / 5000,
            "lon": 139.0,
        }
        for n in range(STATIONS)
    )
    return make_df(spark, schema.STATIONS, rows)


@pytest.fixture(scope="module")
def data_dir(spark, stations, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("network")
    holidays_df = make_df(spark, schema.HOLIDAYS, [])
    make_hourly_readings(spark).write.parquet(f"{base_dir}/observations.parquet")
    for name, df in {"stations": stations, "holidays": holidays_df}.items():
        df.write.parquet(f"{base_dir}/{name}.parquet")
        csv.write_csv(df, f"{base_dir}/{name}")
    return str(base_dir)


@pytest.fixture(scope="module")
def inputs(data_dir):
    return [
        f"{data_dir}/{name}"
        for name in ("observations.parquet", "stations", "holidays")
    ]


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    """Write an observation feed with one correction per station and return its path."""
    corrections_df = make_hourly_readings(spark, hours=1).withColumns(
        dict.fromkeys(schema.MEASURES, lit(9.0))
    )
    metadata_columns = {
        "message_id": xxhash64("stationid"),
        "received_at": col("obsdate"),
    }
    corrections_df.withColumns(metadata_columns).write.parquet(
        f"{data_dir}/observation_feed.parquet"
    )
    return f"{data_dir}/observation_feed.parquet"


@pytest.fixture
def shuffles(spark, configure):
    """Disable automatic broadcast joins and return a function that measures shuffled rows per reading."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda job: measure_cost(spark, job).shuffled_rows / ROW_COUNT


def count_records_per_file(directory):
    return [
        len(path.read_text().splitlines()) - 1 for path in Path(directory).glob("*.csv")
    ]


def test_large_partition_is_written_to_multiple_csv_files(spark, tmp_path):
    csv.write_csv(spark.range(0, 250_000, numPartitions=1), f"{tmp_path}/table")
    assert sorted(count_records_per_file(tmp_path / "table")) == [
        50_000,
        100_000,
        100_000,
    ]


@pytest.mark.parametrize("words, most", [(1, 5000), (joins.FILTER_WORDS, 510)])
def test_split_by_keys_preserves_rows_without_false_negatives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys_df = spark.range(0, 5000, 10).select(col("id").cast("int"))
    split_dfs = joins.split_by_keys(spark.range(5000), keys_df, ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
    assert all(row_id % 10 for row_id in unmatched_ids) and len(candidate_ids) <= most


def test_write_partitioned_by_year_avoids_sort(spark, tmp_path):
    df = make_hourly_readings(spark).withColumn("year", year("obsdate"))
    (plan,) = measure_cost(
        spark, lambda: write_parquet(df, f"{tmp_path}/table", ["year"])
    ).plans
    assert "Sort" not in plan and spark.conf.get(OPEN_FILES_SETTING, None) is None
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), df)


def test_concurrent_writers_stay_enabled_until_last_write_finishes(spark, tmp_path):
    df = spark.range(0, 400, numPartitions=1).withColumn(
        "part", (col("id") % 40).cast("int")
    )
    first_write_context = ExitStack()
    first_write_context.enter_context(_enable_concurrent_writers(spark))
    with _enable_concurrent_writers(spark):
        first_write_context.close()
        write_parquet(df, f"{tmp_path}/table", ["part"])
        assert spark.conf.get(OPEN_FILES_SETTING) == "16"
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), df)


def test_consolidation_shuffles_readings_once(spark, shuffles):
    assert (
        shuffles(lambda: records.consolidate_station_hours(make_hourly_readings(spark)))
        < 1.2
    )


def test_consolidation_preaggregates_skewed_hour_before_shuffle(spark, shuffles):
    duplicates = [{"obsdate": timestamp_at(0), "co": n % 2} for n in range(ROW_COUNT)]
    df = readings(spark, [*duplicates, {"obsdate": timestamp_at(30), "co": 7}])
    assert shuffles(lambda: records.consolidate_station_hours(df)) < 0.1
    hourly_df = records.consolidate_station_hours(df).select(
        "readings", "distinct_readings", "co"
    )
    assert sorted(hourly_df.collect()) == [(1, 1, 7), (ROW_COUNT, 2, 0.5)]


def test_sampling_shuffles_all_columns_only_for_sampled_rows(spark, shuffles):
    sample = records.spot_check_sample(make_hourly_readings(spark)).toArrow()
    assert sample.num_rows == STATIONS * records.SAMPLE_SIZE
    assert (
        shuffles(lambda: records.spot_check_sample(make_hourly_readings(spark))) < 1.6
    )


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(placement, "USUAL_TASK_ROWS", 2000)
    means_df = co_rolling_mean(make_hourly_readings(spark, hours=6000)).withColumn(
        "task", spark_partition_id()
    )
    assert means_df.toArrow()["task"].to_pandas().value_counts().max() < 4000


def test_donor_search_does_not_shuffle_replicated_hourly_readings(
    spark, stations, shuffles
):
    df = make_hourly_readings(spark).withColumn(
        "temp", when(col("stationid") == "3", col("temp"))
    )
    assert shuffles(lambda: nearest_station_weather(df, stations)) < 6
    donor_counts_df = (
        nearest_station_weather(df, stations).groupBy("donor_stationid").count()
    )
    assert donor_counts_df.collect() == [("3", ROW_COUNT - ROW_COUNT // STATIONS)]


def test_outlier_detection_avoids_shuffling_readings(spark, shuffles):
    spike = {"stationid": "3", "obsdate": timestamp_at(0), "co": 51}
    df = make_hourly_readings(spark).union(readings(spark, [spike, spike]))
    assert shuffles(lambda: values.reading_outliers(df)) < 0.6
    assert (
        values.reading_outliers(df).collect()
        == [("3", timestamp_at(0), "co", 51, 1, 1, 50)] * 2
    )
