"""Tests for streaming job correctness with out-of-order input, restarts and replayed batches."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from airloom import schema
from airloom.definitions import load_sql
from airloom.sources import snapshots
from airloom.sources.csv import write_csv
from airloom.sources.tables import read_table, read_tables
from airloom.streaming.conversion import ObservationConversion, stream_csv_files
from airloom.streaming.feed import stream_feed
from airloom.streaming.health import StationOutages
from airloom.streaming.labelling import LiveLabels
from airloom.streaming.launch import STREAMS
from airloom.streaming.monitoring import OxidantAlerts
from airloom.streaming.readings import CurrentReadings, DailyMeans, RollingCo
from tests.awkward import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    make_df,
    readings,
    run_sql,
)

DEFINITIONS = {
    "readings": "latest_messages",
    "labels": "live_labels",
    "co": "live_co_means",
    "daily": "live_daily_means",
    "prefectures": "prefecture_hours",
    "alerts": "oxidant_alerts",
    "status": "station_status",
    "silences": "station_silences",
}


def crash_before_commit(job, stream_df):
    """Fail the job between writing and committing its next micro-batch, forcing a replay."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.start(stream_df).awaitTermination()


def send_batch(job, batch_id, *messages):
    """Process one micro-batch of messages, defaulting to station ``A`` and on-time arrival."""
    rows = [
        {
            "message_id": message_id,
            "stationid": "A",
            "received_at": row.get("obsdate"),
            **row,
        }
        for message_id, row in enumerate(messages, 100 * batch_id)
    ]
    job.process(make_df(job.spark, schema.FEED, rows), batch_id)
    return sorted(tuple(row) for row in job.result().collect())


@pytest.fixture(scope="module")
def finished_jobs(spark, run_ahead, awkward_dir, tmp_path_factory):
    """Run each job on an out-of-order feed split into three overlapping files, with one crash."""
    feed = make_arrow_table(schema.FEED, make_edge_case_tables()["observation_feed"])
    root = tmp_path_factory.mktemp("streams")

    def replay_feed(name):
        job_type, _, table_names = STREAMS[name]
        lookup_dfs = read_tables(spark, awkward_dir, *table_names)
        make_job = partial(job_type, spark, f"{root}/{name}", *lookup_dfs)
        input_dir = root / f"{name}-inbox"
        input_dir.mkdir()
        stream_df = stream_feed(spark, str(input_dir))

        pq.write_table(feed.slice(0, 250), input_dir / "first.parquet")
        make_job().start(stream_df).awaitTermination()
        pq.write_table(feed.slice(250, 250), input_dir / "second.parquet")
        crash_before_commit(make_job(), stream_df)
        pq.write_table(feed.slice(450), input_dir / "third.parquet")
        job = make_job()
        job.start(stream_df).awaitTermination()
        return job

    return run_ahead(test_feed_job_survives_disorder_and_a_crash, replay_feed)


@pytest.mark.parametrize("case", DEFINITIONS)
def test_feed_job_survives_disorder_and_a_crash(finished_jobs, awkward_dir, case):
    job = finished_jobs[case].result()
    assert_same_rows(job.result(), run_sql(load_sql(DEFINITIONS[case]), awkward_dir))


def test_csv_records_are_written_exactly_once(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "observation_csv")
    write_csv(raw_df.filter(col("record_no") < 90), f"{tmp_path}/inbox/first")
    stream_df = stream_csv_files(spark, f"{tmp_path}/inbox/*")
    crash_before_commit(ObservationConversion(spark, f"{tmp_path}/job"), stream_df)
    write_csv(
        raw_df.filter(col("record_no") >= 90).repartition(2), f"{tmp_path}/inbox/second"
    )
    job = ObservationConversion(spark, f"{tmp_path}/job")
    job.start(stream_df).awaitTermination()

    assert_same_rows(job.result(), run_sql(load_sql("accepted_records"), awkward_dir))
    written_df = (
        job.result().select("record_no").union(job.rejected.read().select("record_no"))
    )
    assert_same_rows(written_df, raw_df.select("record_no"))


def test_conversion_fails_on_missing_csv_column(spark, tmp_path):
    (tmp_path / "short.csv").write_text(
        ",".join(schema.OBSERVATIONS.names[1:]) + "\n1\n"
    )
    stream_df = stream_csv_files(spark, f"{tmp_path}/*.csv")
    with pytest.raises(StreamingQueryException, match="header"):
        ObservationConversion(spark, f"{tmp_path}/job").start(
            stream_df
        ).awaitTermination()


@pytest.mark.parametrize("job_type", [CurrentReadings, DailyMeans])
def test_rows_written_scale_with_batch_size_not_table_size(spark, tmp_path, job_type):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("*/data/**/*.parquet")
        )

    job = job_type(spark, str(tmp_path))
    now = timestamp_at(9000)
    send_batch(
        job,
        0,
        *(
            {"obsdate": timestamp_at(hour), "received_at": now, "pm25": 1}
            for hour in range(3000)
        ),
    )
    initial_count = count_rows_on_disk()
    corrections = [
        {"obsdate": timestamp_at(24 * day), "received_at": now, "pm25": 25}
        for day in (1, 40, 90)
    ]
    send_batch(job, 50, *corrections)
    assert count_rows_on_disk() - initial_count <= 2 * len(corrections)
    updated_filter = (
        "versions = 2 AND pm25 = 25"
        if job_type is CurrentReadings
        else "pm25_daily_mean = 2"
    )
    assert job.result().filter(updated_filter).count() == len(corrections)


def test_compacting_appended_directories_preserves_result(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(snapshots, "FOLDERS_PER_MERGE", 2)
    job = CurrentReadings(spark, str(tmp_path))
    stored_row_counts = []
    for batch_id in range(4):
        (row,) = send_batch(
            job, batch_id, {"obsdate": timestamp_at(0), "so2": batch_id}
        )
        assert row[4:6] == (batch_id + 1, batch_id)
        stored_row_counts.append(job.table.read().count())
    assert stored_row_counts == [1, 1, 2, 1]


def test_late_and_missing_key_messages_are_quarantined(spark, tmp_path):
    job = RollingCo(spark, str(tmp_path))
    late_msg = {"obsdate": timestamp_at(0), "received_at": timestamp_at(24.1)}
    missing_key_msg = {"received_at": timestamp_at(0)}
    assert send_batch(job, 0, late_msg, missing_key_msg) == send_batch(job, 1) == []
    reasons = {row.message_id: row.reason for row in job.set_aside.read().collect()}
    assert reasons == {0: "late", 1: "no_key"}


def test_out_of_order_reading_updates_next_day_means_and_skips_unaffected_partitions(
    spark, tmp_path
):
    job = RollingCo(spark, str(tmp_path))
    send_batch(
        job, 0, *({"obsdate": timestamp_at(hour), "co": 10} for hour in (-2, 25, 100))
    )
    unaffected_files = job.table.read(["2024-03-09", "2024-03-14"]).inputFiles()
    actual = send_batch(
        job,
        1,
        {"obsdate": timestamp_at(1), "co": 30},
        {"obsdate": timestamp_at(23), "co": 50},
    )
    assert [row[3] for row in actual] == [10, 20, 50, 30, 10]
    assert len(unaffected_files) == 2 and set(unaffected_files) < set(
        job.table.read().inputFiles()
    )


def test_out_of_order_message_merges_two_alerts(spark, tmp_path):
    job = OxidantAlerts(spark, str(tmp_path))
    assert (
        len(
            send_batch(
                job,
                0,
                *(
                    {"obsdate": timestamp_at(hour), "ox": 0.07}
                    for hour in (-30, 23, 27)
                ),
            )
        )
        == 3
    )
    actual = send_batch(job, 1, {"obsdate": timestamp_at(25), "ox": 0.09})
    earlier_alert = (
        "A",
        timestamp_at(-30),
        timestamp_at(-30),
        1,
        0.07,
        timestamp_at(-30),
    )
    assert actual == [
        earlier_alert,
        ("A", timestamp_at(23), timestamp_at(27), 3, 0.09, timestamp_at(23)),
    ]


def test_outage_is_reported_while_ongoing(spark, tmp_path):
    job = StationOutages(spark, str(tmp_path))
    assert (
        send_batch(
            job,
            0,
            {"received_at": timestamp_at(0)},
            {"stationid": None, "received_at": timestamp_at(3)},
        )
        == []
    )
    assert send_batch(job, 1, {"stationid": None, "received_at": timestamp_at(4)}) == [
        ("A", timestamp_at(0), None, 14_400)
    ]
    first_outage = ("A", timestamp_at(0), timestamp_at(5), 18_000)
    assert send_batch(job, 2, {"received_at": timestamp_at(5)}) == [first_outage]
    second_outage = ("A", timestamp_at(5), timestamp_at(55), 180_000)
    assert send_batch(job, 3, {"received_at": timestamp_at(55)}) == [
        first_outage,
        second_outage,
    ]
    assert send_batch(job, 4, {"received_at": timestamp_at(2)}) == [second_outage]


def test_restart_reuses_persisted_cut_points(spark, empty_dir, tmp_path):
    lookup_dfs = read_tables(spark, empty_dir, "stations", "holidays")
    LiveLabels(
        spark,
        str(tmp_path),
        readings(spark, ({"ws": ws} for ws in range(6))),
        *lookup_dfs,
    )
    job = LiveLabels(spark, str(tmp_path), readings(spark, [{"ws": 100}]), *lookup_dfs)
    send_batch(job, 0, {"obsdate": timestamp_at(0), "ws": 4})
    assert job.result().first().ws_label == "unhealthy"
