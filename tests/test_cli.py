"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from airloom import cli, schema
from tests.support import make_arrow_table, timestamp_at


@pytest.mark.parametrize("command", cli.JOB_COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"airloom {command}" in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        cli.QUERIES
    )


def test_job_prints_row_count(spark, tmp_path, capsys):
    cli.main(["holidays", "2024", "2024", f"{tmp_path}/holidays"])
    assert capsys.readouterr().out == "21\n"


def test_query_writes_parquet_output(spark, small_dir, tmp_path, capsys):
    cli.main(
        ["query", "place_address_fields", small_dir, "--output", f"{tmp_path}/result"]
    )
    assert (
        int(capsys.readouterr().out) == pq.read_table(tmp_path / "result").num_rows > 0
    )


def test_stream_processes_available_data_and_stops(spark, tmp_path, capsys):
    message = {
        "message_id": 1,
        "received_at": timestamp_at(1),
        "stationid": "007",
        "obsdate": timestamp_at(0),
    }
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(schema.FEED, [message]), tmp_path / "inbox" / "first.parquet"
    )
    cli.main(["stream", "status", f"{tmp_path}/inbox", f"{tmp_path}/job"])
    assert "|007" in capsys.readouterr().out


def test_unknown_query_exits_with_error_message(spark, small_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["query", "no_such_query", small_dir])
    assert "there is no query" in capsys.readouterr().err
